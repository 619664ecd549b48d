"""Reporting views over the mart, the enriched facts, the facts and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.config import BUSINESS_TZ, MartRules, ReportPeriod
from pnlcast.functions.dates import in_window, local_date, month_key
from pnlcast.operators import mart
from pnlcast.operators.joins import size_checked_broadcast
from pnlcast.operators.topk import top_k_per_group

PROMO_COLUMNS = [
    "promo_discount_value", "promo_bd_discount", "promo_subscription_discount",
    "promo_mkt_discount", "promo_internal_discount", "promo_discount_order",
]


def unattributed_revenue(enriched_groups: DataFrame) -> DataFrame:
    """Monthly sales and revenue whose partner label is NULL or empty, by customer type."""
    unattributed = F.col("partner").isNull() | (F.col("partner") == "")
    return (
        enriched_groups.filter(unattributed)
        .groupBy(month_key(F.col("complete_date")).alias("month"), "customer_type")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("gsv_excluded_vat").alias("gsv"),
            F.sum("aha_revenue").alias("revenue"),
        )
    )


def customer_type_share(day_mart: DataFrame) -> DataFrame:
    """Monthly sales per customer type and its share of the month.

    The share divides by the month total, from a window over the few
    customer-type rows of each month.
    """
    monthly = day_mart.groupBy(month_key(F.col("complete_date")).alias("month"), "customer_type").agg(
        F.coalesce(F.sum("gsv_excluded_vat"), F.lit(0.0)).alias("gsv")
    )
    total = F.sum("gsv").over(Window.partitionBy("month"))
    return monthly.withColumn("share", F.when(total != 0, F.col("gsv") / total))


def partner_ranking(day_mart: DataFrame, k: int = 10) -> DataFrame:
    """Partners ranked by monthly sales; ties share a rank; ranks ``<= k`` kept."""
    monthly = (
        day_mart.filter(F.col("partner").isNotNull())
        .groupBy(month_key(F.col("complete_date")).alias("month"), "partner")
        .agg(F.sum("gsv_excluded_vat").alias("gsv"))
        .filter(F.col("gsv").isNotNull())
    )
    ranked = top_k_per_group(
        monthly, ["month"], [F.col("gsv").desc()], k, rank_col="rank", method="rank",
        split_cols=["partner"],
    )
    return ranked.select("month", "partner", "gsv", F.col("rank").cast("int").alias("rank"))


def province_yoy(day_mart: DataFrame, years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Monthly sales per province against the same month a year earlier."""
    monthly = day_mart.groupBy(
        "province", F.trunc(F.col("complete_date"), "month").alias("m")
    ).agg(F.sum("gsv_excluded_vat").alias("gsv")).filter(F.col("gsv").isNotNull())
    prev = monthly.select(
        F.col("province").alias("p_province"),
        F.add_months(F.col("m"), 12).alias("p_m"),
        F.col("gsv").alias("prev_gsv"),
    )
    cur = monthly.filter(F.year("m").isin(*years))
    j = cur.join(prev, cur.province.eqNullSafe(prev.p_province) & (cur.m == prev.p_m), "left")
    return j.select(
        "province",
        month_key(F.col("m")).alias("month"),
        "gsv",
        "prev_gsv",
        F.when(F.col("prev_gsv") != 0, (F.col("gsv") - F.col("prev_gsv")) / F.col("prev_gsv")).alias("growth"),
    )


def hot_customers(pnl_fact: DataFrame, period: ReportPeriod | None = None, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest sales, and their share of all sales.

    The ranking is a distributed take-ordered; the total is a scalar subquery.
    """
    period = period or ReportPeriod()
    rows = pnl_fact.filter(
        in_window(F.col("complete_date"), period.start, period.end) & F.col("user_id").isNotNull()
    )
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("gsv_excluded_vat"), F.lit(0.0)).alias("gsv"),
    )
    total = rows.agg(F.coalesce(F.sum("gsv_excluded_vat"), F.lit(0.0))).scalar()
    top = per_user.orderBy(F.col("gsv").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("gsv").desc(), F.col("user_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "user_id", "rows", "gsv",
        F.when(total != 0, F.col("gsv") / total).alias("share"),
    )


def contract_coverage(
    pnl_fact: DataFrame,
    key_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = mart.RULES,
) -> DataFrame:
    """Per contract partner, facts inside versus outside its envelopes.

    Whether a fact is inside depends only on its effective partner and day,
    so facts are first summed per (partner, day); each such cell is then
    tested against the broadcast envelopes.
    """
    period = period or ReportPeriod()
    envelope = mart.key_account_envelope(key_account, rules)
    partners = size_checked_broadcast(envelope.select(F.col("partner").alias("p")).distinct())
    env = size_checked_broadcast(
        envelope.select(
            F.col("partner").alias("e_partner"), F.col("start_date").alias("e_start"),
            F.col("end_date").alias("e_end"),
        )
    )
    ep = mart.effective_partner(F.col("partner"), F.col("stop_partner"), rules)
    cells = (
        mart.window_facts(pnl_fact, period)
        .select(ep.alias("ep"), "complete_date", "gsv_excluded_vat")
        .join(partners, F.col("ep") == F.col("p"), "inner")
        .groupBy("ep", "complete_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("gsv_excluded_vat").alias("g"))
    )
    covered = cells.join(
        env,
        (cells.ep == env.e_partner) & cells.complete_date.between(env.e_start, env.e_end),
        "left_semi",
    ).withColumn("inside", F.lit(True))
    flagged = cells.join(covered.select("ep", "complete_date", "inside"), ["ep", "complete_date"], "left")
    inside = F.coalesce(F.col("inside"), F.lit(False))
    z = F.lit(0.0)
    return flagged.groupBy(F.col("ep").alias("partner")).agg(
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce(F.sum(F.when(inside, F.col("g"))), z).alias("gsv_in"),
        F.coalesce(F.sum(F.when(~inside, F.col("g"))), z).alias("gsv_out"),
    ).unionByName(
        # Contract partners with no facts in the window.
        partners.join(cells.select(F.col("ep").alias("p")).distinct(), "p", "left_anti").select(
            F.col("p").alias("partner"),
            F.lit(0).cast("bigint").alias("rows_in"),
            F.lit(0).cast("bigint").alias("rows_out"),
            z.alias("gsv_in"),
            z.alias("gsv_out"),
        )
    )


def take_rate_daily(day_mart: DataFrame) -> DataFrame:
    """Daily revenue over sales per service type."""
    daily = day_mart.groupBy("complete_date", "service_type").agg(
        F.sum("gsv_excluded_vat").alias("gsv"), F.sum("aha_revenue").alias("revenue")
    )
    return daily.withColumn(
        "take_rate", F.when(F.col("gsv") != 0, F.col("revenue") / F.col("gsv"))
    )


def ledger_monthly(oc_revenue: DataFrame) -> DataFrame:
    """Monthly ledger totals per service type; promotions add the six promo columns."""
    promotions = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in PROMO_COLUMNS), F.lit(0.0))
    return (
        oc_revenue.filter(F.col("complete_date").isNotNull())
        .groupBy(month_key(F.col("complete_date")).alias("month"), "service_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.sum(c).alias(c) for c in ("gsv", "gsv_excluded_vat", "aha_revenue", "driver_fee", "vat_real")],
            F.sum(promotions).alias("promotions"),
        )
    )


def refunds_monthly(pnl_fact: DataFrame, period: ReportPeriod | None = None) -> DataFrame:
    """Monthly refunds (negative sales) and revenue give-backs per raw province."""
    period = period or ReportPeriod()
    gsv = F.col("gsv_excluded_vat")
    rev = F.col("aha_revenue")
    refund = gsv < 0
    giveback = (gsv >= 0) & (rev < 0)
    return (
        pnl_fact.filter(in_window(F.col("complete_date"), period.start, period.end))
        .groupBy(month_key(F.col("complete_date")).alias("month"), "province")
        .agg(
            F.count(F.when(refund, 1)).alias("refund_rows"),
            F.coalesce(F.sum(F.when(refund, gsv)), F.lit(0.0)).alias("refund_gsv"),
            F.count(F.when(giveback, 1)).alias("giveback_rows"),
            F.coalesce(F.sum(F.when(giveback, rev)), F.lit(0.0)).alias("giveback_revenue"),
        )
        .filter((F.col("refund_rows") > 0) | (F.col("giveback_rows") > 0))
    )


def team_revenue_monthly(enriched_groups: DataFrame) -> DataFrame:
    """Monthly sales and revenue credited to each contract team, as the mart credits them."""
    return (
        enriched_groups.filter(F.col("team").isNotNull())
        .groupBy(month_key(F.col("complete_date")).alias("month"), "team")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("gsv_excluded_vat").alias("gsv"),
            F.sum("aha_revenue").alias("revenue"),
        )
    )


def loads_by_business_day(pnl_fact: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Fact rows received per business day of ``loaded_at``, with late counts."""
    business_day = local_date(F.col("loaded_at"), tz)
    late = F.col("complete_date") < F.date_sub(business_day, 1)
    return pnl_fact.groupBy(business_day.alias("business_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.sum("gsv_excluded_vat").alias("gsv"),
    )


def active_users_approx(pnl_fact: DataFrame, period: ReportPeriod | None = None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month and raw province (HyperLogLog++)."""
    period = period or ReportPeriod()
    return (
        pnl_fact.filter(
            in_window(F.col("complete_date"), period.start, period.end) & F.col("user_id").isNotNull()
        )
        .groupBy(month_key(F.col("complete_date")).alias("month"), "province")
        .agg(F.approx_count_distinct("user_id", rsd=rsd).alias("users"))
    )


def gsv_quantiles_approx(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of sales per service type.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("gsv_excluded_vat", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.filter(F.col("gsv_excluded_vat").isNotNull())
        .groupBy("service_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("service_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitters(pnl_fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all fact rows.

    Counts are exact: one aggregation with map-side partial counts, and the
    total as a scalar subquery over the same rows.
    """
    rows = pnl_fact.filter(F.col("user_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= F.lit(share) * total)
    )
