"""Data-quality audits of the sources and the stored mart.

These find the rows that silently change mart totals: repeated extracts,
restated orders, late arrivals, contract overlaps and fan-out, orphan and
repeated account keys, and stored groups loaded twice.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlcast.config import BUSINESS_TZ, MartRules, ReportPeriod
from pnlcast.functions.dates import in_window, lit_date, local_date
from pnlcast.operators import mart
from pnlcast.operators.joins import salted_left_join
from pnlcast.schemas import MART_KEYS, MEASURES

FACT_COLUMNS = [
    "order_id", "complete_date", "province", "service_id", "partner", "stop_partner",
    "user_id", "gsv_excluded_vat", "stoppoint", "aha_revenue", "loaded_at",
]

# Tasks that share the rows of an audit by order, at least.
ORDER_PARTS = 200


def by_order(rows: DataFrame) -> DataFrame:
    """``rows`` with all rows of an order in one task.

    Most orders occur once, so grouping them before the shuffle saves nothing and
    would hold nearly all rows of a task in memory. Grouped after it, a task
    holds its share of the orders only.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(ORDER_PARTS, parts), "order_id")


def key_account_overlaps(envelope: DataFrame) -> DataFrame:
    """Partner envelopes of two different teams that intersect.

    Only complete, well-ordered envelopes take part. A partner has a handful
    of teams, so the self-join on partner stays small.
    """
    e = envelope.filter(
        F.col("team").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )
    a = e.select(
        "partner", F.col("team").alias("team_a"), F.col("start_date").alias("a_start"),
        F.col("end_date").alias("a_end"),
    )
    b = e.select(
        F.col("partner").alias("b_partner"), F.col("team").alias("team_b"),
        F.col("start_date").alias("b_start"), F.col("end_date").alias("b_end"),
    )
    pairs = a.join(
        b,
        (a.partner == b.b_partner)
        & (a.team_a < b.team_b)
        & (a.a_start <= b.b_end)
        & (b.b_start <= a.a_end),
        "inner",
    )
    start = F.greatest("a_start", "b_start")
    end = F.least("a_end", "b_end")
    return pairs.select(
        "partner", "team_a", "team_b",
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        (F.datediff(end, start) + 1).cast("int").alias("overlap_days"),
    )


def fact_fanout_audit(
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = mart.RULES,
) -> DataFrame:
    """Orders reaching the mart more often than they occur among the facts.

    Facts and matches are counted side by side in one aggregation, which takes
    less memory than joining two.
    """
    period = period or ReportPeriod()
    columns = ["order_id", "gsv_excluded_vat"]
    facts = mart.window_facts(pnl_fact, period).select(*columns, F.lit(False).alias("enriched"))
    enriched = mart.fact_enriched(pnl_fact, key_account, contact, bd_account, period, rules).select(*columns, F.lit(True).alias("enriched"))
    gsv = F.col("gsv_excluded_vat")
    orders = by_order(facts.unionByName(enriched).filter(F.col("order_id").isNotNull())).groupBy("order_id").agg(
        F.count_if(~F.col("enriched")).alias("fact_rows"),
        F.count_if("enriched").alias("enriched_rows"),
        F.sum(F.when(~F.col("enriched"), gsv)).alias("fact_gsv"),
        F.sum(F.when(F.col("enriched"), gsv)).alias("enr_gsv"),
    )
    return orders.filter(F.col("enriched_rows") > F.col("fact_rows")).select(
        "order_id",
        "fact_rows",
        "enriched_rows",
        (F.coalesce("enr_gsv", F.lit(0.0)) - F.coalesce("fact_gsv", F.lit(0.0))).alias("extra_gsv"),
    )


def fact_checks(
    pnl_fact: DataFrame, contact: DataFrame, period: ReportPeriod | None = None
) -> DataFrame:
    """Every fact with ``reasons``: the failing check codes in ascending order.

    The customer check joins each fact to the set of known contact ids,
    splitting customers that hold a large share of the facts.
    """
    period = period or ReportPeriod()
    known = contact.select(F.col("id").alias("known_id")).distinct()
    flagged = salted_left_join(pnl_fact, known, "user_id", "known_id")
    d = F.col("complete_date")
    checks = [
        F.when(d.isNull(), F.lit("NO_DATE")),
        F.when((d < lit_date(period.start)) | (d > lit_date(period.end)), F.lit("OUT_OF_RANGE")),
        F.when(F.col("user_id").isNull(), F.lit("NO_USER")),
        F.when(F.col("user_id").isNotNull() & F.col("known_id").isNull(), F.lit("UNKNOWN_USER")),
        F.when(
            F.col("gsv_excluded_vat").isNull() | F.col("stoppoint").isNull() | F.col("aha_revenue").isNull(),
            F.lit("NULL_MEASURE"),
        ),
    ]
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return flagged.select(*FACT_COLUMNS, reasons.alias("reasons"))


def quarantined_facts(checked: DataFrame) -> DataFrame:
    """Facts that did not pass, with their reasons."""
    return checked.filter(~F.col("passed")).select("order_id", "complete_date", "user_id", "loaded_at", "reasons")


def fact_duplicate_rows(pnl_fact: DataFrame) -> DataFrame:
    """Groups of identical fact rows (NULL equal to NULL) occurring at least twice."""
    return (
        by_order(pnl_fact).groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def latest_version_per_order(pnl_fact: DataFrame, earliest: bool = False) -> DataFrame:
    """One row per order: the version with the latest (or earliest) ``loaded_at``.

    Each version is compared with the best so far, so an order with many
    versions takes no more memory than one with few.
    """
    pick = F.min_by if earliest else F.max_by
    row = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    return (
        by_order(pnl_fact).groupBy("order_id")
        .agg(pick(row, F.col("loaded_at")).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in FACT_COLUMNS])
    )


def late_arrival_profile(
    pnl_fact: DataFrame, period: ReportPeriod | None = None, tz: str = BUSINESS_TZ
) -> DataFrame:
    """Arrival lag in business days, bucketed per business day of the fact."""
    period = period or ReportPeriod()
    lag = F.datediff(local_date(F.col("loaded_at"), tz), F.col("complete_date"))
    late = lag >= 2
    return (
        pnl_fact.filter(in_window(F.col("complete_date"), period.start, period.end))
        .groupBy("complete_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag <= 1, 1)).alias("on_time"),
            F.count(F.when(lag.between(2, 7), 1)).alias("late_2_7"),
            F.count(F.when(lag.between(8, 30), 1)).alias("late_8_30"),
            F.count(F.when(lag > 30, 1)).alias("late_31_plus"),
            F.sum(F.when(late, F.col("gsv_excluded_vat"))).alias("late_gsv"),
        )
    )


def contact_orphans(contact: DataFrame) -> DataFrame:
    """Distinct (id, parent) pairs whose parent id is no contact on file."""
    ids = contact.select(F.col("id").alias("known_id")).distinct()
    candidates = contact.filter(
        F.col("main_id").isNotNull() & (F.col("main_id") != "") & (F.col("main_id") != F.col("id"))
    ).select("id", "main_id").distinct()
    return candidates.join(ids, candidates.main_id == ids.known_id, "left_anti")


@F.pandas_udf(T.StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """NFC-normalised, trimmed, inner-space-collapsed, lower-cased name."""

    def one(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFC", v).split()).lower()

    return names.map(one)


def bd_account_conflicts(bd_account: DataFrame) -> DataFrame:
    """Accounts listed more than once, with raw and cleaned name counts."""
    return (
        bd_account.select("main_id", "name", clean_name(F.col("name")).alias("clean"))
        .groupBy("main_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("name").alias("raw_names"),
            F.countDistinct("clean").alias("clean_names"),
        )
        .filter(F.col("rows") >= 2)
    )


def double_loads(stored_mart: DataFrame) -> DataFrame:
    """Stored mart groups present more than once (NULL keys equal)."""
    return (
        stored_mart.groupBy(*MART_KEYS)
        .agg(
            *[F.sum(m).alias(m) for m in MEASURES],
            F.count(F.lit(1)).alias("loads"),
            F.countDistinct("created_at").alias("batches"),
            F.min("created_at").alias("first_load"),
            F.max("created_at").alias("last_load"),
        )
        .filter(F.col("loads") >= 2)
    )


def _daily_sums(df: DataFrame, date_col: str, prefix: str, names: dict[str, str]) -> DataFrame:
    return df.groupBy(F.col(date_col).alias("day")).agg(
        *[F.coalesce(F.sum(src), F.lit(0.0)).cast("double").alias(f"{prefix}_{out}") for out, src in names.items()]
    )


def snapshot_reconcile(
    stored_mart: DataFrame, rebuilt_mart: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Stored versus rebuilt daily totals for the days present in either."""
    names = {"gsv": "gsv_excluded_vat", "stops": "stoppoint", "revenue": "aha_revenue"}
    stored = _daily_sums(stored_mart.filter(in_window(F.col("complete_date"), start, end)), "complete_date", "stored", names)
    rebuilt = _daily_sums(rebuilt_mart.filter(in_window(F.col("complete_date"), start, end)), "complete_date", "rebuilt", names)
    j = stored.join(rebuilt, "day", "full_outer")
    z = F.lit(0.0)
    return j.select(
        "day",
        *[F.coalesce(F.col(f"{side}_{n}"), z).alias(f"{side}_{n}") for n in ("gsv",) for side in ("stored", "rebuilt")],
        *[F.coalesce(F.col(f"{side}_{n}"), z).alias(f"{side}_{n}") for n in ("stops",) for side in ("stored", "rebuilt")],
        *[F.coalesce(F.col(f"{side}_{n}"), z).alias(f"{side}_{n}") for n in ("revenue",) for side in ("stored", "rebuilt")],
        (F.coalesce("rebuilt_gsv", z) - F.coalesce("stored_gsv", z)).alias("gsv_diff"),
    )


def ledger_fact_reconcile(oc_revenue: DataFrame, pnl_fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily ledger sums beside order-fact sums for the days present in either."""
    names = {"gsv": "gsv_excluded_vat", "revenue": "aha_revenue", "stops": "stoppoint"}
    ledger = _daily_sums(oc_revenue.filter(in_window(F.col("complete_date"), start, end)), "complete_date", "ledger", names)
    facts = _daily_sums(pnl_fact.filter(in_window(F.col("complete_date"), start, end)), "complete_date", "fact", names)
    j = ledger.join(facts, "day", "full_outer")
    z = F.lit(0.0)
    cols = ["ledger_gsv", "fact_gsv", "ledger_revenue", "fact_revenue", "ledger_stops", "fact_stops"]
    return j.select(
        "day",
        *[F.coalesce(F.col(c), z).alias(c) for c in cols],
        (F.coalesce("ledger_revenue", z) - F.coalesce("fact_revenue", z)).alias("revenue_diff"),
    )
