"""Bridges between two totals: what customers, volume, price and mix, or double counting add."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.config import ReportPeriod
from pnlcast.functions.dates import lit_date, month_key
from pnlcast.operators.audit import FACT_COLUMNS
from pnlcast.operators.mart import window_facts


def customer_bridge(pnl_fact: DataFrame, period: ReportPeriod) -> DataFrame:
    """Each month's change in sales by new, returning, growing, shrinking and lost customers.

    One row per month after the period's first, also without sales. A customer is
    active in a month with at least one fact; facts without a customer are left
    out. The parts add up: gsv = prev_gsv + new + returned + grown + shrunk + lost.
    Facts are summed to a row per customer and active month before anything else,
    so no customer is larger than the number of months.
    """
    months = window_facts(pnl_fact, period).filter(F.col("user_id").isNotNull()).groupBy("user_id", F.trunc("complete_date", "month").alias("month")).agg(
        F.coalesce(F.sum("gsv_excluded_vat"), F.lit(0.0)).alias("gsv")
    )
    own = Window.partitionBy("user_id").orderBy("month")
    months = months.withColumn("before", F.lag("month").over(own)).withColumn("prev", F.lag("gsv").over(own)).withColumn("after", F.lead("month").over(own))
    next_month = F.add_months("month", 1)
    followed = F.col("before") == F.add_months("month", -1)
    change = F.col("gsv") - F.col("prev")
    zero, none = F.lit(0.0), F.lit(0)
    now = F.struct(
        F.col("month").alias("month"), F.when(followed, F.col("prev")).otherwise(zero).alias("prev_gsv"),
        F.when(F.col("before").isNull(), F.col("gsv")).otherwise(zero).alias("new_gsv"),
        F.when(F.col("before").isNotNull() & ~followed, F.col("gsv")).otherwise(zero).alias("returned_gsv"),
        F.when(followed & (change > 0), change).otherwise(zero).alias("grown_gsv"), F.when(followed & (change < 0), change).otherwise(zero).alias("shrunk_gsv"),
        zero.alias("lost_gsv"), F.col("gsv").alias("gsv"), F.when(F.col("before").isNull(), 1).otherwise(0).alias("new_customers"), none.alias("lost_customers"),
    )
    lost = F.struct(
        next_month.alias("month"), F.col("gsv").alias("prev_gsv"), zero.alias("new_gsv"), zero.alias("returned_gsv"), zero.alias("grown_gsv"), zero.alias("shrunk_gsv"),
        (-F.col("gsv")).alias("lost_gsv"), zero.alias("gsv"), none.alias("new_customers"), F.lit(1).alias("lost_customers"),
    )
    left = F.col("after").isNull() | (F.col("after") > next_month)
    parts = months.select(F.explode(F.when(left, F.array(now, lost)).otherwise(F.array(now))).alias("part")).select("part.*")

    first = (period.start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    every = parts.sparkSession.range(1).select(F.explode(F.sequence(lit_date(first), lit_date(period.end.replace(day=1)), F.expr("interval 1 month"))).alias("month"))
    amounts = ["prev_gsv", "new_gsv", "returned_gsv", "grown_gsv", "shrunk_gsv", "lost_gsv", "gsv"]
    sums = parts.groupBy("month").agg(*[F.sum(c).alias(c) for c in [*amounts, "new_customers", "lost_customers"]])
    return every.join(sums, "month", "left").select(
        month_key(F.col("month")).alias("month"), *[F.coalesce(c, zero).alias(c) for c in amounts],
        *[F.coalesce(c, none).cast("bigint").alias(c) for c in ("new_customers", "lost_customers")],
    )


def change_drivers(day_mart: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """Each province's change in sales against a year earlier, by volume, price per stop and service mix.

    One row per province and month of ``years`` with mart rows in both months. The
    volume effect is what the change in stops gives at the old sales per stop; the price
    effect what services sold in both months earn more per stop; mix is the rest.
    Effects under 1 VND are 0. All are NULL when the earlier month has no stops.
    """
    monthly = day_mart.groupBy("province", F.trunc("complete_date", "month").alias("month"), "service_type").agg(
        F.coalesce(F.sum("gsv_excluded_vat"), F.lit(0.0)).alias("v"), F.coalesce(F.sum("stoppoint"), F.lit(0.0)).alias("q")
    )
    # each month counts for itself and, as the earlier one, for the month a year later
    roles = F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("now")), F.struct(F.add_months("month", 12).alias("month"), F.lit(0).alias("now")))
    both = monthly.withColumn("role", F.explode(roles)).groupBy("province", F.col("role.month").alias("month"), "service_type").agg(
        *[F.sum(F.when(F.col("role.now") == now, F.col(c))).alias(f"{c}{now}") for c in "vq" for now in (0, 1)]
    )
    price = F.when((F.col("q0") > 0) & (F.col("q1") > 0), F.col("v1") - F.col("q1") * F.col("v0") / F.col("q0"))
    total = both.groupBy("province", "month").agg(*[F.sum(c).alias(c) for c in ("v0", "v1", "q0", "q1")], F.coalesce(F.sum(price), F.lit(0.0)).alias("price"))
    total = total.filter(F.col("v0").isNotNull() & F.col("v1").isNotNull() & F.year("month").isin(*years))
    volume = (F.col("q1") - F.col("q0")) * F.col("v0") / F.col("q0")
    effects = {"volume_effect": volume, "price_effect": F.col("price"), "mix_effect": F.col("v1") - F.col("v0") - volume - F.col("price")}
    return total.select(
        "province", month_key(F.col("month")).alias("month"), F.col("v0").alias("prev_gsv"), F.col("v1").alias("gsv"),
        *[F.when(F.col("q0") != 0, F.when(F.abs(effect) < 1, F.lit(0.0)).otherwise(effect)).alias(name) for name, effect in effects.items()],
    )


def net_sales_bridge(pnl_fact: DataFrame, enriched: DataFrame, period: ReportPeriod) -> DataFrame:
    """Monthly sales of the mart against true sales: repeated rows, restated orders and double matches.

    Facts equal in all columns are copies of one version of an order; the
    version that arrived last is current (ties: later day, then larger sales).
    mart_gsv = net_gsv + restated_gsv + repeats_gsv + fanout_gsv, each version in its own month.
    """
    value = F.coalesce("gsv_excluded_vat", F.lit(0.0))
    month = F.trunc("complete_date", "month").alias("month")
    versions = window_facts(pnl_fact, period).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    newest = Window.partitionBy("order_id").orderBy(F.desc("loaded_at"), F.desc("complete_date"), F.desc_nulls_last("gsv_excluded_vat"), F.xxhash64(*FACT_COLUMNS))
    versions = versions.withColumn("place", F.row_number().over(newest))
    facts = versions.groupBy(month).agg(
        F.sum(value * (F.col("copies") - 1)).alias("repeats_gsv"), F.sum(F.when(F.col("place") > 1, value).otherwise(0.0)).alias("restated_gsv"),
        F.sum(F.when(F.col("place") == 1, value).otherwise(0.0)).alias("net_gsv"), F.sum(value * F.col("copies")).alias("fact_gsv"),
    )
    counted = enriched.groupBy(month).agg(F.sum(value).alias("mart_gsv"))
    return facts.join(counted, "month").select(
        month_key(F.col("month")).alias("month"), "mart_gsv", (F.col("mart_gsv") - F.col("fact_gsv")).alias("fanout_gsv"), "repeats_gsv", "restated_gsv", "net_gsv"
    )
