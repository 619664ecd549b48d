"""How much of a month's business is still to arrive, judged by how earlier months filled up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.config import ReportPeriod
from pnlcast.functions.dates import lit_date, local_date, month_key
from pnlcast.operators.mart import window_facts
from pnlcast.schemas import MEASURES


def completion_estimate(pnl_fact: DataFrame, period: ReportPeriod) -> DataFrame:
    """Expected final total of each measure and month, from what arrived by the end of ``period``.

    A fact's age is the number of calendar months from its day to its arrival. From one age
    to the next, months grow by the ratio of their summed totals at both ages,
    taken over all months old enough to show both (1 where the earlier total isn't
    above 0). ``growth`` multiplies the steps that a month has still ahead of it, up to
    the age of the oldest month, and ``expected`` is ``arrived * growth``. Facts that arrived
    after the period change nothing.

    The facts are summed once, by month and age; at most one row per pair of months is left.
    """
    first, last = lit_date(period.start.replace(day=1)), lit_date(period.end.replace(day=1))

    def months_from(start: F.Column, end: F.Column) -> F.Column:
        return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("int")

    month = F.trunc("complete_date", "month")
    age = F.greatest(F.lit(0), months_from(month, local_date(F.col("loaded_at"))))
    sums = window_facts(pnl_fact, period).groupBy(month.alias("month"), age.alias("age")).agg(*[F.sum(m).alias(m) for m in MEASURES])
    sums = sums.unpivot(["month", "age"], MEASURES, "measure", "part")

    grid = pnl_fact.sparkSession.range(1).select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    grid = grid.withColumn("so_far", months_from(F.col("month"), last)).withColumn("age", F.explode(F.sequence(F.lit(0), F.col("so_far"))))
    grid = grid.withColumn("measure", F.explode(F.array(*[F.lit(m) for m in MEASURES])))
    by_age = Window.partitionBy("measure", "month").orderBy("age")
    known = grid.join(sums, ["measure", "month", "age"], "left").withColumn("total", F.sum(F.coalesce("part", F.lit(0.0))).over(by_age))
    known = known.withColumn("next", F.lead("total").over(by_age))

    steps = known.filter(F.col("next").isNotNull()).groupBy("measure", "age").agg(F.sum("total").alias("before"), F.sum("next").alias("after"))
    step = F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)
    ahead = Window.partitionBy("measure").orderBy(F.desc("age"))
    growth = steps.withColumn("step", step).select("measure", F.col("age").alias("so_far"), F.product("step").over(ahead).alias("growth"))
    arrived = known.filter(F.col("age") == F.col("so_far")).join(growth, ["measure", "so_far"], "left")
    growth = F.coalesce("growth", F.lit(1.0))
    return arrived.select(
        "measure", month_key(F.col("month")).alias("month"), F.col("total").alias("arrived"), growth.alias("growth"), (F.col("total") * growth).alias("expected")
    )
