"""The monthly profit-and-loss statement of the revenue ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.config import ReportPeriod
from pnlcast.functions.dates import in_window, lit_date, month_key
from pnlcast.schemas import LEDGER_FEES

LINES = ["gsv", "gsv_excluded_vat", "aha_revenue", *LEDGER_FEES]
GROUP = ["level", "team", "sub_team"]


def ledger_statement(ledger: DataFrame, period: ReportPeriod) -> DataFrame:
    """Every money line of the ledger per month for the company, its teams and their sub-teams.

    One row per group, line and month of ``period``, also for months without ledger
    rows: ``amount``, ``year_to_date`` and ``previous_year`` (the amount twelve
    months earlier, NULL in the first year). A NULL team or sub-team is a group of its
    own. Sub-teams add up to their team and teams to the company. A ledger without
    rows in the period gives none.

    The ledger is summed by sub-team and month first; all else works on those few rows.
    """
    month = F.trunc("complete_date", "month").alias("month")
    rows = ledger.filter(in_window(F.col("complete_date"), period.start, period.end))
    sums = rows.groupBy("team", "sub_team", month).agg(*[F.coalesce(F.sum(line), F.lit(0.0)).alias(line) for line in LINES])

    def group(level: str, team: F.Column, sub_team: F.Column) -> F.Column:
        return F.struct(F.lit(level).alias("level"), team.alias("team"), sub_team.alias("sub_team"))

    nobody = F.lit(None).cast("string")
    groups = F.array(
        group("company", nobody, nobody), group("team", F.col("team"), nobody), group("sub_team", F.col("team"), F.col("sub_team"))
    )
    cells = sums.select(F.explode(groups).alias("group"), "month", *LINES).select("group.*", "month", *LINES)
    months = F.sequence(lit_date(period.start.replace(day=1)), lit_date(period.end), F.expr("interval 1 month"))
    every = cells.select(*GROUP).distinct().withColumn("month", F.explode(months))
    full = every.unionByName(cells, allowMissingColumns=True).groupBy(*GROUP, "month").agg(
        *[F.coalesce(F.sum(line), F.lit(0.0)).alias(line) for line in LINES]
    )
    lines = full.unpivot([*GROUP, "month"], LINES, "line", "amount")
    own = Window.partitionBy(*GROUP, "line").orderBy("month")
    year = Window.partitionBy(*GROUP, "line", F.year("month")).orderBy("month")
    return lines.select(
        *GROUP, "line", month_key(F.col("month")).alias("month"), "amount",
        F.sum("amount").over(year.rowsBetween(Window.unboundedPreceding, 0)).alias("year_to_date"), F.lag("amount", 12).over(own).alias("previous_year"),
    )
