"""Forecasts of monthly, quarterly and yearly totals with bands for the totals themselves.

Summed daily bounds are too wide for the noise of single days, which partly cancels, and a
band of independent days is too narrow for a wrong level, which doesn't. A day's
band has both parts, so here they are taken apart and added up each in its own way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.config import STANDARD, ForecastSpec
from pnlcast.functions.dates import lit_date
from pnlcast.operators import forecast as fc
from pnlcast.schemas import MEASURES
from pnlcast.session import materialize

PERIODS = ("month", "quarter", "year")
SERIES = ["made_on", "measure", "service_type"]


def known_series(daily: DataFrame) -> DataFrame:
    """Daily values (SERIES, ds, y) known at each ``made_on``, with days without rows as 0.

    A series runs from its first day to the day before ``made_on``; one with rows on
    fewer than two days is left out.
    """
    known = daily.filter(F.col("ds") < F.col("made_on")).groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("known"), F.min("ds").alias("first")  # one entry per day
    )
    days = known.filter(F.size("known") > 1).select(*SERIES, "known", F.explode(F.sequence("first", F.date_sub("made_on", 1))).alias("ds"))
    return days.select(*SERIES, "ds", F.coalesce(F.try_element_at("known", F.col("ds")), F.lit(0.0)).alias("y"))


def period_totals(day_mart: DataFrame, calendar: DataFrame, made_on: tuple[dt.date, ...], spec: ForecastSpec = STANDARD) -> DataFrame:
    """Totals of every measure and service type for the year that begins on each day of ``made_on``.

    Each forecast knows only the days before it was made. One row per month, quarter and
    year (``period``, ``start``): ``forecast_value``, ``forecast_lower`` and ``forecast_upper``,
    all NULL when the series had rows on fewer than two days, and ``actual``, the real total, 0 if none
    and NULL for years after the mart's last day.

    Within a period the noise of days adds up as squares, while level errors add up in full.
    """
    days = day_mart.filter("complete_date is not null").groupBy(F.col("complete_date").alias("ds"), "service_type").agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES])
    daily = materialize(days.unpivot(["ds", "service_type"], MEASURES, "measure", "y").withColumn("made_on", F.explode(F.array(*[lit_date(d) for d in made_on]))))
    models = materialize(fc.fit_models(known_series(daily), SERIES, calendar, spec))

    year = F.sequence(F.col("made_on"), F.date_sub(F.add_months("made_on", 12), 1))
    ahead = daily.select(*SERIES).distinct().withColumn("ds", F.explode(year)).join(daily, [*SERIES, "ds"], "left")
    scored = fc.score(models, ahead, SERIES, calendar, spec)
    noise = models.select(*SERIES, *[(F.col(f"ahead_{side}") * F.col("y_scale")).alias(f"{side}_noise") for side in ("lower", "upper")])
    scored = scored.join(noise, SERIES, "left")

    def half_width(side: str) -> F.Column:
        whole, own = F.pow(F.col(f"forecast_{side}") - F.col("forecast_value"), 2), F.pow(F.col(f"{side}_noise"), 2)
        return F.sqrt(F.sum(own) + F.pow(F.sum(F.sqrt(F.greatest(whole - own, F.lit(0.0)))), 2))

    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("ds", p).alias("start")) for p in PERIODS]))
    value = F.sum("forecast_value")
    totals = scored.withColumn("in", period).groupBy(*SERIES, "in").agg(
        value.alias("forecast_value"), (value - half_width("lower")).alias("forecast_lower"), (value + half_width("upper")).alias("forecast_upper"),
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("actual"),
    )
    last = day_mart.agg(F.max("complete_date")).scalar()
    return totals.select(
        *SERIES, "in.period", "in.start", "forecast_value", "forecast_lower", "forecast_upper", F.when(F.col("made_on") <= last, F.col("actual")).alias("actual")
    )
