"""Monthly roll-up of a daily forecast, peaks, anomalies and accuracy checks.

All functions are pure: they read their input frames and return new ones, so
a report can be run any number of times on the same forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.functions.dates import lit_date, month_key
from pnlcast.functions.labels import display_unit, magnitude_label

FORECAST_COLS = ["forecast_value", "forecast_lower", "forecast_upper", "trend"]


def monthly_forecast(daily: DataFrame, start: dt.date, keys: list[str] | None = None) -> DataFrame:
    """Monthly sums of the daily forecast, band, trend and actuals from ``start``.

    The bounds are sums of daily bounds, not a monthly interval. ``y`` is
    NULL for a month without actuals.
    """
    keys = list(keys or [])
    return (
        daily.filter(F.col("date") >= lit_date(start))
        .groupBy(*keys, month_key(F.col("date")).alias("month"))
        .agg(F.sum("y").alias("y"), *[F.sum(c).alias(c) for c in FORECAST_COLS])
    )


def monthly_report(daily: DataFrame, start: dt.date, keys: list[str] | None = None) -> DataFrame:
    """Monthly actuals beside forecast, band and trend, with display unit and label."""
    keys = list(keys or [])
    monthly = monthly_forecast(daily, start, keys)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return monthly.select(
        *keys, "month", "y", *FORECAST_COLS,
        display_unit(F.max("forecast_value").over(w)).alias("unit"),
        magnitude_label(F.col("forecast_value")).alias("label"),
    )


def peaks(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Largest daily and monthly forecast and when they occur (earliest on ties)."""
    d = daily.filter(F.col("forecast_value").isNotNull()).agg(
        F.max("forecast_value").alias("max_daily"),
        F.min_by("date", F.struct(-F.col("forecast_value"), F.col("date"))).alias("max_daily_date"),
    )
    m = monthly.filter(F.col("forecast_value").isNotNull()).agg(
        F.max("forecast_value").alias("max_monthly"),
        F.min_by("month", F.struct(-F.col("forecast_value"), F.col("month"))).alias("max_monthly_month"),
    )
    stacked = d.unionByName(m, allowMissingColumns=True)
    return stacked.agg(
        F.max("max_daily").alias("max_daily"),
        F.max("max_daily_date").alias("max_daily_date"),
        F.max("max_monthly").alias("max_monthly"),
        F.max("max_monthly_month").alias("max_monthly_month"),
    )


def anomalies(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Observed days outside the band: ``low`` below it, ``high`` above it."""
    keys = list(keys or [])
    y = F.col("y")
    direction = F.when(y < F.col("forecast_lower"), "low").when(y > F.col("forecast_upper"), "high")
    return (
        daily.filter(y.isNotNull())
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .select(*keys, "date", "y", "forecast_value", "forecast_lower", "forecast_upper", "direction")
    )


def interval_coverage(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Share of observed days inside their own band, per series."""
    rows = daily.filter((F.col("status") == "ok") & F.col("y").isNotNull())
    inside = (F.col("forecast_lower") <= F.col("y")) & (F.col("y") <= F.col("forecast_upper"))
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_obs"), F.count(F.when(inside, 1)).alias("inside"))
        .withColumn("coverage", F.col("inside") / F.col("n_obs"))
    )


def accuracy(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: observed days, actual and predicted sums, MAPE and band coverage."""
    rows = scored.filter(F.col("y").isNotNull())
    inside = (F.col("forecast_lower") <= F.col("y")) & (F.col("y") <= F.col("forecast_upper"))
    ape = F.when(F.col("y") != 0, F.abs(F.col("forecast_value") - F.col("y")) / F.abs(F.col("y")))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("y").alias("actual"),
        F.sum("forecast_value").alias("predicted"),
        F.avg(ape).alias("mape"),
        (F.count(F.when(inside, 1)) / F.count(F.lit(1))).alias("coverage"),
    )
