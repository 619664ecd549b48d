"""Forecast jobs: features, fits, scoring, the application's truck forecast and its reports.

Fits are the expensive step; a job that uses a model table more than once
checkpoints it (reliably, in the session's checkpoint folder) so the fit runs
once.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcast.config import DECLARED, PRESETS, REPORT_START, SNAPSHOT_PERIOD, STANDARD, ForecastSpec, ReportPeriod
from pnlcast.functions.dates import in_window, lit_date
from pnlcast.operators import forecast as fc
from pnlcast.operators import maintenance, mart, report, series
from pnlcast.operators.period_totals import period_totals
from pnlcast.operators.plan import yearly_plan
from pnlcast.operators.requests import ForecastRequest, check_forecast_requests, requested_forecasts
from pnlcast.plans import mart_jobs, table_jobs
from pnlcast.session import materialize, run_folder
from pnlcast.sources.export import export_csv
from pnlcast.sources.tables import read_table

PERIOD = SNAPSHOT_PERIOD
SLICE = ["province", "service_type"]
TRUCK = {"service_type": "truck"}
BACKTEST_CUTOFFS = (dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1), dt.date(2025, 10, 1))
BACKTEST_DAYS = 90
MONTH_TO_DATE = dt.date(2025, 12, 15)
PLAN_YEAR = 2026
#: Days on which the year then beginning is forecast: one to judge by, one to plan with.
TOTALS_MADE_ON = (dt.date(2025, 1, 1), dt.date(2026, 1, 1))
#: Forecasts that are made when a job names none.
FORECASTS = (
    ForecastRequest("all_gsv", "gsv_excluded_vat"),
    ForecastRequest("bike_sgn_gsv", "gsv_excluded_vat", {"service_type": "bike", "province": "sgn"}),
    ForecastRequest("han_stops", "stoppoint", {"province": "han"}, dt.date(2024, 1, 1), 90),
)


def _calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "holiday_calendar")


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = [read_table(spark, source_dir, t) for t in ("pnl_fact", "key_account", "contact", "bd_account")]
    return mart.pnl_mart(*sources, period=PERIOD)


def slice_series(spark: SparkSession, source_dir: str, measure: str = "gsv_excluded_vat", keys=SLICE) -> DataFrame:
    return series.daily_series(_mart(spark, source_dir), measure, keys=list(keys))


def _truck_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.daily_series(_mart(spark, source_dir), "gsv_excluded_vat", TRUCK)


def _kept_models(models: DataFrame) -> DataFrame:
    return materialize(models)


# -- features ---------------------------------------------------------------

def holiday_day_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.holiday_day_features(_calendar(spark, source_dir), DECLARED.country)


def seasonality_features(spark: SparkSession, source_dir: str, spec: ForecastSpec = DECLARED) -> DataFrame:
    """Fourier terms for each fact day of the period and each day of the horizon after it."""
    facts = read_table(spark, source_dir, "pnl_fact")
    hist = facts.filter(in_window(F.col("complete_date"), PERIOD.start, PERIOD.end)).select(
        F.col("complete_date").alias("ds")
    ).distinct()
    horizon_end = PERIOD.as_of + dt.timedelta(days=spec.horizon_days - 1)
    future = (
        hist.agg(F.count(F.lit(1)).alias("_n"))
        .select(F.explode(F.sequence(lit_date(PERIOD.as_of), lit_date(horizon_end))).alias("ds"))
    )
    return fc.seasonality_features(hist.unionByName(future).distinct(), spec)


def series_scaling_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.series_stats(slice_series(spark, source_dir), SLICE)


def trend_changepoint_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.changepoint_grid(slice_series(spark, source_dir), SLICE, DECLARED)


def future_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.future_frame(slice_series(spark, source_dir), SLICE, DECLARED.horizon_days)


# -- fits and forecasts -------------------------------------------------------

def forecast_model_fit(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Model table: one fitted model per (province, service type) slice."""
    return fc.fit_models(slice_series(spark, source_dir), SLICE, _calendar(spark, source_dir), spec)


def forecast_scoring(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Store the slice model table, read it back and score it on every slice's days."""
    root = run_folder(spark, "forecast_scoring")
    calendar = _calendar(spark, source_dir)
    s = materialize(slice_series(spark, source_dir))
    fc.fit_models(s, SLICE, calendar, spec).write.mode("errorifexists").parquet(f"{root}/models")
    models = spark.read.parquet(f"{root}/models")
    days = fc.future_frame(s, SLICE, spec.horizon_days)
    return fc.score(models, days, SLICE, calendar, spec)


def forecast_all_slices(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Daily sales forecast of every (province, service type) slice, 365 days ahead."""
    return fc.forecast(slice_series(spark, source_dir), SLICE, _calendar(spark, source_dir), spec)


def slice_forecast(
    spark: SparkSession,
    source_dir: str,
    measure: str = "gsv_excluded_vat",
    where: dict[str, str] | None = None,
    horizon: int = STANDARD.horizon_days,
    period: ReportPeriod = PERIOD,
) -> DataFrame:
    """Daily forecast of one measure over the mart rows that ``where`` selects.

    ``where`` maps mart columns to values; without it the whole business is one series.
    """
    daily = series.daily_series(mart_jobs.pnl_mart(spark, source_dir, period), measure, where)
    spec = dataclasses.replace(STANDARD, horizon_days=horizon)
    return fc.forecast(daily, [], _calendar(spark, source_dir), spec)


SEGMENT = ["province", "service_type", "customer_type", "project"]


def forecast_segments(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Daily sales forecast of every (province, service type, customer type, project) segment."""
    return fc.forecast(slice_series(spark, source_dir, keys=SEGMENT), SEGMENT, _calendar(spark, source_dir), spec)


def forecast_stoppoint_by_province(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Daily stop-count forecast per province, 365 days ahead."""
    s = slice_series(spark, source_dir, "stoppoint", ["province"])
    return fc.forecast(s, ["province"], _calendar(spark, source_dir), spec)


def forecast_on_request(spark: SparkSession, source_dir: str, requests: Sequence[ForecastRequest] = FORECASTS) -> DataFrame:
    """Forecasts of any slices, measures, history starts and horizons, several in one job."""
    check_forecast_requests(list(requests))
    return requested_forecasts(_mart(spark, source_dir), list(requests), _calendar(spark, source_dir))


def stops_plan_reconciled(spark: SparkSession, source_dir: str, year: int = PLAN_YEAR) -> DataFrame:
    """Daily stops planned for a year by province and service type, agreeing with services and total."""
    return yearly_plan(_mart(spark, source_dir), _calendar(spark, source_dir), "stoppoint", year)


def period_totals_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly, quarterly and yearly totals per measure and service type, with bands for the totals."""
    return period_totals(materialize(_mart(spark, source_dir)), _calendar(spark, source_dir), TOTALS_MADE_ON)


def forecast_interval_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.interval_coverage(forecast_all_slices(spark, source_dir), SLICE)


def truck_forecast_from(stored_mart: DataFrame, calendar: DataFrame, spec: ForecastSpec = STANDARD) -> DataFrame:
    """The application's forecast: daily truck sales from the stored mart, 365 days ahead."""
    s = materialize(series.daily_series(stored_mart, "gsv_excluded_vat", TRUCK))
    models = _kept_models(fc.fit_models(s, [], calendar, spec))
    return fc.forecast(s, [], calendar, spec, models=models).drop("status")


def truck_gsv_forecast(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Refresh the stored mart, forecast truck sales and export the daily forecast as CSV."""
    ws = table_jobs.prepared_workspace(spark, source_dir, "truck_gsv_forecast")
    sources = [read_table(spark, source_dir, t) for t in ("pnl_fact", "key_account", "contact", "bd_account")]
    maintenance.refresh("append", ws.mart, ws.log, *sources, period=PERIOD)
    daily = truck_forecast_from(ws.mart.read(), _calendar(spark, source_dir), spec)
    export_csv(daily.orderBy("date"), f"{ws.root}/exports/gsv_truck.csv")
    return daily


def forecast_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.monthly_report(truck_gsv_forecast(spark, source_dir), REPORT_START)


def peak_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    daily = truck_gsv_forecast(spark, source_dir)
    return report.peaks(daily, report.monthly_forecast(daily, REPORT_START))


def daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.anomalies(truck_gsv_forecast(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Rolling-origin accuracy: fit before each cutoff, score the next 90 days.

    All cutoffs are fitted in one job: the series is copied once per cutoff
    with only the days before it, and the cutoff is the series key.
    """
    calendar = _calendar(spark, source_dir)
    s = _truck_series(spark, source_dir)
    copies = s.withColumn("cutoff", F.explode(F.array(*[lit_date(c) for c in BACKTEST_CUTOFFS])))
    history = copies.filter(F.col("ds") < F.col("cutoff"))
    models = fc.fit_models(history.select("cutoff", "ds", "y"), ["cutoff"], calendar, spec)
    ahead = copies.filter(
        (F.col("ds") >= F.col("cutoff")) & (F.col("ds") < F.date_add(F.col("cutoff"), BACKTEST_DAYS))
    )
    scored = fc.score(models, ahead.select("cutoff", "ds", "y"), ["cutoff"], calendar, spec)
    return report.accuracy(scored, ["cutoff"])


def forecast_preset_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest accuracy of each seasonality preset on the truck series, side by side.

    The declared preset (orders 100, wide priors) and the standard one
    (orders 10 and 3, higher harmonics held back) answer which setting forecasts better.
    """
    parts = [
        forecast_backtest(spark, source_dir, spec).withColumn("preset", F.lit(name))
        for name, spec in PRESETS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("preset", "cutoff", "n_days", "actual", "predicted", "mape", "coverage")


def holiday_effects(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Fitted effect in VND per day of each holiday that falls on an observed day."""
    calendar = _calendar(spark, source_dir)
    s = materialize(_truck_series(spark, source_dir))
    model = fc.fit_models(s, [], calendar, spec)
    effects = model.select(
        F.explode(F.arrays_zip("holiday_names", "holiday_effects")).alias("e"), "y_scale"
    ).select(F.col("e.holiday_names").alias("holiday"), (F.col("e.holiday_effects") * F.col("y_scale")).alias("effect"))
    hol = calendar.filter(F.col("country") == spec.country).select("ds", "holiday").distinct()
    days = hol.join(s.select("ds"), "ds", "left_semi").groupBy("holiday").agg(
        F.countDistinct("ds").alias("n_days")
    )
    return days.join(effects, "holiday").select("holiday", "n_days", "effect")


def month_to_date_vs_forecast(spark: SparkSession, source_dir: str, spec: ForecastSpec = STANDARD) -> DataFrame:
    """December 2025 so far plus the forecast of its remaining days."""
    calendar = _calendar(spark, source_dir)
    s = materialize(_truck_series(spark, source_dir).filter(F.col("ds") <= lit_date(MONTH_TO_DATE)))
    month_start = MONTH_TO_DATE.replace(day=1)
    month_end = dt.date(MONTH_TO_DATE.year + (MONTH_TO_DATE.month == 12), MONTH_TO_DATE.month % 12 + 1, 1) - dt.timedelta(days=1)
    actual = s.filter(F.col("ds") >= lit_date(month_start)).agg(F.sum("y").alias("actual_to_date"))
    models = fc.fit_models(s, [], calendar, spec)
    rest = spark.range((month_end - MONTH_TO_DATE).days).select(
        F.date_add(lit_date(MONTH_TO_DATE), F.col("id").cast("int") + 1).alias("ds")
    )
    scored = fc.score(models, rest, [], calendar, spec).agg(
        F.sum("forecast_value").alias("rest_forecast"),
        F.sum("forecast_lower").alias("rest_lower"),
        F.sum("forecast_upper").alias("rest_upper"),
    )
    stacked = actual.unionByName(scored, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("actual_to_date", "rest_forecast", "rest_lower", "rest_upper")]
    )
    return stacked.select(
        F.coalesce("actual_to_date", F.lit(0.0)).alias("actual_to_date"),
        "rest_forecast", "rest_lower", "rest_upper",
        (F.coalesce("actual_to_date", F.lit(0.0)) + F.col("rest_forecast")).alias("projected"),
    )
