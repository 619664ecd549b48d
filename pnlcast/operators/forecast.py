"""Forecasting any number of daily series in one Spark job.

A series frame is ``(keys..., ds, y)``. The steps:

* :func:`fit_models` shuffles the daily rows by series and fits each series
  in a grouped pandas function (the only Python stage). A series has at most
  one row per day, so no group grows with the number of facts. The result is
  a model table with one row per series.
* :func:`score` joins any days to the model table and computes trend,
  forecast and band with built-in expressions: seasonal terms are read from
  per-series lookup tables indexed by the day number, so scoring costs a few
  array reads per row whatever the Fourier order.
* :func:`forecast` does both over the observed days plus a horizon.

The band is the central predictive interval. On observed days it spans the
empirical quantiles of the series' residuals (sales noise is heavy-tailed, so a
normal band would be too wide on ordinary days). On later days it spans those of
the leave-one-out residuals, widened by how far the level of the series' own earlier
forecasts was off at the same distance: the series is also fitted as it was known
91, 182, 273 and 364 days before its end. Series too short for that are widened
by the variance of the coefficients and of future trend changes, whose rate and
size are those of the fitted changepoints.
"""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlcast.config import DECLARED, STANDARD, ForecastSpec
from pnlcast.operators.joins import size_checked_broadcast
from pnlcast.operators.level_errors import STEP_DAYS, level_errors
from pnlcast.operators.model_fit import fit_series
from pnlcast.session import materialize

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("first_ds", T.DateType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("trend_slope", T.DoubleType()),
    T.StructField("trend_offset", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("delta_scale", T.DoubleType()),
    T.StructField("season_lengths", T.ArrayType(T.IntegerType())),
    T.StructField("season_offsets", T.ArrayType(T.IntegerType())),
    T.StructField("season_values", T.ArrayType(T.DoubleType())),
    T.StructField("holiday_names", T.ArrayType(T.StringType())),
    T.StructField("holiday_effects", T.ArrayType(T.DoubleType())),
    T.StructField("band_lower", T.DoubleType()),
    T.StructField("band_upper", T.DoubleType()),
    T.StructField("ahead_lower", T.DoubleType()),
    T.StructField("ahead_upper", T.DoubleType()),
    T.StructField("ahead_variance", T.ArrayType(T.DoubleType())),
    T.StructField("level_errors", T.ArrayType(T.DoubleType())),
    T.StructField("converged", T.BooleanType()),
]

EPOCH = dt.date(1970, 1, 1)


def holiday_day_features(calendar: DataFrame, country: str = "VN") -> DataFrame:
    """One row per holiday date: its distinct names in ascending order and their number."""
    return (
        calendar.filter(F.col("country") == country)
        .groupBy("ds")
        .agg(F.array_sort(F.collect_set("holiday")).alias("holidays"))
        .withColumn("n_holidays", F.size("holidays").cast("int"))
    )


def fourier_terms(day_number: Column, period: float, order: int) -> Column:
    """``[sin(2*pi*1*d/P), cos(2*pi*1*d/P), ..., sin(2*pi*N*d/P), cos(2*pi*N*d/P)]``."""
    pairs = F.transform(
        F.sequence(F.lit(1), F.lit(order)),
        lambda n: F.array(
            F.sin(F.lit(2 * math.pi) * n * day_number / F.lit(period)),
            F.cos(F.lit(2 * math.pi) * n * day_number / F.lit(period)),
        ),
    )
    return F.flatten(pairs)


def seasonality_features(days: DataFrame, spec: ForecastSpec = DECLARED) -> DataFrame:
    """Fourier terms of every seasonality of ``spec`` for each day ``ds``."""
    d = F.unix_date(F.col("ds")).cast("double")
    return days.select(
        "ds", *[fourier_terms(d, s.period, s.order).alias(s.name) for s in spec.seasonalities]
    )


def series_stats(series: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: observation count, first and last day, and value scale."""
    scale = F.max(F.abs("y"))
    return series.filter(F.col("y").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.when(scale == 0, F.lit(1.0)).otherwise(scale).alias("y_scale"),
    )


def changepoint_grid(series: DataFrame, keys: list[str], spec: ForecastSpec = DECLARED) -> DataFrame:
    """Candidate changepoint days per series: positions ``round(j*(H-1)/S)``,
    half to even, of the ascending days, for ``j = 1..S``.

    Days are numbered with a window per series, which holds one row per day.
    """
    obs = series.filter(F.col("y").isNotNull())
    w = Window.partitionBy(*keys).orderBy("ds") if keys else Window.orderBy("ds")
    numbered = obs.select(*keys, "ds", (F.row_number().over(w) - 1).alias("position"))
    h = F.floor(F.lit(spec.changepoint_range) * F.col("n")).cast("int")
    s = F.greatest(F.lit(0), F.least(F.lit(spec.n_changepoints), h - 1))
    grid = (
        obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("H", h)
        .withColumn("S", s)
        .filter(F.col("S") > 0)
        .withColumn("j", F.explode(F.sequence(F.lit(1), F.col("S"))))
        .withColumn(
            "position",
            F.bround(F.col("j") * (F.col("H") - 1) / F.col("S"), 0).cast("int"),
        )
        .select(*keys, F.col("j").cast("int").alias("j"), "position")
    )
    g = grid.alias("g")
    nb = numbered.alias("nb")
    cond = F.col("g.position") == F.col("nb.position")
    for k in keys:
        cond = cond & F.col(f"g.{k}").eqNullSafe(F.col(f"nb.{k}"))
    return g.join(nb, cond).select(*[F.col(f"g.{k}").alias(k) for k in keys], "g.j", F.col("g.position"), "nb.ds")


def future_days(stats: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    """The ``horizon`` consecutive days after each series' last observed day."""
    if horizon <= 0:
        return stats.select(*keys, F.col("last_ds").alias("ds")).limit(0)
    return stats.select(
        *keys,
        F.explode(
            F.sequence(F.date_add("last_ds", 1), F.date_add("last_ds", horizon))
        ).alias("ds"),
    )


def future_frame(series: DataFrame, keys: list[str], horizon: int = 365) -> DataFrame:
    """Observed days (``is_future`` false) plus the horizon after each series' last day."""
    obs = series.filter(F.col("y").isNotNull()).select(*keys, "ds", F.lit(False).alias("is_future"))
    fut = future_days(series_stats(series, keys), keys, horizon).withColumn("is_future", F.lit(True))
    return obs.unionByName(fut)


def _with_holidays(days: DataFrame, calendar: DataFrame, country: str) -> DataFrame:
    # The calendar holds one row per holiday date: bounded by the calendar, not the data.
    hol = size_checked_broadcast(holiday_day_features(calendar, country).select(
        F.col("ds").alias("h_ds"), "holidays"
    ))
    return days.join(hol, days.ds == hol.h_ds, "left").drop("h_ds")


def _fit_group_fn(keys: list[str], spec: ForecastSpec):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        day = (pd.to_datetime(pdf["ds"]) - pd.Timestamp(EPOCH)).dt.days.to_numpy()
        y = pdf["y"].astype(float).to_numpy()
        hol = [list(h) if h is not None and not (isinstance(h, float)) else None for h in pdf["holidays"]]
        r = fit_series(day, y, hol, spec)
        row = {k: pdf[k].iloc[0] for k in keys}

        def as_date(v):
            return None if v is None else EPOCH + dt.timedelta(days=int(v))

        row.update(
            status=r.status, n_obs=r.n_obs, first_ds=as_date(r.first_day), last_ds=as_date(r.last_day),
            y_scale=r.y_scale, trend_slope=r.k, trend_offset=r.m, sigma=r.sigma, changepoints=r.changepoints, deltas=r.deltas,
            delta_scale=r.delta_scale, season_lengths=r.season_lengths, season_offsets=r.season_offsets,
            season_values=r.season_values, holiday_names=r.holiday_names, holiday_effects=r.holiday_effects,
            band_lower=r.band_lower, band_upper=r.band_upper, ahead_lower=r.ahead_lower, ahead_upper=r.ahead_upper,
            ahead_variance=r.ahead_variance, level_errors=level_errors(day, y, hol, spec, r), converged=r.converged,
        )
        return pd.DataFrame([row])

    return fit


def model_schema(series: DataFrame, keys: list[str]) -> T.StructType:
    clash = set(keys) & {f.name for f in MODEL_FIELDS}
    if clash:
        raise ValueError(f"series keys {sorted(clash)} clash with model table columns; rename them")
    key_fields = [series.schema[k] for k in keys]
    return T.StructType(key_fields + MODEL_FIELDS)


def fit_models(
    series: DataFrame, keys: list[str], calendar: DataFrame, spec: ForecastSpec = STANDARD
) -> DataFrame:
    """One model row per series (``status`` 'failed' below two observed days).

    ``converged`` is false where the fit stopped at its iteration limit.

    With ``keys=[]`` the single series is grouped on a constant.
    """
    rows = _with_holidays(series.filter(F.col("y").isNotNull()), calendar, spec.country)
    group_keys = keys
    if not keys:
        rows = rows.withColumn("_series", F.lit(0))
        group_keys = ["_series"]
    schema = model_schema(rows, group_keys)
    fitted = rows.select(*group_keys, "ds", "y", "holidays").groupBy(*group_keys).applyInPandas(
        _fit_group_fn(group_keys, spec), schema
    )
    return fitted.drop("_series") if not keys else fitted


def _z(width: float) -> float:
    return NormalDist().inv_cdf(0.5 + width / 2)


def score(
    models: DataFrame,
    days: DataFrame,
    keys: list[str],
    calendar: DataFrame,
    spec: ForecastSpec = STANDARD,
) -> DataFrame:
    """Trend, forecast and band of each model on its series' rows of ``days``.

    ``days`` has the key columns and ``ds`` (other columns pass through).
    Failed models give NULL forecasts.
    """
    d = _with_holidays(days, calendar, spec.country)
    m = models.select(*keys, *[f.name for f in MODEL_FIELDS])
    join_keys = keys
    if not keys:
        # A single series: both sides carry the same constant series key.
        d = d.withColumn("_series", F.lit(0))
        m = m.withColumn("_series", F.lit(0))
        join_keys = ["_series"]
    # Model columns get a prefix so that no key or day column can clash with them.
    m = m.select(
        *[F.col(k).alias(f"_m_{k}") for k in join_keys],
        *[F.col(f.name).alias(f"_m_{f.name}") for f in MODEL_FIELDS],
    )
    cond = F.lit(True)
    for k in join_keys:
        cond = cond & d[k].eqNullSafe(m[f"_m_{k}"])
    j = d.join(m, cond, "left").drop(*[f"_m_{k}" for k in join_keys])

    def c(name: str):
        return F.col(f"_m_{name}")

    day = F.unix_date(F.col("ds"))
    span = (F.unix_date(c("last_ds")) - F.unix_date(c("first_ds"))).cast("double")
    t = (day - F.unix_date(c("first_ds"))).cast("double") / span
    hinge = F.aggregate(
        F.zip_with(c("changepoints"), c("deltas"), lambda cp, dl: dl * F.greatest(t - cp, F.lit(0.0))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    trend_s = c("trend_slope") * t + c("trend_offset") + hinge
    n_seasons = F.size(c("season_lengths"))
    season_s = F.when(n_seasons > 0, F.aggregate(
        F.sequence(F.lit(0), n_seasons - 1),
        F.lit(0.0),
        lambda acc, i: acc + F.element_at(
            c("season_values"),
            F.element_at(c("season_offsets"), i + 1) + F.pmod(day, F.element_at(c("season_lengths"), i + 1)) + 1,
        ),
    )).otherwise(F.lit(0.0))
    effects = F.map_from_arrays(c("holiday_names"), c("holiday_effects"))
    holiday_s = F.coalesce(
        F.aggregate(
            F.coalesce(F.col("holidays"), F.array().cast("array<string>")),
            F.lit(0.0),
            lambda acc, h: acc + F.coalesce(F.try_element_at(effects, h), F.lit(0.0)),
        ),
        F.lit(0.0),
    )
    ahead = F.greatest(t - F.lit(1.0), F.lit(0.0))
    n_cp = F.size(c("changepoints")).cast("double")
    trend_var = F.lit(2.0 / 3.0) * n_cp * F.pow(c("delta_scale"), 2) * F.pow(ahead, 3)
    z = _z(spec.interval_width)
    ok = c("status") == "ok"
    yhat = (trend_s + season_s + holiday_s) * c("y_scale")
    # Noise quantiles, widened after the history by known level errors, or by what coefficients and trend may add.
    # Days beyond the fitted horizon take the coefficient variance of its last day.
    days_ahead = F.datediff(F.col("ds"), c("last_ds"))
    later = days_ahead > 0
    coef_var = F.when(
        later & (F.size(c("ahead_variance")) > 0),
        F.element_at(c("ahead_variance"), F.greatest(F.lit(1), F.least(days_ahead, F.size(c("ahead_variance"))))),
    ).otherwise(F.lit(0.0))
    known_error = F.get(c("level_errors"), F.least(F.floor((days_ahead - 1) / STEP_DAYS), F.size(c("level_errors")) - 1).cast("int"))
    spread = F.coalesce(F.when(later, F.pow(known_error, 2)), F.lit(z * z) * (trend_var + coef_var))
    down = F.sqrt(F.pow(F.when(later, c("ahead_lower")).otherwise(c("band_lower")), 2) + spread) * c("y_scale")
    up = F.sqrt(F.pow(F.when(later, c("ahead_upper")).otherwise(c("band_upper")), 2) + spread) * c("y_scale")
    out = (
        j.withColumn("_yhat", yhat)
        .withColumn("trend", F.when(ok, trend_s * c("y_scale")))
        .withColumn("forecast_value", F.when(ok, F.col("_yhat")))
        .withColumn("forecast_lower", F.when(ok, F.col("_yhat") - down))
        .withColumn("forecast_upper", F.when(ok, F.col("_yhat") + up))
        .withColumn("status", c("status"))
    )
    passthrough = [c for c in days.columns if c not in keys and c != "ds"]
    return out.select(
        *keys, "ds", "status", "forecast_value", "forecast_lower", "forecast_upper", "trend", *passthrough
    )


def forecast(
    series: DataFrame,
    keys: list[str],
    calendar: DataFrame,
    spec: ForecastSpec = STANDARD,
    horizon: int | None = None,
    models: DataFrame | None = None,
) -> DataFrame:
    """Fit every series and score its observed days plus ``horizon`` days.

    Output: ``keys..., status, date, forecast_value, forecast_lower,
    forecast_upper, trend, y`` with ``y`` NULL in the horizon.
    """
    horizon = spec.horizon_days if horizon is None else horizon
    # The daily series feeds the fit, the horizon and the scored rows; it is
    # small (a row per series and day), so it is computed once and kept.
    obs = materialize(series.filter(F.col("y").isNotNull()).select(*keys, "ds", "y"))
    models = fit_models(obs, keys, calendar, spec) if models is None else models
    fut = future_days(series_stats(obs, keys), keys, horizon).withColumn("y", F.lit(None).cast("double"))
    days = obs.unionByName(fut)
    scored = score(models, days, keys, calendar, spec)
    return scored.select(
        *keys, "status", F.col("ds").alias("date"), "forecast_value", "forecast_lower",
        "forecast_upper", "trend", "y",
    )
