"""Several extracts or forecasts asked for at once, answered in one job.

The mart is built once. Each of its rows is copied to the requests it belongs to,
whose number is that of a job's parameters, and one aggregation serves them all.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlcast.config import STANDARD, ForecastSpec
from pnlcast.functions.dates import date_bucket, lit_date
from pnlcast.operators import forecast as fc
from pnlcast.operators.mart import MART_GROUP
from pnlcast.schemas import MEASURES


@dataclass(frozen=True)
class ExtractRequest:
    """The mart from ``start`` up to the day before ``end``, by ``grain`` (any unknown one means day)."""

    name: str
    start: dt.date
    end: dt.date
    grain: str = "day"


@dataclass(frozen=True)
class ForecastRequest:
    """A daily forecast of ``measure`` over the mart rows whose columns equal ``where``, from ``start`` on."""

    name: str
    measure: str
    where: dict[str, str] = field(default_factory=dict)
    start: dt.date = dt.date(2023, 1, 1)
    horizon: int = STANDARD.horizon_days


def _distinct_names(requests: list) -> None:
    names = [request.name for request in requests]
    if len(set(names)) < len(names):
        raise ValueError(f"requests need names of their own: {names}")


def _copied(rows: DataFrame, matches: list[tuple[Column, Column]]) -> DataFrame:
    """Each row once per match: (condition, struct of what the match adds), as column ``_match``."""
    found = F.array_compact(F.array(*[F.when(condition, added) for condition, added in matches]))
    return rows.withColumn("_match", F.explode(found))


def extracts(day_mart: DataFrame, requests: list[ExtractRequest]) -> DataFrame:
    """The rows of a daily mart summed up for every request; ``complete_date`` is the first day of the bucket.

    A bucket that a request cuts holds only the days asked for. Requests without rows have none here.
    """
    _distinct_names(requests)
    day = F.col("complete_date")
    copies = _copied(day_mart, [
        ((day >= lit_date(r.start)) & (day < lit_date(r.end)), F.struct(F.lit(r.name).alias("request"), date_bucket(day, r.grain).alias("bucket"))) for r in requests
    ])
    keyed = copies.select("_match.request", F.col("_match.bucket").alias("complete_date"), *MART_GROUP[1:], *MEASURES)
    return keyed.groupBy("request", *MART_GROUP).agg(*[F.sum(m).alias(m) for m in MEASURES])


def check_forecast_requests(requests: list[ForecastRequest]) -> None:
    """Refuse unknown measures and columns before anything is computed."""
    _distinct_names(requests)
    for request in requests:
        if request.measure not in MEASURES:
            raise ValueError(f"request {request.name!r}: unknown measure {request.measure!r}; use one of {MEASURES}")
        unknown = set(request.where) - set(MART_GROUP)
        if unknown:
            raise ValueError(f"request {request.name!r}: the mart has no column {sorted(unknown)}")
        if request.horizon < 0:
            raise ValueError(f"request {request.name!r}: a horizon can't be negative")


def requested_forecasts(day_mart: DataFrame, requests: list[ForecastRequest], calendar: DataFrame, spec: ForecastSpec = STANDARD) -> DataFrame:
    """Forecasts of all requests from one pass over the mart and one grouped fit.

    Returns request, status, date, forecast_value, forecast_lower,
    forecast_upper, trend and y, as :func:`~pnlcast.operators.forecast.forecast` does per series. A request without any
    day has one row with status 'failed' and a NULL date.
    """
    check_forecast_requests(requests)
    matches = []
    for request in requests:
        condition = F.col("complete_date") >= lit_date(request.start)
        for column, value in request.where.items():
            condition = condition & (F.col(column) == F.lit(value))
        matches.append((condition, F.struct(F.lit(request.name).alias("request"), F.col(request.measure).cast("double").alias("value"))))
    copies = _copied(day_mart, matches).select("_match.request", F.col("complete_date").alias("ds"), "_match.value")
    series = copies.groupBy("request", "ds").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("y"))
    longest = max((request.horizon for request in requests), default=0)
    found = fc.forecast(series, ["request"], calendar, spec, horizon=longest)

    asked = day_mart.sparkSession.createDataFrame([(r.name, r.horizon) for r in requests], "request STRING, _horizon INT")
    last = found.groupBy("request").agg(F.max(F.when(F.col("y").isNotNull(), F.col("date"))).alias("_last"))
    joined = asked.join(last, "request", "left").join(found, "request", "left")
    kept = joined.filter(F.col("date").isNull() | (F.datediff("date", "_last") <= F.col("_horizon")))
    return kept.select("request", F.coalesce("status", F.lit("failed")).alias("status"), *[c for c in found.columns if c not in ("request", "status")])
