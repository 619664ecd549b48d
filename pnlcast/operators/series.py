"""Daily and monthly series cut from the mart.

A series is a long frame ``(keys..., ds, y)`` with one row per observed day;
days with no rows stay absent rather than zero. With ``keys=[]`` there is a
single series, the application's case; with keys every slice is a series and
all of them are built in one aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.functions.dates import lit_date, month_key
from pnlcast.functions.labels import display_unit, magnitude_label, scale_to_unit
from pnlcast.operators.topk import top_k_per_group


def slice_filter(df: DataFrame, where: dict | None) -> DataFrame:
    """AND of ``column == value`` over a dict; ``None`` or ``{}`` keeps all rows."""
    for column, value in (where or {}).items():
        df = df.filter(F.col(column) == F.lit(value))
    return df


def daily_series(
    mart: DataFrame,
    measure: str = "gsv_excluded_vat",
    where: dict | None = None,
    keys: list[str] | None = None,
    date_col: str = "complete_date",
) -> DataFrame:
    """Sum one measure per day (and slice); an all-NULL day sums to 0.

    NULL days are dropped, as a series has no place for them.
    """
    keys = list(keys or [])
    rows = slice_filter(mart, where).filter(F.col(date_col).isNotNull())
    return rows.groupBy(*keys, F.col(date_col).alias("ds")).agg(
        F.coalesce(F.sum(measure), F.lit(0.0)).cast("double").alias("y")
    )


def multi_measure_series(
    mart: DataFrame, keys: list[str], measures: dict[str, str], date_col: str = "complete_date"
) -> DataFrame:
    """Several measures per day and slice, each 0 when all its values are NULL."""
    return (
        mart.filter(F.col(date_col).isNotNull())
        .groupBy(*keys, F.col(date_col).alias("ds"))
        .agg(*[F.coalesce(F.sum(src), F.lit(0.0)).cast("double").alias(out) for out, src in measures.items()])
    )


def monthly_actuals(series: DataFrame, start: dt.date, keys: list[str] | None = None) -> DataFrame:
    """Sum ``y`` per ``yyyy-MM`` month from ``start``; months without days are absent."""
    keys = list(keys or [])
    return (
        series.filter(F.col("ds") >= lit_date(start))
        .groupBy(*keys, month_key(F.col("ds")).alias("month"))
        .agg(F.sum("y").alias("y"))
    )


def with_magnitude_label(df: DataFrame, value_col: str = "y", label_col: str = "label") -> DataFrame:
    return df.withColumn(label_col, magnitude_label(F.col(value_col)))


def with_display_unit(
    monthly: DataFrame, keys: list[str], value_col: str = "y"
) -> DataFrame:
    """Add the slice's display unit and the value scaled to it.

    The unit needs the slice's largest monthly value; a slice has one row per
    month, so the per-slice window holds at most a few hundred rows.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    unit = display_unit(F.max(value_col).over(w))
    return monthly.withColumn("unit", unit).withColumn(
        "scaled", scale_to_unit(F.col(value_col), F.col("unit"))
    )


def latest_rows(
    mart: DataFrame, group_cols: list[str], k: int = 5, tiebreak: list[str] | None = None
) -> DataFrame:
    """The ``k`` latest rows of each group, ranked 1..k by day descending then ``tiebreak``."""
    tiebreak = tiebreak or []
    order: list[Column] = [F.col("complete_date").desc()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return top_k_per_group(mart, group_cols, order, k, rank_col="rank", method="row_number")
