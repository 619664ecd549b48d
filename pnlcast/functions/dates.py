"""Date helpers, all built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pnlcast.config import BUSINESS_TZ

GRAINS = ("year", "quarter", "month", "week", "day")


def date_bucket(d: Column, grain) -> Column:
    """Start of the year, quarter, month or Monday-start week holding ``d``.

    Any other grain means the day itself. ``grain`` is either a Python string,
    fixed when the plan is built, or a string Column evaluated per row.
    """
    if isinstance(grain, str):
        if grain in ("year", "quarter", "month", "week"):
            return F.trunc(d, grain)
        return d
    return (
        F.when(grain == "year", F.trunc(d, "year"))
        .when(grain == "quarter", F.trunc(d, "quarter"))
        .when(grain == "month", F.trunc(d, "month"))
        .when(grain == "week", F.trunc(d, "week"))
        .otherwise(d)
    )


# SQL form of date_bucket, for users of spark.sql.
DATE_BUCKET_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION date_bucket(x DATE, grain STRING)
RETURNS DATE
RETURN CASE grain
  WHEN 'year' THEN trunc(x, 'year')
  WHEN 'quarter' THEN trunc(x, 'quarter')
  WHEN 'month' THEN trunc(x, 'month')
  WHEN 'week' THEN trunc(x, 'week')
  ELSE x END
"""


def register_sql_functions(spark) -> None:
    """Register ``date_bucket`` as a temporary SQL function."""
    spark.sql(DATE_BUCKET_SQL)


def local_date(ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Calendar day of an instant in time zone ``tz``, whatever the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit(tz), ts))


def utc_date(ts: Column) -> Column:
    return local_date(ts, "UTC")


def month_key(d: Column) -> Column:
    """Zero-padded ``yyyy-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")


def lit_date(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def in_window(d: Column, start: dt.date, end: dt.date) -> Column:
    """Closed interval ``start <= d <= end``; NULL days are outside."""
    return d.between(lit_date(start), lit_date(end))


_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def parse_mixed_date(text: Column) -> Column:
    """Parse day text written as ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd``.

    Surrounding white space is ignored and the time of day is dropped. Text
    that fits none of the forms, or names no real calendar day, gives NULL.
    """
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    return (
        F.when(s.rlike(_DAY), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_DAY_TIME), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(s.rlike(_DAY_SLASH), F.try_to_date(s, "yyyy/MM/dd"))
    )
