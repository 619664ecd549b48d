"""Scalar helpers: date buckets, business days, mixed date text, labels."""

import datetime as dt

from pyspark.sql import functions as F

from pnlcast.functions.dates import date_bucket, local_date, parse_mixed_date, register_sql_functions
from pnlcast.functions.labels import magnitude_label


def test_date_bucket(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 12),)], "d DATE")
    grains = ["year", "quarter", "month", "week", "day", "bogus"]
    row = df.select(*[date_bucket(F.col("d"), g).alias(g) for g in grains]).first()
    assert [row[g] for g in grains] == [
        dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1),
        dt.date(2024, 5, 6), dt.date(2024, 5, 12), dt.date(2024, 5, 12),
    ]
    by_col = df.crossJoin(spark.createDataFrame([(g,) for g in grains], "g STRING"))
    got = {r.g: r.b for r in by_col.select("g", date_bucket(F.col("d"), F.col("g")).alias("b")).collect()}
    assert got == {g: row[g] for g in grains}
    register_sql_functions(spark)
    assert spark.sql("SELECT date_bucket(DATE'2024-05-12', 'week')").first()[0] == dt.date(2024, 5, 6)


def test_business_day_ignores_session_zone(spark):
    ts = [dt.datetime(2024, 1, 1, 16, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 17, 0, 0, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts TIMESTAMP")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            days = [r[0] for r in df.select(local_date(F.col("ts"))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)], zone


def test_parse_mixed_date(spark):
    texts = ["2024-05-07", "2024-05-07 00:00:00", "2024/05/07", " 2024-05-07 ", "n/a", "2024-02-30", None, "2024-5-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(parse_mixed_date(F.col("t"))).collect()]
    d = dt.date(2024, 5, 7)
    assert got == [d, d, d, d, None, None, None, None]


def test_magnitude_label(spark):
    df = spark.createDataFrame([(999.0,), (1000.0,), (5e6,), (1e9,), (-2000.0,), (2.5e9,), (None,)], "v DOUBLE")
    got = [r[0] for r in df.select(magnitude_label(F.col("v"))).collect()]
    assert got == ["999.0", "1.0K", "5000.0K", "1.0B", "-2000.0", "2.5B", None]
