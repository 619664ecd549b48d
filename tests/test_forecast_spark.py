"""The Spark side of forecasting: many series in one job, scoring and frames."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from model_prediction import predict_scaled
from pnlcast import schemas
from pnlcast.config import STANDARD
from pnlcast.operators import forecast as fc
from pnlcast.operators import model_fit as mf
from pnlcast.plans import mart_jobs

START = dt.date(2023, 1, 1)


def series_rows(key, n, slope, rng):
    out = []
    for i in range(n):
        y = 1000 + slope * i + 80 * np.sin(2 * np.pi * i / 7) + rng.normal(0, 10)
        out.append((key, START + dt.timedelta(days=i), float(y)))
    return out


@pytest.fixture
def calendar(spark):
    # A made-up two-date calendar for the test.
    return spark.createDataFrame(
        [("VN", dt.date(2023, 1, 22), "lunar_new_year"), ("VN", dt.date(2024, 2, 10), "lunar_new_year")],
        schemas.HOLIDAY_CALENDAR,
    )


@pytest.fixture
def many(spark):
    rng = np.random.default_rng(0)
    rows = []
    for k in range(6):
        rows += series_rows(f"s{k}", 400, k, rng)
    rows += [(None, START, 5.0), (None, START + dt.timedelta(days=3), 9.0)]  # a NULL slice
    rows += [("single", START, 3.0)]  # too short to fit
    return spark.createDataFrame(rows, "k STRING, ds DATE, y DOUBLE")


def test_forecast_rows_and_band(many, calendar):
    out = fc.forecast(many, ["k"], calendar, STANDARD, horizon=30).toPandas()
    counts = out.groupby(out["k"].fillna("<null>")).size().to_dict()
    assert counts == {**{f"s{k}": 430 for k in range(6)}, "<null>": 32, "single": 31}
    ok = out[out.status == "ok"]
    assert (ok.forecast_lower <= ok.forecast_value).all() and (ok.forecast_value <= ok.forecast_upper).all()
    failed = out[out.k == "single"]
    assert (failed.status == "failed").all() and failed.forecast_value.isna().all()
    assert out[out.date > pd.Timestamp(START + dt.timedelta(days=399)).date()].y.isna().all()


def test_series_alone_equals_batch(spark, many, calendar):
    batch = fc.forecast(many, ["k"], calendar, STANDARD, horizon=10).filter(F.col("k") == "s3")
    alone = fc.forecast(many.filter(F.col("k") == "s3").repartition(3), ["k"], calendar, STANDARD, horizon=10)
    a = batch.orderBy("date").toPandas()
    b = alone.orderBy("date").toPandas()
    assert np.allclose(a.forecast_value, b.forecast_value) and np.allclose(a.forecast_upper, b.forecast_upper)


def test_scoring_matches_numpy(spark, many, calendar):
    one = many.filter(F.col("k") == "s2")
    model = fc.fit_models(one, ["k"], calendar, STANDARD)
    days = spark.createDataFrame([("s2", START + dt.timedelta(days=i)) for i in range(0, 500, 7)], "k STRING, ds DATE")
    scored = fc.score(model, days, ["k"], calendar, STANDARD).orderBy("ds").toPandas()
    pdf = one.toPandas()
    day = (pd.to_datetime(pdf.ds) - pd.Timestamp("1970-01-01")).dt.days.to_numpy()
    lny = {(d - dt.date(1970, 1, 1)).days for d in (dt.date(2023, 1, 22), dt.date(2024, 2, 10))}

    def hol(days):
        return [["lunar_new_year"] if int(x) in lny else None for x in days]

    fit = mf.fit_series(day, pdf.y.to_numpy(), hol(day), STANDARD)
    sd = (pd.to_datetime(scored.ds) - pd.Timestamp("1970-01-01")).dt.days.to_numpy()
    assert np.allclose(scored.forecast_value, predict_scaled(fit, sd, hol(sd)), rtol=1e-6)


def test_single_series_and_frames(spark, many, calendar):
    one = many.filter(F.col("k") == "s1").drop("k")
    out = fc.forecast(one, [], calendar, STANDARD, horizon=5)
    assert out.count() == 405
    frame = fc.future_frame(many, ["k"], 7)
    assert frame.filter("is_future").count() == 8 * 7
    grid = fc.changepoint_grid(many, ["k"], STANDARD).filter(F.col("k") == "s0").orderBy("j").collect()
    pos = list(mf.changepoint_positions(400, STANDARD))
    assert [r.position for r in grid] == pos
    assert [r.ds for r in grid] == [START + dt.timedelta(days=int(p)) for p in pos]


def test_seasonality_features(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 1),)], "ds DATE")
    row = fc.seasonality_features(days).first()
    t = (dt.date(2024, 3, 1) - dt.date(1970, 1, 1)).days
    want = [f(2 * np.pi * n * t / 365) for n in range(1, 101) for f in (np.sin, np.cos)]
    assert len(row.yearly) == 200 and np.max(np.abs(np.array(row.yearly) - want)) < 1e-9


def test_monthly_report_is_pure_and_repeatable(spark, many, calendar):
    from pnlcast.operators import report

    daily = fc.forecast(many.filter(F.col("k") == "s4").drop("k"), [], calendar, STANDARD, horizon=40)
    daily = daily.drop("status").cache()
    first = sorted(map(tuple, report.monthly_report(daily, START).collect()))
    second = sorted(map(tuple, report.monthly_report(daily, START).collect()))
    assert first == second
    total_y = sum(r[1] for r in first if r[1] is not None)
    assert total_y == pytest.approx(daily.agg(F.sum("y")).first()[0])


def test_command_line_lists_jobs(capsys):
    from pnlcast.__main__ import main

    assert main(["--list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert {"pnl_mart", "forecast_all_slices", "mart_incremental_refresh", "hot_customer_share"} <= listed


def test_command_line_forecasts_a_chosen_slice(spark, tmp_path):
    from pnlcast.__main__ import main

    source = data_dir("sf0.001")
    out = str(tmp_path / "forecast")
    args = ["slice_forecast", source, "--measure", "stoppoint", "--where", "province=sgn", "--horizon", "90"]
    assert main([*args, "--start", "2025-01-01", "--out", out]) == 0
    daily = spark.read.parquet(out)
    assert daily.filter("y IS NULL").count() == 90
    assert daily.agg(F.min("date")).first()[0] >= dt.date(2025, 1, 1)
    want = mart_jobs.pnl_mart(spark, source).filter("province = 'sgn' AND complete_date >= '2025-01-01'")
    assert daily.agg(F.sum("y")).first()[0] == pytest.approx(want.agg(F.sum("stoppoint")).first()[0])


def test_command_line_rejects_options_the_job_lacks(capsys):
    from pnlcast.__main__ import main

    with pytest.raises(SystemExit):
        main(["key_account_envelope", "/data/none", "--horizon", "90"])
    assert "does not take horizon" in capsys.readouterr().err
