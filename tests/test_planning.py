"""Plans, requested forecasts, scheduled refreshes and forecast reports."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pnlcast import schemas
from pnlcast.config import STANDARD
from pnlcast.operators import maintenance
from pnlcast.operators.level_errors import level_errors
from pnlcast.operators.model_fit import fit_series
from pnlcast.operators.plan import reconciled
from pnlcast.operators.requests import ExtractRequest, ForecastRequest, extracts, requested_forecasts
from pnlcast.plans import forecast_jobs, mart_jobs, table_jobs
from pnlcast.sources.store import OperationLog, StoredTable

UTC = dt.timezone.utc


def test_plan_adds_up_on_every_day(spark):
    plan = forecast_jobs.stops_plan_reconciled(spark, data_dir("sf0.001")).toPandas()
    values = ["forecast_lower", "forecast_value", "forecast_upper"]
    assert plan[values].notna().all().all() and (plan.forecast_lower <= plan.forecast_value).all() and (plan.forecast_value <= plan.forecast_upper).all()
    levels = {name: rows for name, rows in plan.groupby("level")}
    assert all(rows.date.nunique() == 365 for rows in levels.values())
    service = levels["service"].set_index(["date", "service_type"]).forecast_value.sort_index()
    np.testing.assert_allclose(levels["slice"].groupby(["date", "service_type"]).forecast_value.sum().sort_index(), service, atol=1e-6)
    np.testing.assert_allclose(service.groupby("date").sum(), levels["total"].set_index("date").forecast_value.sort_index(), atol=1e-6)
    mart = mart_jobs.pnl_mart(spark, data_dir("sf0.001"))
    slices = mart.select("province", "service_type").distinct().count()
    assert len(levels["slice"]) == 365 * slices
    last_year = mart.where(F.year("complete_date") == 2025).agg(F.sum("stoppoint")).first()[0]
    assert last_year / 2 < levels["total"].forecast_value.sum() < 2 * last_year


def test_reconciling_shares_out_even_where_parts_are_zero(spark):
    day = dt.date(2026, 1, 1)
    rows = [("total", None, None, 10.0), ("service", None, "a", 0.0), ("service", None, "b", 0.0), ("slice", "x", "a", 0.0), ("slice", None, "a", 0.0), ("slice", "x", "b", 0.0)]
    base = spark.createDataFrame([(*row[:3], day, row[3], 0.0, row[3] + 4) for row in rows], "level string, province string, service_type string, date date, value double, lower double, upper double")
    out = {(r.level, r.province, r.service_type): r.forecast_value for r in reconciled(base).collect()}
    total = out["total", None, None]
    assert total > 0 and out["service", None, "a"] == pytest.approx(total / 2) == out["slice", "x", "b"]
    assert out["slice", "x", "a"] == out["slice", None, "a"] == pytest.approx(total / 4)


@pytest.fixture(scope="module")
def small_mart(spark):
    return mart_jobs.pnl_mart(spark, data_dir("sf0.001")).persist()


def calendar(spark):
    return forecast_jobs._calendar(spark, data_dir("sf0.001"))


def test_requests_do_not_depend_on_each_other(spark, small_mart):
    requests = [ForecastRequest("bikes", "stoppoint", {"service_type": "bike"}, horizon=30), ForecastRequest("all", "gsv_excluded_vat", start=dt.date(2024, 6, 1), horizon=10)]
    requests.append(ForecastRequest("nothing", "stoppoint", {"province": "unknown"}))
    together = {r.name: [] for r in requests}
    for row in requested_forecasts(small_mart, requests, calendar(spark)).collect():
        together[row.request].append(tuple(row))
    alone = requested_forecasts(small_mart, requests[:1], calendar(spark)).collect()
    assert sorted(map(tuple, alone)) == sorted(together["bikes"])
    assert [row[1:] for row in together["nothing"]] == [("failed", *[None] * 6)]
    assert sum(row[-1] is None for row in together["all"]) == 10 and min(row[2] for row in together["all"]) >= dt.date(2024, 6, 1)


@pytest.mark.parametrize("request_", [ForecastRequest("x", "order_id"), ForecastRequest("x", "stoppoint", {"user_id": "1"}), ForecastRequest("x", "stoppoint", horizon=-1)])
def test_unknown_requests_are_refused(spark, request_):
    with pytest.raises(ValueError, match="'x'"):
        forecast_jobs.forecast_on_request(spark, "/nowhere", [request_])


def test_extract_totals_equal_the_mart(spark, small_mart):
    request = ExtractRequest("weeks", dt.date(2024, 5, 8), dt.date(2024, 7, 2), "week")
    found = extracts(small_mart, [request]).agg(F.sum("gsv_excluded_vat"), F.min("complete_date")).first()
    same = small_mart.where("complete_date >= '2024-05-08' and complete_date < '2024-07-02'").agg(F.sum("gsv_excluded_vat")).first()
    assert found[0] == pytest.approx(same[0]) and found[1] == dt.date(2024, 5, 6)
    with pytest.raises(ValueError, match="names"):
        extracts(small_mart, [request, request])


def test_scheduled_refreshes_load_each_day_once_as_it_was_known(spark, scratch):
    """Made-up orders of ten days; that of day 3 arrives late, after its day was loaded."""
    arrivals = {day: dt.datetime(2025, 1, day, 18, tzinfo=UTC) for day in range(1, 11)}
    arrivals[3] = dt.datetime(2025, 1, 9, tzinfo=UTC)
    facts = [(day, dt.date(2025, 1, day), "SGN", "SGN-BIKE", "house", "NULL", "1", 10.0 * day, 1.0, 2.0, at) for day, at in arrivals.items()]
    sources = tuple(spark.createDataFrame(rows, schema) for rows, schema in ((facts, schemas.PNL_FACT), ([], schemas.KEY_ACCOUNT), ([], schemas.CONTACT), ([], schemas.BD_ACCOUNT)))
    store, log = StoredTable(spark, f"{scratch}/mart", schemas.MART), OperationLog(spark, f"{scratch}/log")
    runs = [dt.datetime(2025, 1, day, 2, tzinfo=UTC) for day in (5, 8, 11)]
    for _ in range(2):
        found = sorted((row.complete_date.day, row.created_at.day) for row in maintenance.scheduled_refreshes(store, log, sources, runs).collect())
        assert found == [(1, 5), (2, 5), (4, 5), (5, 8), (6, 8), (7, 8), (8, 11), (9, 11), (10, 11)]
    assert log.read().count() == 3


def test_scheduled_refreshes_read_the_facts_once(spark, scratch):
    """Made-up orders: one comes twice, one has no customer and no sums, one has no day."""
    day, late, at = dt.date(2025, 1, 2), dt.date(2025, 1, 9), dt.datetime(2025, 1, 9, 18, tzinfo=UTC)
    row = (1, day, "SGN", "SGN-BIKE", "house", "NULL", "1", 10.0, 1.0, 2.0, at - dt.timedelta(days=7))
    rows = [row, row, (2, late, None, None, None, None, None, None, None, None, at), (3, None, *row[2:])]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    facts = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schemas.PNL_FACT)
    rest = [spark.createDataFrame([], schema) for schema in (schemas.KEY_ACCOUNT, schemas.CONTACT, schemas.BD_ACCOUNT)]
    store, log = StoredTable(spark, f"{scratch}/mart", schemas.MART), OperationLog(spark, f"{scratch}/log")
    runs = [dt.datetime(2025, 1, day, 2, tzinfo=UTC) for day in (4, 7, 7, 10)]
    for _ in range(2):
        found = maintenance.scheduled_refreshes(store, log, (facts, *rest), runs).orderBy("complete_date").collect()
        assert [(r.complete_date, r.partner, r.gsv_excluded_vat, r.created_at.day) for r in found] == [(day, None, 20.0, 4), (late, None, None, 10)]
        assert (read.value, log.read().count()) == (len(rows), 3)


def test_monthly_builds_read_only_their_month(spark, small_mart):
    for scale in ("sf0.001", "odd"):
        found = table_jobs.mart_partition_pruning_check(spark, data_dir(scale)).collect()
        assert all(row.rows_read == row.stored_rows for row in found)
        totals = mart_jobs.pnl_mart(spark, data_dir(scale)).agg(F.count("*"), F.sum("stoppoint")).first()
        assert (sum(row.mart_rows for row in found), pytest.approx(sum(row.stoppoint or 0 for row in found))) == tuple(totals)


def test_level_errors_follow_earlier_misses():
    draw = np.random.default_rng(2)
    day = np.arange(19_000, 19_900)
    steady = 100 + draw.normal(size=900)
    none = [None] * 900

    def errors(y, days=900):
        fit = fit_series(day[:days], y[:days], none[:days], STANDARD)
        return level_errors(day[:days], y[:days], none[:days], STANDARD, fit), fit.y_scale

    calm, scale = errors(steady)
    assert len(calm) == 4 and calm == sorted(calm) and calm[0] * scale < 5
    jumps = steady + 40 * (day > day[-1] - 200)  # a change of level that no earlier forecast could know
    wide, scale = errors(jumps)
    assert wide[0] * scale < 15 < 20 < wide[1] * scale  # the jump lay further ahead than 91 days
    assert errors(steady, 400)[0] is None


def test_forecast_reports_hold_together(spark):
    src = data_dir("sf0.001")
    daily = forecast_jobs.truck_gsv_forecast(spark, src).toPandas()
    assert daily.date.is_unique and daily.y.isna().sum() == 365 and (daily.forecast_lower <= daily.forecast_upper).all()
    peak = forecast_jobs.peak_forecast(spark, src).first()
    assert peak.max_daily == pytest.approx(daily.forecast_value.max())
    outside = ((daily.y < daily.forecast_lower) | (daily.y > daily.forecast_upper)).sum()
    assert forecast_jobs.daily_anomalies(spark, src).count() == outside
    coverage = forecast_jobs.forecast_interval_coverage(spark, src).toPandas()
    assert coverage.coverage.dropna().between(0, 1).all()
    tested = forecast_jobs.forecast_backtest(spark, src).toPandas()
    assert len(tested) == 4 and tested.coverage.between(0, 1).all()
    compared = forecast_jobs.forecast_preset_comparison(spark, src).toPandas()
    assert sorted(compared.preset.unique()) == ["declared", "standard"]
    assert compared[compared.preset == "standard"].predicted.sum() == pytest.approx(tested.predicted.sum())
    month = forecast_jobs.month_to_date_vs_forecast(spark, src).first()
    assert month.projected == pytest.approx(month.actual_to_date + month.rest_forecast) and month.rest_lower <= month.rest_forecast <= month.rest_upper
