"""Stored tables: atomic batches, reruns, failed builds, modes and the log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pnlcast import schemas
from pnlcast.config import SNAPSHOT_PERIOD, ReportPeriod
from pnlcast.operators import maintenance
from pnlcast.plans import mart_jobs, table_jobs
from pnlcast.sources.export import export_csv
from pnlcast.sources.store import OperationLog, StoredTable
from pnlcast.sources.tables import read_table

T = dt.datetime(2026, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


def rows(spark, n, day=dt.date(2024, 1, 1)):
    return spark.createDataFrame(
        [(day, "sgn", "bike", "sme", f"p{i}", "core", 1.0, 1.0, 1.0, T) for i in range(n)], schemas.MART
    )


def test_batches_are_atomic_and_rerun_safe(spark, scratch):
    t = StoredTable(spark, f"{scratch}/mart", schemas.MART)
    assert t.create_if_absent()
    assert t.read().count() == 0
    assert t.append_batch(rows(spark, 3), "b1")
    assert not t.append_batch(rows(spark, 3), "b1")  # already committed
    # A writer stopped before publishing leaves only hidden staging files.
    rows(spark, 5).write.parquet(f"{scratch}/mart/_staging/stopped/batch=b2")
    assert t.read().count() == 3
    assert t.append_batch(rows(spark, 2), "b2")
    assert t.read().count() == 5


def test_failed_replace_keeps_old_table(spark, scratch):
    t = StoredTable(spark, f"{scratch}/mart", schemas.MART)
    t.append_batch(rows(spark, 4), "b1")
    broken = rows(spark, 2).withColumn("gsv_excluded_vat", F.raise_error(F.lit("build failed")).cast("double"))
    with pytest.raises(Exception):
        t.replace_all(broken, "b2")
    assert t.read().count() == 4
    t.replace_all(rows(spark, 1), "b3")
    assert t.read().count() == 1


def test_unknown_mode_writes_nothing(spark, scratch):
    ws = table_jobs.open_workspace(spark, scratch)
    src = data_dir("sf0.001")
    sources = [read_table(spark, src, n) for n in ("pnl_fact", "key_account", "contact", "bd_account")]
    with pytest.raises(ValueError):
        maintenance.refresh("upsert", ws.mart, ws.log, *sources)
    assert not ws.mart.exists()


def test_refresh_logs_and_is_idempotent(spark, scratch):
    src = data_dir("sf0.001")
    ws = table_jobs.open_workspace(spark, scratch)
    maintenance.import_stored_mart(ws.mart, read_table(spark, src, "mart_snapshot"))
    sources = [read_table(spark, src, n) for n in ("pnl_fact", "key_account", "contact", "bd_account")]
    first = maintenance.refresh("append", ws.mart, ws.log, *sources, period=SNAPSHOT_PERIOD).count()
    total = ws.mart.read().count()
    again = maintenance.refresh("append", ws.mart, ws.log, *sources, period=SNAPSHOT_PERIOD).count()
    assert first == again and ws.mart.read().count() == total
    log = ws.log.read().collect()
    assert [(r.action, r.action_status) for r in log] == [("append", "success")] * 2
    # Incremental then full refresh of the same window give the same rows.
    full = maintenance.refresh("update_as_new", ws.mart, ws.log, *sources, period=SNAPSHOT_PERIOD)
    assert full.filter(F.col("created_at") != F.lit(SNAPSHOT_PERIOD.load_time)).count() == 0


def test_replace_rows_rewrites_only_affected_batches(spark, scratch):
    t = StoredTable(spark, f"{scratch}/mart", schemas.MART)
    t.append_batch(rows(spark, 3, dt.date(2024, 1, 1)), "a")
    t.append_batch(rows(spark, 2, dt.date(2024, 1, 2)), "b")
    t.append_batch(rows(spark, 4, dt.date(2024, 1, 3)), "c")
    before = t.live_batches()
    merged = t.replace_rows(
        lambda df: df.withColumn("_drop", F.col("complete_date") == F.lit(dt.date(2024, 1, 2))),
        rows(spark, 1, dt.date(2024, 1, 2)),
        "merge",
    )
    after = t.live_batches()
    assert after["a"] == before["a"] and after["c"] == before["c"]
    assert after["b"] is None and after[merged].endswith(f"/batch={merged}")
    assert t.read().count() == 8
    assert t.has_batch("b") and "b" not in t.batches()
    # A later full replace hides every earlier batch.
    t.replace_all(rows(spark, 2), "full")
    assert t.batches() == ["full"] and t.read().count() == 2


def test_delete_by_load_day_keeps_others(spark, scratch):
    src = data_dir("odd")
    ws = table_jobs.open_workspace(spark, scratch)
    maintenance.import_stored_mart(ws.mart, read_table(spark, src, "mart_snapshot"))
    before = ws.mart.read()
    n_before = before.count()
    doomed = before.filter(F.to_date("created_at") == F.lit(dt.date(2024, 6, 1))).count()
    left = maintenance.delete_by_load_day(ws.mart, ws.log, dt.date(2024, 6, 1), T)
    assert left.count() == n_before - doomed


def test_export_refuses_overwrite(spark, scratch):
    df = rows(spark, 2)
    export_csv(df, f"{scratch}/out.csv")
    back = spark.read.option("header", True).csv(f"{scratch}/out.csv")
    assert back.columns == df.columns and back.count() == 2
    with pytest.raises(Exception):
        export_csv(df, f"{scratch}/out.csv")


def test_operation_log_ids(spark, scratch):
    log = OperationLog(spark, f"{scratch}/log")
    assert log.append("append", "success", T) == 1
    assert log.append("delete", "failed", T) == 2
    assert [r.id for r in log.read().orderBy("id").collect()] == [1, 2]


def test_create_and_drop(spark, scratch):
    ws = table_jobs.open_workspace(spark, scratch)
    for _ in range(2):
        table_jobs.create_stored_tables(ws)
    assert ws.mart.exists() and ws.ledger.exists() and ws.log.exists()
    ws.mart.append_batch(rows(spark, 3), "a")
    assert [table_jobs.drop_stored_table(ws, "mart") for _ in range(2)] == [True, False]
    assert not ws.mart.exists() and ws.ledger.exists()
    assert ws.mart.create_if_absent() and ws.mart.read().count() == 0  # old rows don't come back
    assert ws.mart.append_batch(rows(spark, 2), "a") and ws.mart.read().count() == 2
    with pytest.raises(ValueError):
        table_jobs.drop_stored_table(ws, "log")


def test_name_in_sql_follows_every_commit(spark, scratch):
    t = StoredTable(spark, f"{scratch}/mart", schemas.MART, "followed_mart")

    def named():
        return spark.sql("SELECT count(*) FROM followed_mart").first()[0]

    t.create_if_absent()
    assert named() == 0
    t.append_batch(rows(spark, 3, dt.date(2024, 1, 1)), "a")
    t.append_batch(rows(spark, 2, dt.date(2024, 1, 2)), "b")
    assert named() == 5
    t.replace_rows(lambda df: df.withColumn("_drop", F.col("partner") == "p1"), rows(spark, 4), "merge")
    assert named() == t.read().count() == 7
    # SQL inserts a batch; another session's handle on the same files sees it
    rows(spark, 6).createOrReplaceTempView("more_rows")
    table_jobs.insert_from_view(table_jobs.Workspace(scratch, t, None, None), "more_rows", "by-hand")
    other = StoredTable(spark, f"{scratch}/mart", schemas.MART)
    assert named() == other.read().count() == 13 and "by-hand" in other.batches()
    other.append_batch(rows(spark, 1), "c")  # a commit without the name is caught up with
    t.replace_rows(lambda df: df.withColumn("_drop", F.col("batch") == "by-hand"), None, "delete")
    assert named() == t.read().count() == 8
    t.replace_all(rows(spark, 1), "full")
    assert named() == 1
    with pytest.raises(ValueError, match="another table"):
        StoredTable(spark, f"{scratch}/other", schemas.MART, "followed_mart").create_if_absent()
    assert named() == 1
    t.drop()
    assert not spark.catalog.tableExists("followed_mart")


def test_sql_session_over_the_stored_mart(spark):
    src = data_dir("odd")
    found = [tuple(row) for row in table_jobs.stored_mart_sql_session(spark, src).collect()]
    legacy = table_jobs.legacy_mart(spark, src)
    kept = legacy.where(F.coalesce(F.to_date("created_at") != F.lit(dt.date(2024, 6, 1)), F.lit(True)))
    fresh = mart_jobs.pnl_mart(spark, src)
    totals = [frame.agg(F.count("*"), F.sum("gsv_excluded_vat")).first() for frame in (legacy, kept, fresh)]
    want = [("create", True, 0, None)] * 2 + [(a, True, *t) for a, t in zip(("append", "delete", "update_as_new"), totals, strict=True)]
    want += [("drop", False, None, None)] * 2 + [("create", True, 0, None)]
    assert [row[:4] for row in found] == [(n, *row[:3]) for n, row in enumerate(want, 1)]
    assert [row[4] is None for row in found] == [row[3] is None for row in want]
    assert [row[4] or 0 for row in found] == pytest.approx([row[3] or 0 for row in want], rel=1e-12)


def daily_sources(spark):
    """Made-up facts of three days, without contracts or accounts."""
    facts = [
        (n, dt.date(2026, 1, day), "SGN", "SGN-BIKE", "house", "NULL", "1", 10.0, 1.0, 2.0, dt.datetime(2026, 1, day, 20, tzinfo=dt.timezone.utc))
        for n, day in enumerate((1, 2, 3))
    ]
    return [spark.createDataFrame(rows, schema) for rows, schema in ((facts, schemas.PNL_FACT), ([], schemas.KEY_ACCOUNT), ([], schemas.CONTACT), ([], schemas.BD_ACCOUNT))]


def test_each_daily_append_and_each_merge_keeps_all_days(spark, scratch):
    store, sources = StoredTable(spark, f"{scratch}/mart", schemas.MART), daily_sources(spark)
    days = [dt.date(2026, 1, day) for day in (1, 2, 3)]
    for day in days:
        period = ReportPeriod(start=days[0], as_of=day + dt.timedelta(days=1), load_time=T)  # one load time for all
        for _ in range(2):
            maintenance.refresh("append", store, None, *sources, period=period)
    assert sorted(row.complete_date for row in store.read().collect()) == days
    late = sources[0].withColumn("loaded_at", F.lit(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)))
    for day in days:
        maintenance.late_day_merge(store, None, late.where(F.col("complete_date") == day), *sources[1:], period=period)
    assert sorted(row.complete_date for row in store.read().collect()) == days


def test_ledger_batches_are_told_apart_by_name_and_contents(spark, scratch):
    store = StoredTable(spark, f"{scratch}/ledger", schemas.OC_REVENUE)
    ledger = read_table(spark, data_dir("sf0.001"), "oc_revenue").drop("created_at")
    first, second = ledger.limit(5), ledger.limit(9)
    for batch in (first, second, first):
        maintenance.append_ledger(store, None, batch, T)
    assert store.read().count() == 14
    maintenance.append_ledger(store, None, first, T, name="may")
    maintenance.append_ledger(store, None, first, T, name="may")
    assert store.read().count() == 19
    with pytest.raises(ValueError, match="other rows"):
        maintenance.append_ledger(store, None, second, T, name="may")
