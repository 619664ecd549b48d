"""Stored-table jobs: reading the legacy mart, refreshing, merging, deleting,
loading the ledger, and the operation log.

Each job works in a new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``): it moves the source folder's stored tables there
(the legacy mart and the operation history), runs, and returns its result
read back from storage. The source folder is only read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlcast.config import FIRST_LOAD_DATE, SNAPSHOT_PERIOD, ReportPeriod
from pnlcast.operators import audit, maintenance, mart
from pnlcast.schemas import MART, MEASURES, OC_REVENUE
from pnlcast.session import run_folder
from pnlcast.sources.store import OperationLog, StoredTable
from pnlcast.sources.tables import read_table

PERIOD = SNAPSHOT_PERIOD
DELETE_DAY = dt.date(2024, 6, 1)
#: A season of weekly refreshes at 02:00 UTC.
WEEKLY_RUNS = tuple(dt.datetime(2025, 10, 2, 2, tzinfo=dt.timezone.utc) + dt.timedelta(days=7 * week) for week in range(14))
#: Months built at the same time; each is a small job of its own.
MONTHS_AT_ONCE = 6


@dataclass
class Workspace:
    """Stored tables of one run."""

    root: str
    mart: StoredTable
    ledger: StoredTable
    log: OperationLog

    @property
    def quarantine(self) -> str:
        return f"{self.root}/mart_quarantine"


def open_workspace(spark: SparkSession, root: str, mart_name: str | None = None) -> Workspace:
    """The stored tables under ``root``; with ``mart_name``, SQL reads the mart by that name."""
    return Workspace(
        root=root,
        mart=StoredTable(spark, f"{root}/pnl_mart", MART, mart_name),
        ledger=StoredTable(spark, f"{root}/oc_revenue", OC_REVENUE),
        log=OperationLog(spark, f"{root}/database_operation"),
    )


def prepared_workspace(spark: SparkSession, source_dir: str, label: str, with_mart: bool = True) -> Workspace:
    """A new workspace holding the source folder's stored mart and operation history."""
    ws = open_workspace(spark, run_folder(spark, label))
    ws.log.seed(read_table(spark, source_dir, "database_operation"))
    if with_mart:
        maintenance.import_stored_mart(ws.mart, read_table(spark, source_dir, "mart_snapshot"), ws.quarantine)
    return ws


def _mart_sources(spark: SparkSession, source_dir: str):
    return tuple(read_table(spark, source_dir, t) for t in ("pnl_fact", "key_account", "contact", "bd_account"))


def stored_mart_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy stored mart with typed days, read with a declared schema.

    Rows whose day text is unreadable are written, unchanged, to a quarantine
    table in the run folder and left out of the result.
    """
    kept, bad = maintenance.parse_stored_mart(read_table(spark, source_dir, "mart_snapshot"))
    bad.write.parquet(f"{run_folder(spark, 'stored_mart_read')}/quarantine")
    return kept


def legacy_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy stored mart with typed days, without writing a quarantine."""
    return maintenance.parse_stored_mart(read_table(spark, source_dir, "mart_snapshot"))[0]


def next_load_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """First day an incremental refresh of the legacy stored mart must load."""
    return mart.next_load_date(legacy_mart(spark, source_dir), FIRST_LOAD_DATE)


def mart_full_refresh(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """Rebuild the stored mart and replace it in one commit; returns the table read back."""
    ws = prepared_workspace(spark, source_dir, "mart_full_refresh")
    return maintenance.refresh("update_as_new", ws.mart, ws.log, *_mart_sources(spark, source_dir), period=period)


def mart_incremental_refresh(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """Append the days after the latest stored day; returns the appended rows."""
    ws = prepared_workspace(spark, source_dir, "mart_incremental_refresh")
    return maintenance.refresh("append", ws.mart, ws.log, *_mart_sources(spark, source_dir), period=period)


def mart_scheduled_refresh(spark: SparkSession, source_dir: str, runs: Sequence[dt.datetime] = WEEKLY_RUNS) -> DataFrame:
    """Refresh the stored mart at each scheduled time, from the facts known by then; returns the appended rows."""
    ws = prepared_workspace(spark, source_dir, "mart_scheduled_refresh")
    return maintenance.scheduled_refreshes(ws.mart, ws.log, _mart_sources(spark, source_dir), list(runs))


def mart_partition_pruning_check(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """Store the facts by month, build the mart month by month and report the rows each build read.

    A build counts the rows that leave storage, before it drops any. Facts with wrong or missing days are
    stored too, in partitions that no build reads.
    """
    root = run_folder(spark, "facts_by_month")
    facts, *dimensions = _mart_sources(spark, source_dir)
    month = F.date_format("complete_date", "yyyy-MM")
    # a hash spreads each month over several files, however large it is
    facts.withColumn("month", month).repartition("month", F.pmod(F.xxhash64("order_id"), F.lit(4))).write.partitionBy("month").parquet(f"{root}/facts")
    stored = spark.read.schema(T.StructType([*facts.schema.fields, T.StructField("month", T.StringType())])).parquet(f"{root}/facts")
    counts = {row["month"]: row["count"] for row in stored.groupBy("month").count().collect()}
    measures = [F.sum(m).alias(m) for m in MEASURES]

    def build(name: str) -> tuple:
        read = Observation()
        scanned = stored.filter(F.col("month") == name).observe(read, F.count(F.lit(1)).alias("rows")).drop("month")
        built = mart.pnl_mart(scanned, *dimensions, period=period, split_hot_customers=False).agg(F.count(F.lit(1)), *measures).first()
        return (name, counts[name], read.get["rows"], *built)

    months = sorted(name for name in counts if name and f"{period.start:%Y-%m}" <= name <= f"{period.end:%Y-%m}")
    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        rows = list(pool.map(build, months))
    return spark.createDataFrame(rows, "month STRING, stored_rows BIGINT, rows_read BIGINT, mart_rows BIGINT, gsv_excluded_vat DOUBLE, stoppoint DOUBLE, aha_revenue DOUBLE")


def mart_late_day_merge(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """Recompute stored days that received late facts; returns the replacement rows."""
    ws = prepared_workspace(spark, source_dir, "mart_late_day_merge")
    return maintenance.late_day_merge(ws.mart, ws.log, *_mart_sources(spark, source_dir), period=period)


def mart_delete_by_load_day(spark: SparkSession, source_dir: str, day: dt.date = DELETE_DAY) -> DataFrame:
    """Delete the rows loaded on ``day``; returns the remaining rows."""
    ws = prepared_workspace(spark, source_dir, "mart_delete_by_load_day")
    return maintenance.delete_by_load_day(ws.mart, ws.log, day, PERIOD.load_time)


def ledger_append_with_audit(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """Load the ledger batch by column name with one load time; returns the appended rows."""
    ws = prepared_workspace(spark, source_dir, "ledger_append_with_audit", with_mart=False)
    batch = read_table(spark, source_dir, "oc_revenue")
    return maintenance.append_ledger(ws.ledger, ws.log, batch, period.load_time)


def latest_operations(log: DataFrame) -> DataFrame:
    """Restart point per action: completed runs, latest day and the largest id on it.

    Past loads wrote ``unsuccess`` after succeeding, so both spellings count
    as completed; ``failed`` and NULL do not.
    """
    done = log.filter(
        F.col("date_perform").isNotNull() & F.col("action_status").isin("success", "unsuccess")
    ).withColumn("action", F.lower(F.trim(F.col("action"))))
    return done.groupBy("action").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("date_perform").alias("last_date"),
        F.max(F.struct("date_perform", "id"))["id"].alias("last_id"),
    )


def operation_log_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_operations(read_table(spark, source_dir, "database_operation"))


def stored_table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each stored table, repeats and NULL rows included."""
    parts = [
        read_table(spark, source_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in ("mart_snapshot", "oc_revenue", "database_operation")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_stored_tables(ws: Workspace) -> None:
    """Create the mart, ledger and log tables if absent."""
    ws.mart.create_if_absent()
    ws.ledger.create_if_absent()
    if not ws.log.exists():
        ws.log.seed(ws.log.read())


def drop_stored_table(ws: Workspace, name: str) -> bool:
    """Drop the ``mart`` or the ``ledger`` with its rows; False when there was none. The log can't be dropped."""
    if name not in ("mart", "ledger"):
        raise ValueError(f"only the mart or the ledger can be dropped, not {name!r}")
    return getattr(ws, name).drop()


def stored_tables_create_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the three stored tables, drop the ledger on request, and report what exists.

    The mart is seeded with the legacy stored rows so the report shows a
    populated table beside an empty log and a dropped ledger.
    """
    ws = open_workspace(spark, run_folder(spark, "stored_tables"))
    create_stored_tables(ws)
    maintenance.import_stored_mart(ws.mart, read_table(spark, source_dir, "mart_snapshot"))
    drop_stored_table(ws, "ledger")
    rows = [
        (name, table.exists(), table.read().count() if table.exists() else None)
        for name, table in (("pnl_mart", ws.mart), ("oc_revenue", ws.ledger), ("database_operation", ws.log))
    ]
    return spark.createDataFrame(rows, "table_name STRING, is_stored BOOLEAN, rows BIGINT")


def insert_from_view(ws: Workspace, view: str, batch: str) -> None:
    """Insert the rows of a view into the named mart with SQL, columns by name, as one batch.

    Readers by name see the batch only when it is complete.
    """
    columns = ", ".join(f"`{field.name}`" for field in MART.fields)
    ws.mart.spark.sql(f"INSERT INTO {ws.mart.name} PARTITION (batch = '{batch}') ({columns}) SELECT {columns} FROM {view}")


def stored_mart_sql_session(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """Create, fill, delete from, refresh and drop the stored mart, and query it by name in SQL after every step.

    One row per step: whether the name could be read, and the rows and sales it gave.
    """
    root = run_folder(spark, "stored_mart_sql")
    name = f"stored_mart_{root[-12:]}"
    ws = open_workspace(spark, root, name)
    sources = _mart_sources(spark, source_dir)

    def append() -> None:
        view = f"{name}_rows"
        legacy_mart(spark, source_dir).createOrReplaceTempView(view)
        with maintenance.logged(ws.log, "append", period.load_time):
            insert_from_view(ws, view, "legacy")
        spark.catalog.dropTempView(view)

    def logged(action: str, change) -> None:
        with maintenance.logged(ws.log, action, period.load_time):
            change()

    steps = [
        ("create", lambda: logged("create", ws.mart.create_if_absent)),
        ("create", lambda: logged("create", ws.mart.create_if_absent)),
        ("append", append),
        ("delete", lambda: maintenance.delete_by_load_day(ws.mart, ws.log, DELETE_DAY, period.load_time)),
        ("update_as_new", lambda: maintenance.refresh("update_as_new", ws.mart, ws.log, *sources, period=period)),
        ("drop", lambda: logged("drop", ws.mart.drop)),
        ("drop", lambda: logged("drop", ws.mart.drop)),
        ("create", lambda: logged("create", ws.mart.create_if_absent)),
    ]
    rows = []
    for number, (action, run) in enumerate(steps, 1):
        run()
        readable = spark.catalog.tableExists(name)
        found = spark.sql(f"SELECT count(*), sum(gsv_excluded_vat) FROM {name}").first() if readable else (None, None)
        rows.append((number, action, readable, *found))
    spark.sql(f"DROP TABLE {name}")  # a name of this run only
    return spark.createDataFrame(rows, "step INT, action STRING, readable BOOLEAN, rows BIGINT, gsv DOUBLE")


def mart_snapshot_double_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored groups loaded more than once."""
    return audit.double_loads(legacy_mart(spark, source_dir))


def mart_snapshot_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored versus rebuilt daily totals over the stored period."""
    rebuilt = mart.pnl_mart(*_mart_sources(spark, source_dir), period=PERIOD)
    return audit.snapshot_reconcile(
        legacy_mart(spark, source_dir), rebuilt, dt.date(2023, 1, 1), dt.date(2025, 9, 30)
    )
