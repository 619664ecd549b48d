"""Keeping the stored mart current: incremental and full refresh, late-day
merge, delete by load day, and reading the legacy stored mart.

Every job stamps one load time on the rows it writes, commits through
:class:`~pnlcast.sources.store.StoredTable` and appends one entry to the
operation log, marked ``failed`` when the job raises.
"""

from __future__ import annotations

import contextlib
import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.config import FIRST_LOAD_DATE, MartRules, ReportPeriod
from pnlcast.functions.dates import lit_date, parse_mixed_date, utc_date
from pnlcast.operators import mart
from pnlcast.operators.joins import size_checked_broadcast
from pnlcast.schemas import MART, MART_SNAPSHOT, MEASURES, OC_REVENUE
from pnlcast.session import run_folder
from pnlcast.sources.files import FileSystem
from pnlcast.sources.store import OperationLog, StoredTable, batch_id

REFRESH_MODES = ("append", "update_as_new", "full")


def parse_stored_mart(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the legacy stored mart into typed rows and unreadable rows.

    The day text becomes a DATE when it reads as ``yyyy-MM-dd``,
    ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd``; NULL stays NULL. Rows whose
    non-NULL text fits no form go, unchanged, to the second frame.
    """
    parsed = snapshot.withColumn("_day", parse_mixed_date(F.col("complete_date")))
    bad = F.col("complete_date").isNotNull() & F.col("_day").isNull()
    kept = parsed.filter(~bad).select(
        F.col("_day").alias("complete_date"), *[f.name for f in MART.fields if f.name != "complete_date"]
    )
    quarantined = parsed.filter(bad).select(*[f.name for f in MART_SNAPSHOT.fields])
    return kept, quarantined


def stamp(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Add ``created_at`` (one load time for the whole batch), columns by name."""
    return df.withColumn("created_at", F.lit(load_time).cast("timestamp")).select(
        [F.col(f.name).cast(f.dataType) for f in MART.fields]
    )


@contextlib.contextmanager
def failure_logged(log: OperationLog | None, action: str, when: dt.datetime):
    """Log ``failed`` when the block raises."""
    try:
        yield
    except BaseException:
        if log is not None:
            log.append(action, "failed", when)
        raise


@contextlib.contextmanager
def logged(log: OperationLog | None, action: str, when: dt.datetime):
    """Log ``success`` when the block finishes and ``failed`` when it raises."""
    with failure_logged(log, action, when):
        yield
    if log is not None:
        log.append(action, "success", when)


def import_stored_mart(store: StoredTable, snapshot: DataFrame, quarantine_path: str | None = None) -> None:
    """Move a legacy mart table into ``store``; unreadable rows go to ``quarantine_path``.

    Rows are grouped into one batch per load month (UTC month of
    ``created_at``), so a later delete by load day rewrites only that month's
    batch.
    """
    kept, quarantined = parse_stored_mart(snapshot)
    if quarantine_path:
        quarantined.write.mode("errorifexists").parquet(quarantine_path)
    load_month = F.coalesce(F.date_format(utc_date(F.col("created_at")), "yyyyMM"), F.lit("unknown"))
    store.replace_all(kept.withColumn("batch", F.concat(F.lit("import-"), load_month)))


def next_load_day(stored: DataFrame, first_load: dt.date = FIRST_LOAD_DATE) -> dt.date:
    """The first day an incremental refresh loads (one aggregate; only the date reaches the driver)."""
    return mart.next_load_date(stored, first_load).first()[0]


def refresh_batch(period: ReportPeriod) -> str:
    """Batch of an incremental refresh: one per load time and last day."""
    return batch_id(period.load_time, "append", f"{period.end:%Y%m%d}")


def incremental_refresh(
    store: StoredTable,
    log: OperationLog | None,
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = mart.RULES,
    as_known: bool = False,
) -> DataFrame:
    """Append the mart rows of the days after the latest stored day, through yesterday.

    With ``as_known`` the run sees only facts that had arrived by its load time, as it
    would have on its day.

    A run is known by its load time and its last day. Rows of an earlier attempt
    of the same run are left out when finding the next day,
    so a rerun rebuilds exactly the same batch. A committed batch is not
    written twice, and an interrupted one never became visible.
    Returns the rows of the batch.
    """
    period = period or ReportPeriod()
    batch = refresh_batch(period)
    with logged(log, "append", period.load_time):
        store.create_if_absent()
        stored = store.read(with_batch=True)
        earlier = stored.filter(F.col("batch") != batch)
        start = next_load_day(earlier)
        if not store.has_batch(batch):
            window = ReportPeriod(start=start, as_of=period.as_of, load_time=period.load_time)
            if as_known:
                pnl_fact = pnl_fact.filter(F.col("loaded_at") <= F.lit(period.load_time))
            rows = mart.pnl_mart(pnl_fact, key_account, contact, bd_account, window, rules=rules)
            store.append_batch(stamp(rows, period.load_time), batch)
    return store.read(with_batch=True).filter(F.col("batch") == batch).drop("batch")


def facts_by_day(pnl_fact: DataFrame, period: ReportPeriod, folder: str) -> DataFrame:
    """Store the facts of ``period`` that had arrived by its load time, with the columns that the mart reads.

    They are sorted by day in each file, so reading a few days skips most of the others.
    """
    known = mart.window_facts(pnl_fact, period).filter(F.col("loaded_at") <= F.lit(period.load_time))
    known = known.select(*mart.LABEL_INPUTS, *MEASURES, "loaded_at")
    known.sortWithinPartitions("complete_date").write.parquet(folder)
    return pnl_fact.sparkSession.read.schema(known.schema).parquet(folder)


def scheduled_refreshes(store: StoredTable, log: OperationLog | None, sources: tuple[DataFrame, ...], runs: list[dt.datetime]) -> DataFrame:
    """Incremental refreshes at the load times ``runs``, in order, each as it would have gone on its day.

    Each run loads the days before its own (UTC) that are not stored yet, from the
    facts that had arrived. Repeating runs appends nothing. Returns the rows of all runs.

    The source's facts are read once: those that any of the runs can load are kept by day until the last run.
    """
    periods = [ReportPeriod(as_of=run.astimezone(dt.timezone.utc).date(), load_time=run) for run in sorted(runs)]
    stored = store.live_batches()
    waiting = [period for period in periods if refresh_batch(period) not in stored]
    if waiting:
        pnl_fact, *dimensions = sources
        folder = run_folder(store.spark, "facts_by_day")
        try:
            with failure_logged(log, "append", waiting[0].load_time):
                season = dataclasses.replace(waiting[-1], start=next_load_day(store.read()))
                facts = facts_by_day(pnl_fact, season, folder)
            for period in waiting:
                if store.has_batch(refresh_batch(period)):
                    continue  # the same run, given twice
                incremental_refresh(store, log, facts, *dimensions, period=period, as_known=True)
        finally:
            FileSystem(store.spark, folder).remove(folder)
    return store.read(with_batch=True).filter(F.col("batch").isin([refresh_batch(period) for period in periods])).drop("batch")


def full_refresh(
    store: StoredTable,
    log: OperationLog | None,
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = mart.RULES,
) -> DataFrame:
    """Rebuild the whole mart from ``period.start`` and switch to it in one commit.

    The new rows are staged first; if the build fails the previous table
    stays as it was.
    """
    period = period or ReportPeriod()
    batch = batch_id(period.load_time, "update_as_new")
    with logged(log, "update_as_new", period.load_time):
        store.create_if_absent()
        rows = mart.pnl_mart(pnl_fact, key_account, contact, bd_account, period, rules=rules)
        store.replace_all(stamp(rows, period.load_time), batch)
    return store.read()


def refresh(mode: str, *args, **kwargs) -> DataFrame:
    """Refresh by ``append`` or ``full`` (also called ``update_as_new``); any other mode raises before writing."""
    if mode not in REFRESH_MODES:
        raise ValueError(f"unknown refresh mode {mode!r}; use one of {REFRESH_MODES}")
    fn = incremental_refresh if mode == "append" else full_refresh
    return fn(*args, **kwargs)


def late_days(stored: DataFrame, pnl_fact: DataFrame) -> DataFrame:
    """Stored days with a fact loaded after the day's latest stored load time."""
    loaded = stored.filter(F.col("complete_date").isNotNull()).groupBy("complete_date").agg(
        F.max("created_at").alias("last_load")
    )
    facts = pnl_fact.groupBy("complete_date").agg(F.max("loaded_at").alias("last_fact"))
    return (
        loaded.join(facts, "complete_date")
        .filter(F.col("last_fact") > F.col("last_load"))
        .select("complete_date")
    )


def late_day_merge(
    store: StoredTable,
    log: OperationLog | None,
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = mart.RULES,
) -> DataFrame:
    """Recompute every stored day that received facts after it was loaded.

    All stored rows of such a day are replaced by the mart rows rebuilt from
    all of its facts. Only the batches holding rows of those days are
    rewritten, and the switch is one commit. Returns the replacement rows.
    """
    period = period or ReportPeriod()
    batch = batch_id(period.load_time, "merge")
    with logged(log, "merge", period.load_time):
        stored = store.read()
        # One row per stored day at most: bounded by the calendar, not the data.
        days = size_checked_broadcast(late_days(stored, pnl_fact).withColumn("_late", F.lit(True)))
        facts = pnl_fact.join(days, "complete_date", "left_semi")
        rebuilt = stamp(mart.pnl_mart(facts, key_account, contact, bd_account, period, rules=rules), period.load_time)

        def flag(rows: DataFrame) -> DataFrame:
            marked = rows.join(days, "complete_date", "left")
            return marked.withColumn("_drop", F.coalesce(F.col("_late"), F.lit(False))).drop("_late")

        batch = store.replace_rows(flag, rebuilt, batch)
    return store.read(with_batch=True).filter(F.col("batch") == batch).drop("batch")


def delete_by_load_day(
    store: StoredTable, log: OperationLog | None, day: dt.date, when: dt.datetime
) -> DataFrame:
    """Remove every row whose load time falls on ``day`` (UTC); NULL load times stay.

    Only the batches that held such rows are rewritten, in one commit.
    Returns the remaining rows.
    """
    batch = batch_id(when, "delete")
    with logged(log, "delete", when):
        doomed = F.coalesce(utc_date(F.col("created_at")) == lit_date(day), F.lit(False))
        store.replace_rows(lambda rows: rows.withColumn("_drop", doomed), None, batch)
    return store.read()


def append_ledger(
    store: StoredTable, log: OperationLog | None, batch_rows: DataFrame, load_time: dt.datetime, name: str | None = None
) -> DataFrame:
    """Append a ledger batch by column name with declared types and one load time.

    A batch is known by ``name`` and its contents: repeating one changes nothing,
    and other rows under a used name are an error. Without a name, the load time
    stands in and any number of different batches may share it.
    Failure raises (and is logged); it is never reported as status text.
    Returns the appended rows.
    """
    with logged(log, "append", load_time):
        store.create_if_absent()
        missing = [f.name for f in OC_REVENUE.fields if f.name != "created_at" and f.name not in batch_rows.columns]
        if missing:
            raise ValueError(f"ledger batch lacks columns {missing}")
        rows = batch_rows.withColumn("created_at", F.lit(load_time).cast("timestamp")).select(
            [F.col(f.name).cast(f.dataType) for f in OC_REVENUE.fields]
        )
        counted = F.sum(F.xxhash64(*(c for c in rows.columns if c != "created_at")).cast("decimal(38,0)"))
        size, total = rows.agg(F.count("*"), F.coalesce(counted, F.lit(0))).first()
        contents = f"{size}x{int(total) % 2**64:016x}"
        batch = f"{name}-{contents}" if name else batch_id(load_time, "append", contents)
        if name and any(used.rsplit("-", 1)[0] == name and used != batch for used in store.live_batches()):
            raise ValueError(f"ledger batch {name!r} is already stored with other rows")
        store.append_batch(rows, batch)
    return store.read(with_batch=True).filter(F.col("batch") == batch).drop("batch")
