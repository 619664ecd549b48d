"""Stored tables on plain Parquet with all-or-nothing commits.

Layout of a table folder::

    <table>/gen=<g>/batch=<b>/part-*.parquet    committed batches
    <table>/gen=<g>/_BASE                       generation that replaced the whole table
    <table>/gen=<g>/_DROPPED                    generation that ended the table
    <table>/gen=<g>/batch=<b>/_TOMBSTONE        batch emptied by a delete
    <table>/_staging/<run>/...                  writes in progress (hidden)

The table holds the batches of the newest base generation and of every
generation after it; where a batch appears in several, its newest copy wins,
and a tombstone removes it. Generations never change once published.

* Appending writes a batch into a hidden staging folder and publishes it with
  one directory rename into the current generation.
* Replacing the whole table (a full refresh) stages a complete new base
  generation and publishes it with one rename; the previous generation stays
  readable and unchanged until the switch.
* Replacing rows (deletes, late-day merges) rewrites only the batches that
  hold affected rows, plus any new batch, as a new generation published with
  one rename.

A reader never sees part of a commit, and a writer stopped mid-write leaves
only hidden staging files. Superseded copies stay on disk for rollback and
audit; removing them is a retention task for the table owner. The design
assumes one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlcast.schemas import DATABASE_OPERATION
from pnlcast.sources.catalog import follow
from pnlcast.sources.files import FileSystem

BASE_MARK = "_BASE"
DROP_MARK = "_DROPPED"
TOMBSTONE = "_TOMBSTONE"


def batch_id(load_time: dt.datetime, action: str, identity: object = None) -> str:
    """Sortable batch name from the load time, the action and what else tells two batches apart."""
    name = f"{load_time.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}Z-{action}"
    return name if identity is None else f"{name}-{identity}"


class StoredTable:
    """A Parquet table with a declared schema and atomic batch commits.

    With a ``name`` the table is also an entry of the session's catalog that
    follows each commit, so SQL reads it by name and can insert into it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, name: str | None = None):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        self.schema = schema
        self._fs = FileSystem(spark, self.path)

    # -- layout ---------------------------------------------------------
    def exists(self) -> bool:
        """Whether the table was created and not dropped since."""
        gen = self.current_generation()
        return gen is not None and not self._fs.exists(f"{self.path}/gen={gen}/{DROP_MARK}")

    def create_if_absent(self) -> bool:
        """Create the empty table; True when it was absent."""
        absent = not self.exists()
        if absent:
            self._publish(None, BASE_MARK)
        elif self.name:
            follow(self)
        return absent

    def drop(self) -> bool:
        """Drop the table with its rows and its name; False when there was none.

        Creating it again gives an empty table. The dropped files stay on disk,
        like all superseded copies, until the table's owner removes them.
        """
        if self.name:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        existed = self.exists()
        if existed:
            self._publish(None, BASE_MARK, DROP_MARK)
        return existed

    def generations(self) -> list[int]:
        names = [n for n, is_dir in self._fs.children(self.path) if is_dir]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("gen="))

    def current_generation(self) -> int | None:
        gens = self.generations()
        return gens[-1] if gens else None

    def live_batches(self) -> dict[str, str | None]:
        """Batch name -> folder of its newest copy (None for a deleted batch).

        Three glob listings find every batch folder, base marker and
        tombstone, whatever the number of batches.
        """
        def gen_of(path: str) -> int:
            return int(path.split("/gen=", 1)[1].split("/", 1)[0])

        bases = [gen_of(p) for p in self._fs.glob(f"{self.path}/gen=*/{BASE_MARK}")]
        base = max(bases) if bases else 0
        dead = {p.rsplit("/", 1)[0] for p in self._fs.glob(f"{self.path}/gen=*/batch=*/{TOMBSTONE}")}
        copies = sorted(
            (gen_of(p), p) for p in self._fs.glob(f"{self.path}/gen=*/batch=*") if gen_of(p) >= base
        )
        live: dict[str, str | None] = {}
        for _, folder in copies:
            live[folder.rsplit("batch=", 1)[1]] = None if folder in dead else self._qualify(folder)
        return live

    def _qualify(self, folder: str) -> str:
        """Keep the table path's scheme and authority on a listed folder path."""
        return self.path + folder[folder.index("/gen="):]

    def batches(self) -> list[str]:
        return sorted(b for b, folder in self.live_batches().items() if folder)

    def has_batch(self, batch: str) -> bool:
        """True once ``batch`` has been committed (even if later deleted)."""
        return batch in self.live_batches()

    # -- reads ----------------------------------------------------------
    def _full_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [T.StructField("gen", T.IntegerType()), T.StructField("batch", T.StringType())]
        )

    def read(self, with_batch: bool = False) -> DataFrame:
        """The table's rows with the declared schema."""
        folders = [f for f in self.live_batches().values() if f]
        full = self._full_schema()
        if folders:
            df = self.spark.read.schema(full).option("basePath", self.path).parquet(*folders)
        else:
            df = self.spark.createDataFrame([], full)
        cols = [f.name for f in self.schema.fields] + (["batch"] if with_batch else [])
        return df.select(*cols)

    # -- writes ---------------------------------------------------------
    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields] + [F.col("batch")])

    def _new_stage(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _publish(self, staged: str | None, *marks: str) -> int:
        """Make a staged folder (or an empty one) the next generation; readers switch to it at once."""
        gen = (self.current_generation() if self.generations() else -1) + 1
        staged = staged or self._new_stage()
        self._fs.mkdirs(staged)
        for mark in marks:
            self._fs.touch(f"{staged}/{mark}")
        if not self._fs.rename(staged, f"{self.path}/gen={gen}"):
            raise RuntimeError(f"could not publish generation {gen} of {self.path}")
        if self.name and DROP_MARK not in marks:
            follow(self)
        return gen

    def append_batch(self, df: DataFrame, batch: str) -> bool:
        """Publish ``df`` as one batch of the current generation.

        Returns False, writing nothing visible, when the batch is already
        committed: rerunning a finished batch is a no-op.
        """
        self.create_if_absent()
        if self.has_batch(batch):
            return False
        gen, stage = self.current_generation(), self._new_stage()
        self._typed(df.withColumn("batch", F.lit(batch))).drop("batch").write.mode("errorifexists").parquet(
            f"{stage}/batch={batch}"
        )
        if not self._fs.rename(f"{stage}/batch={batch}", f"{self.path}/gen={gen}/batch={batch}"):
            raise RuntimeError(f"could not publish batch {batch} of {self.path}")
        if self.name:
            follow(self)
        return True

    def replace_all(self, df: DataFrame, batch: str | None = None) -> int:
        """Stage ``df`` as a whole new base generation and switch readers to it.

        Rows go to batch ``batch``, or to the batches named in ``df``'s own
        ``batch`` column when ``batch`` is None.
        """
        staged = self._new_stage()
        rows = df if batch is None else df.withColumn("batch", F.lit(batch))
        self._typed(rows).write.mode("errorifexists").partitionBy("batch").parquet(staged)
        return self._publish(staged, BASE_MARK)

    def replace_batches(self, df: DataFrame) -> str:
        """Publish new copies of all batches that ``df``'s ``batch`` column names, in one commit; returns their folder."""
        staged = self._new_stage()
        # by batch; adaptive execution splits large batches over several tasks
        self._typed(df).hint("rebalance", "batch").write.mode("errorifexists").partitionBy("batch").parquet(staged)
        return f"{self.path}/gen={self._publish(staged)}"

    def discard_copy(self, folder: str) -> None:
        """Remove a batch's copy that its writer published in this run and has replaced since."""
        self._fs.remove(folder)

    def replace_rows(
        self,
        flag: Callable[[DataFrame], DataFrame],
        new_rows: DataFrame | None,
        batch: str,
    ) -> str | None:
        """Remove the rows ``flag`` marks and add ``new_rows`` as a new batch, in one commit.

        ``flag`` takes the table's rows (with their ``batch``) and returns them
        with a boolean ``_drop`` column. Only the batches holding marked rows
        are rewritten; a batch left empty gets a tombstone. The new batch is named
        ``batch`` and the generation, so it never stands in for an earlier one.
        Returns its name, or None when nothing changes.
        """
        self.create_if_absent()
        stored = flag(self.read(with_batch=True))
        affected = [r[0] for r in stored.filter(F.col("_drop")).select("batch").distinct().collect()]
        batch = f"{batch}-{self.current_generation() + 1}"
        parts = []
        if affected:
            parts.append(stored.filter(F.col("batch").isin(affected) & ~F.col("_drop")).drop("_drop"))
        if new_rows is not None:
            parts.append(new_rows.withColumn("batch", F.lit(batch)))
        if not affected and new_rows is None:
            return None
        staged = self._new_stage()
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        self._typed(rows).write.mode("errorifexists").partitionBy("batch").parquet(staged)
        written = {n.split("=", 1)[1] for n, is_dir in self._fs.children(staged) if is_dir and n.startswith("batch=")}
        for b in affected:
            if b not in written:
                self._fs.mkdirs(f"{staged}/batch={b}")
                self._fs.touch(f"{staged}/batch={b}/{TOMBSTONE}")
        self._publish(staged)
        return batch


class OperationLog:
    """Append-only log of table operations: ``(id, action, action_status, date_perform)``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = DATABASE_OPERATION
        self._fs = FileSystem(spark, self.path)

    def exists(self) -> bool:
        return self._fs.exists(self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def seed(self, history: DataFrame) -> None:
        """Start the log from an existing operation history."""
        history.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "append"
        ).parquet(self.path)

    def append(self, action: str, status: str, when: dt.datetime) -> int:
        """Append one entry with the next id; returns the id."""
        last = self.read().agg(F.max("id")).first()[0]
        next_id = int(last or 0) + 1
        row = self.spark.createDataFrame(
            [(next_id, action, status, when.astimezone(dt.timezone.utc).date())], self.schema
        )
        row.coalesce(1).write.mode("append").parquet(self.path)
        return next_id
