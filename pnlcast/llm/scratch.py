"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcast.session import run_folder


class Scratch:
    """Tables that one run writes and reads again.

    A written table cuts the lineage: when an executor is lost, later stages
    reread the files instead of repeating the work. The folder lies under
    ``spark.checkpoint.dir``, which all executors share.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` once and return the stored table."""
        frame.write.parquet(self.path(name))
        return self.spark.read.schema(frame.schema).parquet(self.path(name))

    def make(self, name: str) -> None:
        """Make an empty folder for files that tasks write themselves."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run stored."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


#: Rows of a few numbers that may be copied to every executor (about 32 MB).
BROADCAST_ROWS = 1_000_000


def beside(narrow: DataFrame, entries: Column | None = None) -> DataFrame:
    """A stored table of a few numbers per row, ready to be joined to whole texts.

    Up to BROADCAST_ROWS rows it is broadcast, so the texts stay where they are;
    a larger one is left to a shuffled join. Where rows hold arrays, ``entries``
    gives an array's length, and the bound holds for all entries together.
    """
    size = narrow.count() if entries is None else narrow.agg(F.coalesce(F.sum(entries), F.lit(0))).first()[0]
    return F.broadcast(narrow) if size <= BROADCAST_ROWS else narrow
