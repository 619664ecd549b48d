"""Rows told apart by where they are stored, so that a decision names one row whatever ids repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.llm.scratch import Scratch, beside

#: Bits of a row number that hold the place within a file; the others hold the file.
PLACE_BITS = 36


def _is_stored(docs: DataFrame) -> bool:
    """Whether rows come straight from files that know each row's place."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def number_rows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` as (row, document): a number that no other row has, and all columns as one.

    The number is the row's file and its place there, so it stays the same however often and
    in whatever pieces the files are read, and nothing is copied. Rows that don't come
    from Parquet files are stored first.
    """
    docs = docs if _is_stored(docs) else scratch.store(docs, "rows")
    files = docs.select(F.col("_metadata.file_path").alias("path")).distinct()  # a row per file
    files = scratch.store(files.select("path", (F.row_number().over(Window.orderBy("path")) - 1).cast("long").alias("file")), "files")
    placed = docs.select(F.struct("*").alias("document"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
    return placed.join(beside(files), "path").select((F.shiftleft("file", PLACE_BITS) + F.col("place")).alias("row"), "document")


def row_texts(rows: DataFrame) -> DataFrame:
    """Texts of numbered rows, with their row numbers as doc_id."""
    return rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))


def judged_by_row(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], scratch: Scratch) -> DataFrame:
    """What ``judge`` says of each row of ``docs``, under the row's own doc_id.

    ``judge`` takes and returns rows with a doc_id that is never NULL and never repeated.
    """
    rows = number_rows(docs, scratch)
    ids = rows.select("row", F.col("document.doc_id").cast("long").alias("own_id"))
    judged = judge(row_texts(rows))
    others = [name for name in judged.columns if name != "doc_id"]
    return judged.join(ids, F.col("doc_id") == F.col("row")).select(F.col("own_id").alias("doc_id"), *others)


def without_rows(rows: DataFrame, dropped: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents of numbered rows, without those that ``dropped`` (row) lists."""
    return rows.join(beside(scratch.store(dropped.select("row"), "dropped")), "row", "left_anti").select("document.*")


def first_of_each_group(rows: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents of numbered rows with one left of each group in ``groups`` (row, group).

    The smallest doc_id stays, a NULL one only among others, and of rows that repeat it
    exactly one. Rows in no group stay.
    """
    members = groups.join(rows.select("row", F.col("document.doc_id").cast("long").alias("doc_id")), "row")
    members = scratch.store(members, "members-by-row")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")).select("first.row")
    return without_rows(rows, members.join(first, "row", "left_anti"), scratch)
