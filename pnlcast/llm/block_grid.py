"""A set of queries against all rows of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["query_block", "row_block"]


def blocks_of(count: int, size: int) -> int:
    """Number of blocks of at most about ``size`` rows, one at least."""
    return max(1, -(-count // size))


def queries_against_rows(
    queries: DataFrame, query_blocks: int, rows: DataFrame, row_blocks: int, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``work`` on every pair of a block of queries and a block of rows.

    Both tables have a column ``number`` that deals their rows over the blocks.
    A task holds one block of each side at a time, so its memory does not
    depend on the size of either table, and no block is larger than another
    because of what its rows hold. ``work`` may get an empty side.
    """
    every_query_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    every_row_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long")))
    # toDF gives both sides columns of their own, also where they come from one table
    left = queries.toDF(*queries.columns).withColumn("query_block", F.pmod(F.xxhash64("number"), F.lit(query_blocks))).withColumn("row_block", every_row_block)
    right = rows.withColumn("row_block", F.pmod(F.xxhash64("number"), F.lit(row_blocks))).withColumn("query_block", every_query_block)
    # few heavy pairs: more partitions than pairs, so that they seldom share a task
    parts = min(2 * query_blocks * row_blocks, 20_000)
    left, right = left.repartition(parts, *KEY), right.repartition(parts, *KEY)
    return left.groupBy(*KEY).cogroup(right.groupBy(*KEY)).applyInArrow(work, schema)
