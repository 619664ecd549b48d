"""Top-k per group that stays parallel when one group is huge.

A window partitioned by the group key sends a whole group to one task. Here
each group is first split into ``buckets`` sub-groups by a hash of a column
that varies inside the group; the top ``k`` of every sub-group are kept, and
the final ranking runs over those few candidates only. Any row in a group's
true top ``k`` is also in its sub-group's top ``k``, so the result is exact,
ties included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    method: str = "row_number",
    split_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rows ranked ``<= k`` within each group under ``order``.

    ``method`` is ``row_number`` (the order must be total) or ``rank`` (ties
    share a rank). ``split_cols`` are hashed to spread a group over buckets;
    by default all non-group columns are used.
    """
    fn = F.row_number if method == "row_number" else F.rank
    split_cols = split_cols or [c for c in df.columns if c not in group_cols]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in split_cols]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    w_local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = staged.withColumn("_local", fn().over(w_local)).filter(F.col("_local") <= k)
    w_final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        candidates.withColumn(rank_col, fn().over(w_final))
        .filter(F.col(rank_col) <= k)
        .drop("_bucket", "_local")
    )
