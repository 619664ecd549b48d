"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables whose rows as JSON text take at most this many bytes are broadcast.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def size_checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small.

    The size is one cheap job over a dimension table. Above the limit the
    frame is returned unmarked and Spark joins it by shuffle (adaptive
    execution may still broadcast it from runtime statistics).
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    size = df.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= max_bytes else df


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding at least ``share`` of ``df``'s rows (at most ``1/share`` keys).

    One aggregation with map-side partial counts (the total is summed from
    the per-key counts); only the few hot keys reach the driver.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.filter(F.col(key).isNotNull() & (F.col("_n") >= F.lit(share) * total))
    return [r[0] for r in hot.select(key).collect()]


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    share: float = 0.01,
    buckets: int = 32,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``, with hot keys split.

    Rows of a key holding at least ``share`` of ``left`` are spread over
    ``buckets`` salts by a hash of the row itself (deterministic, so a
    recomputed task gets the same salt); the right-side rows of those keys
    are copied once per salt. Rows with a NULL key, which match nothing, are
    spread likewise. Other keys join unchanged. The result equals the plain
    left join.
    """
    hot = hot_keys(left, left_key, share)
    spread = F.col(left_key).isNull() | F.col(left_key).isin(hot)
    salt = F.when(spread, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets))).otherwise(F.lit(0))
    l = left.withColumn("_salt", salt)
    salts = F.when(
        F.col(right_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))
    ).otherwise(F.array(F.lit(0)))
    r = right.withColumn("_rsalt", F.explode(salts))
    return l.join(r, (l[left_key] == r[right_key]) & (l["_salt"] == r["_rsalt"]), "left").drop("_salt", "_rsalt")
