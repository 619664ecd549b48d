"""Hard negatives for contrastive training: exact integer scores from subset-sum tables.

Eight components of an anchor have 256 subset sums. A candidate's components
are cut into bit planes; eight bits of one plane are a byte that picks the sum of
the anchor's components whose bit is set. Adding these sums, shifted by the
place of their plane, gives the inner product without a multiplication.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlcast.llm.block_grid import blocks_of, queries_against_rows
from pnlcast.llm.scratch import Scratch

#: Components are floor(SCALE * x) and stay within +-LIMIT, so that scores fit 64 bits.
SCALE, LIMIT = 256, 1 << 19
#: Anchors and candidates that a task compares at once, and anchors whose tables lie side by side.
ANCHOR_BLOCK, ROW_BLOCK, TILE = 4096, 4096, 128
#: Bits of a sort key that hold a candidate's place in its block.
PLACE_BITS = 13


def quantised(vector: str) -> Column:
    """Components as whole numbers; NULL for a NULL vector or one with a NULL or non-finite component."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(SCALE * x.cast("double")))).cast("int"))
    return F.when(~broken, whole)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix of at least ``width`` columns, a multiple of eight; zeros fill short rows."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    width = -(-max(width, int(lengths.max(initial=0))) // 8) * 8
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two's-complement bit planes (plane, group of eight components, row) as bytes; the last plane holds the signs."""
    most = max(int(values.max(initial=0)), -1 - int(values.min(initial=0)))
    bits = (values[None] >> np.arange(most.bit_length() + 1)[:, None, None]) & 1
    packed = np.packbits(bits.astype(np.uint8).reshape(*bits.shape[:2], -1, 8), axis=3, bitorder="little")
    return np.ascontiguousarray(packed[..., 0].transpose(0, 2, 1)).astype(np.intp)


def subset_sums(anchors: np.ndarray, dtype: type) -> np.ndarray:
    """For each group of eight components the 256 subset sums of every anchor: (group, subset, anchor)."""
    groups = anchors.shape[1] // 8
    sums = np.zeros((groups, 256, len(anchors)), dtype)
    parts = anchors.T.reshape(groups, 8, len(anchors))
    for place in range(8):
        sums[:, 1 << place : 2 << place] = sums[:, : 1 << place] + parts[:, place : place + 1]
    return sums


def table_scores(anchors: np.ndarray, planes: np.ndarray, most: int) -> np.ndarray:
    """Inner products (row, anchor) of all rows, given as bit planes, with a few anchors.

    ``most`` is the largest absolute component of the rows.
    """
    narrow = anchors.shape[1] * (int(np.abs(anchors).max(initial=0)) + 1) * (most + 1) < 1 << 31
    sums = subset_sums(anchors, np.int32 if narrow else np.int64)
    total = np.zeros((planes.shape[2], len(anchors)), sums.dtype)
    picked = np.empty_like(total)
    for step, plane in enumerate(planes[::-1]):
        total <<= 1
        for table, subsets in zip(sums, plane, strict=True):
            np.take(table, subsets, axis=0, out=picked, mode="clip")
            total += picked
        if step == 0:  # the signs count negatively
            np.negative(total, out=total)
    return total


def _by_id(rows: pa.Table) -> pa.Table:
    """Candidates in the order that breaks ties."""
    return rows.sort_by([("vec_id", "ascending"), ("number", "ascending")])


def _tiles(anchors: pa.Table, rows: pa.Table):
    """Both sides as matrices of one width."""
    width = max(_matrix(anchors["vector"], 8).shape[1], _matrix(rows["vector"], 8).shape[1])
    return _matrix(anchors["vector"], width), _matrix(rows["vector"], width)


def _nearest_alike(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """Best rows of each anchor's own label within a block."""
    rows = _by_id(rows)
    left, right = _tiles(anchors, rows)
    own, ids, numbers = (anchors[name].to_numpy() for name in ("label", "vec_id", "number"))
    labels, row_numbers, row_ids = (rows[name].to_numpy() for name in ("label", "number", "vec_id"))
    found = []
    for label in np.unique(own):
        alike = np.flatnonzero(labels == label)
        if not len(alike):
            continue
        planes, most = bit_planes(right[alike]), int(np.abs(right[alike]).max(initial=0))
        members = np.flatnonzero(own == label)
        for low in range(0, len(members), TILE):
            tile = members[low : low + TILE]
            scores = table_scores(left[tile], planes, most).T.astype(np.int64)
            keys = (scores << PLACE_BITS) | (len(alike) - 1 - np.arange(len(alike)))
            keys[numbers[tile][:, None] == row_numbers[alike]] = np.iinfo(np.int64).min
            best = np.partition(keys, max(0, len(alike) - count), axis=1)[:, -count:]
            anchor, at = np.nonzero(best != np.iinfo(np.int64).min)
            best = best[anchor, at]
            row = alike[len(alike) - 1 - (best & ((1 << PLACE_BITS) - 1))]
            found.append((numbers[tile][anchor], ids[tile][anchor], row_numbers[row], row_ids[row], best >> PLACE_BITS))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
    return pa.table(columns, names=["anchor", "anchor_id", "positive", "positive_id", "positive_score"])


def _within_band(anchors: pa.Table, rows: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """Best rows of other labels within a block whose scores lie in the band of an anchor's positive.

    Anchors come once per positive; their scores are computed once.
    """
    rows, anchors = _by_id(rows), anchors.sort_by([("anchor", "ascending"), ("positive", "ascending")])
    numbers, first = np.unique(anchors["anchor"].to_numpy(), return_index=True)
    last = np.append(first[1:], anchors.num_rows)
    left, right = _tiles(anchors.take(first), rows)
    own, positives = anchors["label"].to_numpy(), anchors["positive_score"].to_numpy()
    floor, ceiling = -((-low * positives) // 100), high * positives // 100
    labels, row_ids = rows["label"].to_numpy(), rows["vec_id"].to_numpy()
    planes, most = bit_planes(right), int(np.abs(right).max(initial=0))
    found = []
    for start in range(0, len(numbers), TILE):
        stop = min(start + TILE, len(numbers))
        scores = table_scores(left[start:stop], planes, most)
        least = np.minimum.reduceat(floor[: last[stop - 1]], first[start:stop])
        near = (scores >= least) & (labels[:, None] != own[first[start:stop]])
        row, anchor = np.nonzero(near)
        score = scores[row, anchor].astype(np.int64)
        order = np.lexsort((row, -score, anchor))
        row, anchor, score = row[order], anchor[order], score[order]
        edges = np.searchsorted(anchor, np.arange(stop - start + 1))
        for at in range(first[start], last[stop - 1]):  # one step per anchor and positive
            mine = np.searchsorted(numbers, anchors["anchor"][at].as_py()) - start
            ranked = score[edges[mine] : edges[mine + 1]]
            begin = int(np.searchsorted(-ranked, -ceiling[at]))
            end = min(begin + count, int(np.searchsorted(-ranked, -floor[at], "right")))
            if begin < end:
                chosen = np.arange(edges[mine] + begin, edges[mine] + end)
                found.append((np.full(len(chosen), at), row_ids[row[chosen]], score[chosen]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    out = anchors.select(["anchor", "anchor_id", "positive", "positive_id", "positive_score"]).take(pa.array(columns[0].astype(np.int64)))
    return out.append_column("negative_id", pa.array(columns[1])).append_column("negative_score", pa.array(columns[2]))


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``embeddings`` holds (vec_id, embedding, label); ``anchors`` is a condition that
    picks the anchors. A row's score is its integer inner product with the
    anchor, over components floor(256 * x). An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Per anchor and
    positive, the first ``negatives`` rows of other labels are returned whose score is
    ``low`` to ``high`` percent of the positive's: anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score. Ties go to the smaller vec_id.

    Rows take no part with a NULL vec_id, label or vector, or with a NULL or
    non-finite component. Components beyond +-2048 count as that. A shorter
    vector is filled up with zeros. Rows that repeat a vec_id are rows of their own, and
    so are anchors. Other columns are ignored; an empty table gives an empty result.

    Every anchor meets every row, in blocks: once for the positives, where only
    equal labels are scored, and once for the negatives.
    """
    scratch = Scratch(embeddings.sparkSession, "hard-negatives")
    rows = embeddings.select(
        F.monotonically_increasing_id().alias("number"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        quantised("embedding").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("chosen"),
    )
    rows = scratch.store(rows.where("vec_id is not null and label is not null and vector is not null"), "rows")
    size, chosen = rows.agg(F.count("*"), F.count_if("chosen")).first()
    grid = (blocks_of(chosen, ANCHOR_BLOCK), rows.drop("chosen"), blocks_of(size, ROW_BLOCK))
    picked = rows.where("chosen").drop("chosen")

    names = "anchor long, anchor_id long, positive long, positive_id long, positive_score long"
    near = queries_against_rows(picked, *grid, partial(_nearest_alike, count=positives), names)
    best = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id", "positive")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place")
    near = scratch.store(near, "positives")

    # no row scores between 50 and 95 percent of a negative score
    wanted = near.where("positive_score >= 0").join(picked.select(F.col("number").alias("anchor"), "label", "vector"), "anchor")
    found = queries_against_rows(
        wanted.withColumn("number", F.col("anchor")), *grid, partial(_within_band, count=negatives, low=low, high=high), names + ", negative_id long, negative_score long"
    )
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
