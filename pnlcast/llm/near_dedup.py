"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.llm.components import connected_components
from pnlcast.llm.flat_text import GOLDEN, frees_memory, mix, row_slices, utf8_column, word_hashes, word_ngrams, words
from pnlcast.llm.row_numbers import first_of_each_group, number_rows, row_texts
from pnlcast.llm.scratch import Scratch, beside

#: Bands of signature values. Two sets with a similarity of 0.8 share no band
#: with a probability of (1 - 0.8**5)**30, about 7 in a million.
BANDS, BAND_ROWS = 30, 5
#: Bytes of text hashed at once in a task; its arrays take about 100 times as much memory.
SLICE_BYTES = 1 << 18
#: Rounds in which each bucket is compared with one of its members, before all
#: that is still apart within a bucket is compared by rare shingles.
PIVOT_ROUNDS = 2
#: 64-bit words in the sketch of a set.
SKETCH_WORDS = 16


def super_minhash(elements: np.ndarray, sets: np.ndarray, count: int, size: int) -> np.ndarray:
    """SuperMinHash signatures (count x size) of sets given as flat element hashes.

    Each element visits the signature's places in an order of its own; its
    value at the place it visits as number j lies between j and j + 1. Lower
    ranks always win, so a set is finished as soon as every place holds a value
    of a rank already visited: large sets need one or two ranks, not ``size``.
    """
    best = np.full(count * size, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for rank in range(size):
        bits = mix(elements ^ mix(np.full(1, rank, np.uint64)))
        pick = rank + (((bits >> np.uint64(32)) * np.uint64(size - rank)) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(elements))
        place = pick if order is None else order[rows, pick]
        value = (np.uint64(rank) << np.uint64(56)) | (mix(bits) >> np.uint64(8))
        np.minimum.at(best, sets * size + place, value)
        finished = (best.reshape(count, size) >> np.uint64(56)).max(axis=1) <= rank
        active = ~finished[sets]
        if not active.any():
            break
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (int(active.sum()), 1))
            order[np.arange(len(order)), pick[active]] = 0
        else:
            order[rows, pick] = order[rows, rank]
            order = order[active]
        elements, sets = elements[active], sets[active]
    return best.reshape(count, size)


def _distinct_shingles(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, slice by slice."""
    data, offsets = utf8_column(column)
    for low, high in row_slices(offsets, SLICE_BYTES):
        own = offsets[low : high + 1] - offsets[low]
        text = data[offsets[low] : offsets[high]]
        starts, ends, rows = words(text, own)
        grams, places = word_ngrams(word_hashes(text, starts, ends), rows, size)
        yield [np.unique(grams[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)]


@frees_memory
def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for found in _distinct_shingles(batch.column(1), size):
            counts = np.array([len(x) for x in found])
            sets = np.repeat(np.arange(len(found)), counts)
            signature = super_minhash(np.concatenate(found), sets, len(found), BANDS * BAND_ROWS)
            parts = signature.reshape(len(found), BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
            for row in range(BAND_ROWS):
                keys = mix(keys * GOLDEN + parts[:, :, row])
            digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in found]
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(found)), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), bands.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )
            done += len(found)


def _sketches(found: list[np.ndarray]) -> pa.Array:
    """Per set, whether an odd number of its shingles falls on each bit of a fixed width.

    A shingle that two sets share flips the same bit in both, so their sketches
    differ in at most as many bits as there are shingles in only one of them.
    """
    bits = SKETCH_WORDS * 64
    odd = np.zeros((len(found), bits), np.uint8)
    for row, shingles in enumerate(found):
        odd[row] = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    words = np.packbits(odd, axis=1).view(np.int64).ravel()
    return pa.FixedSizeListArray.from_arrays(pa.array(words), SKETCH_WORDS).cast(pa.list_(pa.int64()))


@frees_memory
def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for found in _distinct_shingles(batch.column(1), size):
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in found])))
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(found)), sets, _sketches(found)], ["id", "shingles", "sketch"])
            done += len(found)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    shared = F.size(F.array_intersect("left", "right")).cast("long")
    union = F.size("left") + F.size("right") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def _still_apart(labelled: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) that may be linked although their components differ, from buckets with several components.

    Similar sets have a shingle in common among the rarest of each: of n
    shingles, all but ``percent`` of them and one more. Documents that share only
    a frequent passage have none, so they make no pairs, and neither do copies
    with more edits of their own than similar texts can have. Sketches tell most
    others that are too different before they make a pair, so a large group of
    half-similar texts gives few pairs. The largest component of a bucket is not
    compared with itself.
    """
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    mixed = labelled.join(main, "bucket").groupBy("id", "component").agg(F.max(F.col("component") != F.col("main.component")).alias("rest"))
    mixed = scratch.store(mixed, "mixed")
    held = sets.join(mixed, "id").select("id", "component", "rest", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = held.join(counts, "shingle").groupBy("id", "component", "rest", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shingles"))
    needed = F.ceil(F.col("size") * percent / 100 - 1e-9)
    ranked = ranked.join(sets.select("id", "sketch"), "id")
    rare = ranked.select("id", "component", "rest", "size", "sketch", F.posexplode(F.slice("shingles", 1, (F.col("size") - needed + 1).cast("int"))).alias("place", "at"))
    rare = scratch.store(rare.where("at.n > 1").select("id", "component", "rest", F.col("size") - F.col("place"), "size", "sketch", "at.shingle").toDF("id", "component", "rest", "left", "size", "sketch", "shingle"), "rare-shingles")
    other = rare.where("rest").select(F.col("id").alias("a"), F.col("component").alias("other"), F.col("size").alias("other_size"), F.col("left").alias("other_left"), F.col("sketch").alias("other_sketch"), "shingle")
    # all that two sets share lies behind the first shingle they share, and must be enough
    near = (F.col("component") != F.col("other")) & ((100 + percent) * F.least("left", "other_left") >= percent * (F.col("size") + F.col("other_size")))
    # shingles in only one of two sets: at least as many as the bits in which their sketches differ
    differ = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS))
    alike = (100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("other_size"))
    return rare.join(other, "shingle").where(near & alike).select("id", "a")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word-shingle sets.

    Returns doc_id, n_shingles (set size), component_id (smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id),
    one row per input row. Two documents are linked when their shared shingles
    are at least ``percent`` of their joint ones, confirmed on the full sets.
    Words are separated by ASCII white space and A-Z equals a-z.

    NULL, empty and blank texts have no shingles and are linked with nothing; a
    text shorter than a shingle has its whole word sequence as its only one.
    Rows that repeat a doc_id are judged alike. Rows with a NULL doc_id get a
    NULL component and kept. Other columns are ignored; an empty table gives an
    empty result.

    Documents with equal sets are one class, and only classes are compared. The
    members of a bucket (classes that share a band) are compared with one pivot
    per round, so a bucket costs as many pairs as it has members. Members of a
    bucket that are then still in different components are compared where they
    share a rare shingle, which finds every link among them.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = scratch.store(
        texts.mapInArrow(partial(_sign, size=shingle_words), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signed"
    )
    classes = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    classes = scratch.store(classes, "classes")
    entries = signed.join(classes, F.col("doc_id") == F.col("id")).select("id", F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    entries = scratch.store(entries.join(shared, "bucket").select("bucket", "id"), "entries")

    compared = beside(scratch.store(entries.select("id").distinct(), "compared"))
    sets = texts.withColumnRenamed("doc_id", "id").join(compared, "id", "left_semi").mapInArrow(
        partial(_shingle_sets, size=shingle_words), "id long, shingles array<long>, sketch array<long>"
    )
    sets = scratch.store(sets.dropDuplicates(["id"]), "sets")

    components = None
    labelled = entries.withColumn("component", F.col("id"))
    for step in range(PIVOT_ROUNDS + 1):
        if step < PIVOT_ROUNDS:
            # one pivot per bucket; the same document tends to lead all buckets of its group
            order = F.struct(F.xxhash64(F.lit(step), "component"), F.xxhash64(F.lit(step), "id"), "id", "component")
            pivots = labelled.groupBy("bucket").agg(F.min(order).alias("pivot")).select("bucket", F.col("pivot.id").alias("a"), F.col("pivot.component").alias("other"))
            apart = labelled.join(pivots, "bucket").where("component <> other")
        else:
            apart = _still_apart(labelled, sets, percent, scratch)
        pairs = apart.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        found = scratch.store(_linked(pairs, sets, percent), f"links-{step}")
        # earlier links live on as one link from each document to its component
        links = found if components is None else found.union(components.select("node", "component"))
        components = connected_components(links, scratch, f"components-{step}")
        if step < PIVOT_ROUNDS:
            labelled = entries.join(components.withColumnRenamed("node", "id"), "id", "left")
            labelled = scratch.store(labelled.select("bucket", "id", F.coalesce("component", "id").alias("component")), f"labelled-{step}")

    named = classes.join(components, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("class"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    out = signed.join(named, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group, also where ids repeat or are NULL."""
    scratch = Scratch(docs.sparkSession, "dissimilar-texts")
    rows = number_rows(docs, scratch)
    groups = near_duplicates(row_texts(rows), shingle_words, percent).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return first_of_each_group(rows, groups, scratch)
