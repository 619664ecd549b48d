"""Quality scores: logistic regression over hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.llm.flat_text import IS_SPACE, frees_memory, mix, row_slices, span_hashes, utf8_column
from pnlcast.llm.row_numbers import number_rows, row_texts, without_rows
from pnlcast.llm.scratch import Scratch

#: Weights of the model; an n-gram's hash names its weight.
BUCKETS = 1 << 18
#: Labelled documents the model is trained on at most.
TRAINING_DOCUMENTS = 6000
EPOCHS = 3
#: FTRL-proximal: learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.1, 1.0, 0.02, 1.0
#: Bytes of text handled at once in a task; its arrays take about 100 times as much memory.
SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: Kinds of token: letters, digits, and each other character as itself.
_KIND = np.where(IS_SPACE, 0, np.where(_LETTER, 1, np.where((_BYTES >= 48) & (_BYTES <= 57), 2, _BYTES + 3)))


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse rows of a text column: first row, rows, row numbers, buckets and values.

    Tokens are runs of letters, of digits or of one symbol. Features are tokens,
    pairs and triples of neighbouring tokens, and the same n-grams over token
    forms (capitals, length, symbol, repeats of a token just seen), which also
    describe words that no training document holds. Values are the square roots
    of the shares of a document's n-grams.
    """
    data, offsets = utf8_column(column)
    for low, high in row_slices(offsets, SLICE_BYTES):
        text, own = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        kinds = _KIND[text]
        first = np.zeros(len(text) + 1, bool)
        first[1:-1] = kinds[1:] != kinds[:-1]
        first[own] = True
        edges = np.flatnonzero(first)
        starts, ends = edges[:-1], edges[1:]
        real = kinds[starts] != 0 if len(starts) else np.zeros(0, bool)
        starts, ends = starts[real], ends[real]
        rows = np.searchsorted(own, starts, "right") - 1
        token = span_hashes((text.astype(np.uint64) + np.uint64(1)), starts, ends)
        capitals = np.concatenate(([0], np.cumsum(_UPPER[text])))
        upper = capitals[ends] - capitals[starts]
        form = np.where(upper == 0, 0, np.where(upper == 1, 1, 2)) + 4 * np.minimum(ends - starts, 12) + 64 * kinds[starts]
        for back in (1, 2):
            same = np.zeros(len(token), bool)
            same[back:] = (token[back:] == token[:-back]) & (rows[back:] == rows[:-back])
            form = np.where(same, 1 << 20 | back, form)
        names, owners = [], []
        for salt, symbols in ((1, token), (2, mix(form.astype(np.uint64)))):
            gram = np.full(len(symbols), salt, np.uint64)
            for size in range(3):
                gram = mix(gram[: len(symbols) - size] * np.uint64(31) + symbols[size:])
                whole = rows[size:] == rows[: len(rows) - size]
                names.append((gram[whole] % np.uint64(BUCKETS)).astype(np.int64))
                owners.append(rows[size:][whole])
                gram = gram if len(gram) == len(symbols) - size else gram[: len(symbols) - size]
        cells, counts = np.unique(np.concatenate(owners) * BUCKETS + np.concatenate(names), return_counts=True)
        owners, names = np.divmod(cells, BUCKETS)
        total = np.bincount(owners, counts, high - low)
        yield low, high - low, owners, names, np.sqrt(counts / total[owners])


@frees_memory
def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights after a few passes of FTRL-proximal updates over (label, text) rows."""
    examples = []
    for batch in batches:
        labels = batch.column(0).to_pylist()
        for low, rows, owners, names, values in _features(batch.column(1)):
            edges = np.searchsorted(owners, np.arange(rows + 1))
            names = names.astype(np.int32)  # kept for all examples until the training ends
            examples += [(labels[low + i], names[a:b], values[a:b]) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
    shift, scale = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    share = np.mean([label for label, _, _ in examples]) if examples else 0.5
    balance = (0.5 / max(1 - share, 1e-3), 0.5 / max(share, 1e-3))
    for epoch in range(EPOCHS):
        for at in np.random.default_rng(epoch).permutation(len(examples)):
            label, names, values = examples[at]
            names, values = np.append(names, BUCKETS), np.append(values, 1.0)  # the last weight is the intercept
            z, n = shift[names], scale[names]
            weight = np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
            guess = 1 / (1 + np.exp(-np.clip(weight @ values, -35, 35)))
            slope = (guess - label) * values * balance[label]
            shift[names] = z + slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / ALPHA * weight
            scale[names] = n + slope**2
    weights = np.where(np.abs(shift) <= L1, 0.0, -(shift - np.sign(shift) * L1) / ((BETA + np.sqrt(scale)) / ALPHA + L2))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], ["bucket", "weight"])


def train_quality_model(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> np.ndarray:
    """Weights of a model that tells quality 1 from 0, learned from labelled documents.

    ``labels`` holds (doc_id, quality). Of labels that have a document, the
    TRAINING_DOCUMENTS with the smallest hashes of doc_id are used, so the
    sample is bounded and does not depend on the order of rows. NULL labels are
    left out. Without labelled documents, as for empty tables, all weights are 0 and every score is 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
    known = known.join(docs.select(F.col("doc_id").alias("labelled_id")), "labelled_id", "left_semi").dropDuplicates(["labelled_id"])
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_DOCUMENTS)
    chosen = scratch.store(chosen, "chosen-labels")
    # at most TRAINING_DOCUMENTS rows of two numbers
    sample = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("labelled_id")).select("label", F.coalesce("text", F.lit("")).alias("text"))
    sample = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    weights = np.zeros(BUCKETS + 1)
    for row in scratch.store(sample.mapInArrow(_train, "bucket int, weight double"), "weights").collect():
        weights[row["bucket"]] = row["weight"]
    return weights


@frees_memory
def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, rows, owners, names, values in _features(batch.column(1)):
            total = np.bincount(owners, weights[names] * values, rows) + weights[BUCKETS]
            scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, rows), pa.array(scores)], ["doc_id", "score"])


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score (doc_id, score) of every whole text, from 0 to 1; higher means better quality.

    NULL and empty texts have no n-grams and get the model's base rate. Rows
    that repeat a doc_id are scored one by one; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_score, weights=weights.astype(np.float32)), "doc_id long, score double")


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on documents that are not held out and score all of them.

    Returns doc_id, held_out, score and predicted (1 for a score of 0.5 or more).
    """
    scratch = Scratch(docs.sparkSession, "quality")
    weights = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))), scratch)
    scored = quality_scores(docs, weights)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without rows whose own text the model rejects."""
    scratch = Scratch(docs.sparkSession, "good-quality")
    rows = number_rows(docs, scratch)
    weights = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))), scratch)
    return without_rows(rows, quality_scores(row_texts(rows), weights).where("score < 0.5").select(F.col("doc_id").alias("row")), scratch)
