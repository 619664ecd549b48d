"""Ranked search by words: a compressed index in shards, searched with Block-Max MaxScore.

A shard holds a few thousand documents. Each of its terms has a list of
postings (document, occurrences) in compressed blocks, and each block a bound on
what its postings can add to a score. A query reads the lists that a good
document must be in, its essential ones; the bounds of the other lists' blocks
then reject most of these documents before a block is decompressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlcast.llm.block_grid import blocks_of, queries_against_rows
from pnlcast.llm.flat_text import IS_NO_TERM, row_slices, utf8_column, word_hashes, words
from pnlcast.llm.scratch import Scratch

#: Postings of a block, terms of a shard after which the next one begins, and bytes of text read at once.
BLOCK, SHARD_TERMS, SLICE_BYTES = 128, 4_000_000, 1 << 20
#: Queries and shards that a task searches at once.
QUERY_BLOCK, SHARD_BLOCK = 1000, 4
#: Distinct terms of queries that are sent to every task at most (8 bytes each).
VOCABULARY_TERMS = 500_000

#: A shard: the ids and lengths (terms with repeats) of its documents, its distinct terms as sorted
#: hashes, each term's number of documents, and per block of postings its size, last document,
#: largest number of occurrences, smallest length per occurrence and compressed bytes.
INDEX = (
    "number long, n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, counts binary, "
    "last binary, most binary, shortest binary, ends binary, postings binary"
)


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, rows, hash of every term, and where each row's terms begin."""
    data, offsets = utf8_column(column)
    for low, high in row_slices(offsets, SLICE_BYTES):
        text, own = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, ends, rows = words(text, own, IS_NO_TERM)
        yield low, high - low, word_hashes(text, starts, ends), rows


def _places(names: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted term stands among sorted ones, and whether it does."""
    if not len(names):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return place, names[place] == wanted


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the fewest bytes that hold them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def compress(docs: np.ndarray, occurrences: np.ndarray) -> bytes:
    """A block of postings: gaps between documents and occurrences, each in as few bytes as they need."""
    gaps, occurrences = _narrow(np.diff(docs, prepend=0)), _narrow(occurrences)
    return bytes([gaps.itemsize, occurrences.itemsize]) + gaps.tobytes() + occurrences.tobytes()


def decompress(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The documents and occurrences of a compressed block."""
    wide, narrow = block[0], block[1]
    size = (len(block) - 2) // (wide + narrow)
    gaps = np.frombuffer(block, f"u{wide}", size, 2)
    return np.cumsum(gaps, dtype=np.int64), np.frombuffer(block, f"u{narrow}", size, 2 + size * wide).astype(np.int64)


def _shard(parts: list[tuple[np.ndarray, ...]]) -> dict[str, object]:
    """One shard of the index from its documents' ids, lengths, terms and the documents that hold these."""
    ids, lengths, terms, docs = (np.concatenate(x) for x in zip(*parts, strict=True))
    names, term = np.unique(terms, return_inverse=True)
    pairs, occurrences = np.unique(term * len(ids) + docs, return_counts=True)
    term, doc = np.divmod(pairs, len(ids))
    counts = np.bincount(term, minlength=len(names))
    place = np.arange(len(term)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.flatnonzero(place % BLOCK == 0)
    stops = np.append(starts[1:], len(term)) if len(term) else starts
    blocks = [compress(doc[a:b], occurrences[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
    most = np.maximum.reduceat(occurrences, starts) if len(term) else occurrences
    shortest = np.minimum.reduceat(lengths[doc] / occurrences, starts) if len(term) else occurrences
    return {
        "number": int(ids[0]), "n_docs": len(ids), "n_terms": int(lengths.sum()), "doc_ids": ids.tobytes(), "lengths": lengths.tobytes(),
        "terms": names.tobytes(), "counts": counts.tobytes(), "last": doc[stops - 1].astype(np.int32).tobytes(), "most": most.astype(np.int32).tobytes(),
        "shortest": shortest.astype(np.float32).tobytes(), "ends": np.cumsum([len(x) for x in blocks], dtype=np.int64).tobytes(), "postings": b"".join(blocks),
    }


def _index(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    parts, n_docs, n_terms = [], 0, 0
    for batch in batches:
        names = batch.column(0).to_numpy()
        for low, count, terms, rows in _terms(batch.column(1)):
            lengths = np.diff(rows)
            some = lengths > 0  # documents without terms are found by no query and counted in no average
            docs = n_docs + np.repeat(np.cumsum(some) - 1, lengths)
            n_docs, n_terms = n_docs + int(some.sum()), n_terms + len(terms)
            if vocabulary is not None:
                wanted = _places(vocabulary, terms)[1]
                terms, docs = terms[wanted], docs[wanted]
            parts.append((names[low : low + count][some], lengths[some], terms, docs))
            if n_terms >= SHARD_TERMS:
                yield pa.RecordBatch.from_pylist([_shard(parts)])
                parts, n_docs, n_terms = [], 0, 0
    if n_terms:
        yield pa.RecordBatch.from_pylist([_shard(parts)])


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """The index of all whole texts of ``docs`` (doc_id, text), one row per shard; see INDEX.

    With a ``vocabulary`` (sorted term hashes) only its terms get postings;
    lengths and counts of documents always cover all terms.

    Terms are runs of digits, letters and non-ASCII characters, A-Z as a-z.
    Documents without any term are left out, and so are those with a NULL doc_id, which a
    result could not name. Rows that repeat a doc_id are documents of their own.
    """
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(partial(_index, vocabulary=vocabulary), INDEX)


def query_terms(queries: DataFrame) -> DataFrame:
    """Hashes of the terms of numbered queries (number, text), with how often each query repeats them."""
    return queries.select("number", "text").mapInArrow(_query_terms, "number long, term long").groupBy("number", "term").agg(F.count("*").alias("repeats"))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, count, hashes, rows in _terms(batch.column(1)):
            numbers = np.repeat(batch.column(0).to_numpy()[low : low + count], np.diff(rows))
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(hashes.view(np.int64))], ["number", "term"])


def _document_counts(vocabulary: pa.Table, shards: pa.Table) -> pa.Table:
    """In how many documents of these shards each term occurs."""
    wanted = vocabulary["number"].to_numpy()
    total = np.zeros(len(wanted), np.int64)
    for terms, counts in zip(shards["terms"].to_pylist(), shards["counts"].to_pylist(), strict=True):
        place, known = _places(np.frombuffer(terms, np.uint64), wanted.view(np.uint64))
        total[known] += np.frombuffer(counts, np.int64)[place[known]]
    return pa.table({"term": wanted, "documents": total})


class Shard:
    """A shard opened for searching; blocks are decompressed once, when a query first needs them."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.margin = 75 + 25 * np.frombuffer(row["lengths"], np.int64) * n_docs // n_terms
        self.terms = np.frombuffer(row["terms"], np.uint64)
        counts = np.frombuffer(row["counts"], np.int64)
        self.first = np.concatenate(([0], np.cumsum(-(-counts // BLOCK))))
        self.last = np.frombuffer(row["last"], np.int32)
        self.ends = np.concatenate(([0], np.frombuffer(row["ends"], np.int64)))
        self.postings = row["postings"]
        # what a posting adds falls with its document's length per occurrence; 74 and 2 make up for rounding
        most, shortest = np.frombuffer(row["most"], np.int32), np.frombuffer(row["shortest"], np.float32) * (1 - 1e-6)
        self.bounds = (1e9 / (1000 + 12 * (74 / most + 25 * shortest * (n_docs / n_terms)))).astype(np.int64) + 2
        self.list_bounds = np.maximum.reduceat(self.bounds, self.first[:-1]) if len(counts) else self.bounds
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what a term of weight 1 adds to their scores."""
        if at not in self.blocks:
            docs, occurrences = decompress(self.postings[self.ends[at] : self.ends[at + 1]])
            self.blocks[at] = docs, 1_000_000_000 * occurrences // (1000 * occurrences + 12 * self.margin[docs])
        return self.blocks[at]

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The whole list of a term, as :meth:`block` gives its blocks."""
        if term not in self.lists:
            blocks = [self.block(at) for at in range(self.first[term], self.first[term + 1])]
            self.lists[term] = np.concatenate([docs for docs, _ in blocks]), np.concatenate([gains for _, gains in blocks])
        return self.lists[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``count`` best, given that ``count`` scores of ``least`` are known."""
        place, known = _places(self.terms, terms)
        place, weights = place[known], weights[known]
        bounds = weights * self.list_bounds[place]
        order = np.argsort(bounds, kind="stable")
        below = np.cumsum(bounds[order])  # what the lists up to this one can add together
        scores = np.zeros(len(self.doc_ids), np.int64)
        essential = int(np.searchsorted(below, least))
        for at in order[essential:]:
            docs, gains = self.whole(place[at])
            scores[docs] += weights[at] * gains
        found = np.flatnonzero(scores)
        total = scores[found]
        for step in range(essential - 1, -1, -1):
            if len(found) > count:  # the best partial scores are a bound that any further document must reach
                least = max(least, int(np.partition(total, -count)[-count]))
            at, rest = order[step], below[step] - bounds[order[step]]
            first, stop, weight = self.first[place[at]], self.first[place[at] + 1], int(weights[at])
            alive = total + below[step] >= least
            found, total = found[alive], total[alive]
            block = first + np.searchsorted(self.last[first:stop], found)
            here = block < stop
            bound = np.where(here, weight * self.bounds[np.minimum(block, stop - 1)], 0)
            alive = total + bound + rest >= least
            found, total, block, here = found[alive], total[alive], block[alive], here[alive]
            for needed in np.unique(block[here]):
                docs, gains = self.block(int(needed))
                mine = np.flatnonzero(block == needed)
                spot = np.searchsorted(docs, found[mine])
                hit = docs[spot] == found[mine]
                total[mine[hit]] += weight * gains[spot[hit]]
        return self.doc_ids[found], total


def _leaders(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores above 0; equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:count]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def _search(queries: pa.Table, shards: pa.Table, count: int, n_docs: int, n_terms: int) -> pa.Table:
    """Best documents of every query in a few shards; what one shard gives raises the bar for the next."""
    terms = [np.array(x, np.int64).view(np.uint64) for x in queries["terms"].to_pylist()]
    weights = [np.array(x, np.int64) for x in queries["weights"].to_pylist()]
    heaps = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(terms)
    for row in range(shards.num_rows):
        shard = Shard(shards.slice(row, 1).to_pylist()[0], n_docs, n_terms)
        for at, (ids, scores) in enumerate(heaps):
            more = shard.best(terms[at], weights[at], count, int(scores[-1]) if len(scores) == count else 1)
            heaps[at] = _leaders(np.append(ids, more[0]), np.append(scores, more[1]), count)
    numbers = np.repeat(queries["number"].to_numpy(), [len(ids) for ids, _ in heaps])
    ids, scores = (np.concatenate([heap[side] for heap in heaps] + [np.zeros(0, np.int64)]) for side in (0, 1))
    return pa.table({"number": numbers, "doc_id": ids, "score": scores})


def search(index: DataFrame, terms: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` highest-scoring documents (number, rank, doc_id, score) of each query in a stored index.

    ``terms`` are the stored :func:`query_terms`. With N documents that have
    terms, L terms in all of them and n in a document, a term that df documents hold weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))) and adds
    w * (10**9 tf div (1000 tf + 12 m)) for tf occurrences, where
    m = 75 + 25 n N div L. A term that a query repeats counts each time.
    """
    scratch = Scratch(terms.sparkSession, "search")
    shards, n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    asked, known = terms.agg(F.countDistinct("number"), F.countDistinct("term")).first()
    shard_blocks = blocks_of(shards, SHARD_BLOCK)

    vocabulary = terms.select(F.col("term").alias("number")).distinct()
    counts = queries_against_rows(
        vocabulary, blocks_of(known, VOCABULARY_TERMS), index.select("number", "terms", "counts"), shard_blocks, _document_counts, "term long, documents long"
    )
    counts = counts.groupBy("term").agg(F.sum("documents").alias("documents")).where("documents > 0")
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("documents") + 1)))
    weighted = terms.join(counts, "term").groupBy("number").agg(F.collect_list(F.struct("term", (F.col("repeats") * weight).alias("weight"))).alias("terms"))
    weighted = scratch.store(weighted.select("number", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")), "weighted")

    found = queries_against_rows(
        weighted, blocks_of(asked, QUERY_BLOCK), index, shard_blocks, partial(_search, count=count, n_docs=n_docs, n_terms=n_terms), "number long, doc_id long, score long"
    )
    best = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("number", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` best documents of each query (item_id, text), ranked over all whole texts of ``docs``.

    Returns item_id, rank (from 1), doc_id and score, highest first; equal
    scores by ascending doc_id. See :func:`build_index` for the terms and
    :func:`search` for the score.

    Only scores above 0 are returned, so a query without terms, or with none
    that a document holds, has no rows. Rows that repeat an item_id are queries
    of their own. Other columns are ignored; no documents or no queries give an
    empty result. Queries of up to VOCABULARY_TERMS distinct terms have their
    terms sent to the indexing tasks, which leave out all others; for more, every term is indexed.
    """
    scratch = Scratch(docs.sparkSession, "ranked-documents")
    asked = scratch.store(queries.select(F.monotonically_increasing_id().alias("number"), "item_id", "text"), "queries")
    terms = scratch.store(query_terms(asked), "terms")
    known = [row["term"] for row in terms.select("term").distinct().limit(VOCABULARY_TERMS + 1).collect()]
    vocabulary = np.sort(np.array(known, np.int64).view(np.uint64)) if len(known) <= VOCABULARY_TERMS else None
    index = scratch.store(build_index(docs, vocabulary), "index")
    return search(index, terms, count).join(asked.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
