"""Token ids in compact binary blocks: static range asymmetric numeral coding (rANS).

One frequency table, counted over all documents, is shared by all blocks. A
block holds whole documents and decodes without any other block. Its symbols
are dealt over interleaved lanes, each with a coder state of its own, so that
numpy codes one symbol of every lane at a time. Checkpoints keep the lane states
and the stream position at regular steps: a reader can start at any of them.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pnlcast.llm.bpe import text_slices
from pnlcast.llm.flat_text import frees_memory
from pnlcast.llm.pretokens import PieceEncoder
from pnlcast.llm.scratch import Scratch

#: Frequencies are scaled to a sum of 2**SCALE.
SCALE = 20
LANES = 1024
#: Steps (of one symbol per lane) between two checkpoints.
CHECKPOINT_STEPS = 256
#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 19
_LOW = np.uint64(1 << 31)
_HEADER = "<4sIQII"
_MAGIC = b"RANS"


class FrequencyTable:
    """Scaled frequencies of all symbols; every symbol that was counted gets at least one slot."""

    def __init__(self, counts: np.ndarray):
        total, slots = int(counts.sum()), 1 << SCALE
        scaled = np.where(counts > 0, np.maximum(1, counts * (slots / max(total, 1))).astype(np.int64), 0)
        # rounding differences go to the most frequent symbols, which they change least
        order, spare = np.argsort(-scaled, kind="stable"), slots - int(scaled.sum())
        while total and spare:
            step = min(max(abs(spare) // 16, 1), abs(spare)) if spare > 0 else 1
            for symbol in order:
                if not spare or (spare < 0 and scaled[symbol] <= 1):
                    break
                change = min(step, spare) if spare > 0 else -1
                scaled[symbol] += change
                spare -= change
        self.width = scaled.astype(np.uint64)
        self.begin = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.int32), scaled)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One self-contained block of ids."""
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW, np.uint64)
    parts, saved = [], []
    for step in range(steps - 1, -1, -1):
        symbols = ids[step * LANES : (step + 1) * LANES]
        width, own = table.width[symbols], state[: len(symbols)]
        full = own >= width << np.uint64(63 - SCALE)
        parts.append(own[full].astype(np.uint32))
        own = np.where(full, own >> np.uint64(32), own)
        ahead = own // width
        state[: len(symbols)] = (ahead << np.uint64(SCALE)) + own - ahead * width + table.begin[symbols]
        if step % CHECKPOINT_STEPS == 0:
            saved.append(state.copy())
    parts.reverse()
    places = np.concatenate(([0], np.cumsum([len(part) for part in parts])))[: max(steps, 1) : CHECKPOINT_STEPS]
    body = b"".join([*(x.tobytes() for x in reversed(saved)), places[: len(saved)].astype(np.uint64).tobytes(), *(x.tobytes() for x in parts)])
    return struct.pack(_HEADER, _MAGIC, zlib.crc32(body), len(ids), LANES, len(saved)) + body


def decode_block(block: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a block, read from the checkpoint before ``first``."""
    magic, checksum, count, lanes, checkpoints = struct.unpack_from(_HEADER, block)
    body = memoryview(block)[struct.calcsize(_HEADER) :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged token block: the checksum does not match")
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, np.int32)
    states = np.frombuffer(body, np.uint64, checkpoints * lanes).reshape(checkpoints, lanes)
    places = np.frombuffer(body, np.uint64, checkpoints, checkpoints * lanes * 8)
    stream = np.frombuffer(body, np.uint32, offset=checkpoints * (lanes + 1) * 8)
    start = first // (lanes * CHECKPOINT_STEPS)
    state, at, begin = states[start].copy(), int(places[start]), start * CHECKPOINT_STEPS * lanes
    out = np.empty(last - begin, np.int32)
    mask, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
    for step in range(begin, last, lanes):
        own = state[: min(lanes, count - step)]
        slot = own & mask
        symbols = table.symbol[slot]
        out[step - begin : step - begin + lanes] = symbols[: last - step]
        own = table.width[symbols] * (own >> scale) + slot - table.begin[symbols]
        empty = np.flatnonzero(own < _LOW)
        own[empty] = (own[empty] << np.uint64(32)) | stream[at : at + len(empty)]
        at += len(empty)
        state[: len(own)] = own
    return out[first - begin :]


@lru_cache(maxsize=2)
def _library_encoder(vocabulary: str) -> PieceEncoder:
    """The tokenizers library behind a cache of pieces.

    Tasks already keep all cores busy, so the library starts no threads of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [piece.ids for piece in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([x for ids in found for x in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

    return PieceEncoder(encode, {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()})


_TOKENS = "part int, before long, doc_ids array<long>, lengths array<long>, ids binary, counts binary"


@frees_memory
def _tokenize(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of whole documents, each with its end id, in groups that fill one block.

    The task's last group also has the occurrences of each id in all its groups (counts).
    """
    encoder, part = _library_encoder(vocabulary), TaskContext.get().partitionId()
    before, size, doc_ids, lengths, held = 0, 0, [], [], []
    counts = np.zeros(1, np.int64)

    def close(last: bool = False) -> pa.RecordBatch:
        nonlocal counts
        data = np.concatenate(held).astype(np.uint32)
        counts = _sum_counts(counts, np.bincount(data))
        return pa.RecordBatch.from_pylist(
            [{"part": part, "before": before, "doc_ids": doc_ids, "lengths": lengths, "ids": data.tobytes(), "counts": counts.tobytes() if last else None}],
            pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()), ("counts", pa.binary())]),
        )

    for batch in batches:
        for low, texts in text_slices(batch.column(1)):
            ids, bounds = encoder.encode(texts)
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            for row, doc_id in enumerate(batch.column(0).slice(low, len(texts)).to_pylist()):
                own = ids[bounds[row] : bounds[row + 1]]
                if held and size + len(own) > BLOCK_IDS:
                    yield close()
                    before, size, doc_ids, lengths, held = before + size, 0, [], [], []
                doc_ids.append(doc_id)
                lengths.append(len(own))
                held.append(own)
                size += len(own)
    if held:
        yield close(last=True)


def _sum_counts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sum of two arrays of counts per id; the shorter one lacks the highest ids."""
    short, long = sorted((one, other), key=len)
    total = long.astype(np.int64)
    total[: len(short)] += short
    return total


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for data in batch.column(0):
            counts = _sum_counts(counts, np.frombuffer(data.as_buffer(), np.int64))
    symbols = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(symbols, pa.int32()), pa.array(counts[symbols], pa.int64())], ["symbol", "n"])


def _encode(batches: Iterator[pa.RecordBatch], table: FrequencyTable, starts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            own = batch.slice(row, 1)
            block = encode_block(np.frombuffer(own.column(4)[0].as_buffer(), np.uint32), table)
            start = starts[own.column(0)[0].as_py()] + own.column(1)[0].as_py()
            yield pa.RecordBatch.from_arrays([pa.array([start], pa.int64()), own.column(2), own.column(3), pa.array([block], pa.binary())], ["start", "doc_ids", "lengths", "block"])


def write_token_blocks(docs: DataFrame, vocabulary_file: str, scratch: Scratch, end_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Encode every whole text, append ``end_id`` and write all ids in ascending doc_id order.

    Returns the stored tables (blocks, frequencies). A block has the number of
    ids before it (start), its documents' ids and lengths, and the coded ids.
    NULL and empty texts have the end id alone. Rows that repeat a doc_id are
    written one by one; NULL doc_ids come first. An empty table gives no blocks.

    The texts are shuffled once, by ranges of doc_id. Only one sum per range and
    one count per vocabulary entry come to the driver.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        work = partial(_tokenize, vocabulary=file.read(), end_id=end_id)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(work, _TOKENS)
    tokens.write.option("compression", "zstd").parquet(scratch.path("tokens"))
    tokens = docs.sparkSession.read.schema(_TOKENS).parquet(scratch.path("tokens"))

    counts = tokens.select("counts").dropna().mapInArrow(_count, "symbol int, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    frequencies = scratch.store(counts.coalesce(1), "frequencies")
    starts, total = {}, 0
    for part, size in sorted(tokens.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).collect()):
        starts[part], total = total, total + size
    blocks = tokens.drop("counts").mapInArrow(partial(_encode, table=read_frequencies(frequencies), starts=starts), "start long, doc_ids array<long>, lengths array<long>, block binary")
    blocks = scratch.store(blocks, "blocks")
    scratch.drop("tokens")
    return blocks, frequencies


def read_frequencies(frequencies: DataFrame) -> FrequencyTable:
    """The shared table; it has one row per vocabulary entry at most."""
    rows = frequencies.collect()
    counts = np.zeros(max([0, *(row["symbol"] for row in rows)]) + 1, np.int64)
    for row in rows:
        counts[row["symbol"]] = row["n"]
    return FrequencyTable(counts)


def _documents(batches: Iterator[pa.RecordBatch], table: FrequencyTable) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            own = batch.slice(row, 1)
            bounds = np.concatenate(([0], np.cumsum(own.column(2)[0].values.to_numpy())))
            yield own, decode_block(own.column(3)[0].as_py(), table), bounds


def _read_ids(batches: Iterator[pa.RecordBatch], table: FrequencyTable) -> Iterator[pa.RecordBatch]:
    for own, ids, bounds in _documents(batches, table):
        rows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays([own.column(1)[0].values, pa.array(own.column(0)[0].as_py() + bounds[:-1], pa.int64()), rows], ["doc_id", "start", "ids"])


def _read_checksums(batches: Iterator[pa.RecordBatch], table: FrequencyTable) -> Iterator[pa.RecordBatch]:
    for own, ids, bounds in _documents(batches, table):
        data = memoryview(ids.astype("<u4")).cast("B")
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [own.column(1)[0].values, pa.array(own.column(0)[0].as_py() + bounds[:-1], pa.int64()), own.column(2)[0].values, pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def read_token_blocks(blocks: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Documents (doc_id, start, ids) of stored blocks; a damaged block raises an error."""
    return blocks.mapInArrow(partial(_read_ids, table=read_frequencies(frequencies)), "doc_id long, start long, ids array<int>")


def token_block_checksums(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Write all token ids as blocks, read the files back and describe each document found there.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of the ids as little-endian unsigned 32-bit numbers).
    """
    blocks, frequencies = write_token_blocks(docs, vocabulary_file, Scratch(docs.sparkSession, "token-blocks"))
    return blocks.mapInArrow(partial(_read_checksums, table=read_frequencies(frequencies)), "doc_id long, start long, n_tokens long, ids_crc32 long")
