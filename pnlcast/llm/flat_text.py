"""Texts of an Arrow batch as flat numpy arrays: words, hashes and word n-grams.

Whole batches are handled with array operations, so the cost per byte is a few
nanoseconds and no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values + GOLDEN
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def frees_memory(step: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Make a step over Arrow batches return its freed memory to the system when its task ends.

    Python workers live on between tasks. What the allocators keep for them would
    add to the memory that later steps take on the same executor.
    """

    @wraps(step)
    def run(*args, **options) -> Iterator[pa.RecordBatch]:
        yield from step(*args, **options)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
            trim(0)

    return run


_BYTES = np.arange(256)
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: ASCII other than digits and letters.
IS_NO_TERM = (_BYTES < 128) & ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)) & ~((_BYTES >= 48) & (_BYTES <= 57))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
#: A random 64-bit value per byte, the same for A-Z and a-z.
_BYTE_VALUES = mix(_LOWER.astype(np.uint64) * GOLDEN)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def row_slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes; a longer row comes alone and whole."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield low, min(high, rows)
        low = high


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, 2**bits of each."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(2**bits, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, equal for equal contents anywhere."""
    powers, inverses = _powers(max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between bytes marked in ``gap``: starts and ends in ``data``, first word of each row.

    The last array has one entry more than there are rows. ``offsets`` start at 0.
    """
    inside = ~gap[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | breaks[1:-1]
    last[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word with A-Z read as a-z."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def word_ngrams(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one row, and where each row's begin.

    A row with fewer words, but not none, has one n-gram: its whole word sequence.
    """
    counts = np.diff(rows)
    grams = np.zeros(len(hashes), np.uint64)
    for step in range(size):
        grams[: len(hashes) - step] = mix(grams[: len(hashes) - step] * _BASE + hashes[step:])
    valid = np.ones(len(hashes), bool)
    for step in range(1, size):
        ends = rows[1:] - step
        valid[ends[counts >= step]] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        low, high = rows[row], rows[row + 1]
        gram = np.full(1, counts[row], np.uint64)
        for value in hashes[low:high]:
            gram = mix(gram * _BASE + value)
        grams[low], valid[low] = gram[0], True
    places = np.concatenate(([0], np.cumsum(valid)))
    return grams[valid], places[rows]
