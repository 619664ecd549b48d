"""Texts cut into the pieces of a byte-level tokenizer and encoded once per distinct piece.

The split follows the pattern that byte-level BPE vocabularies use:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is evaluated for all texts of a slice at once, on arrays of code points.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from pnlcast.llm.flat_text import span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Size of the table of known pieces, and encoded pieces after which those that left the table are dropped.
TABLE_BITS, MOST_ENTRIES = 20, 1_500_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where each piece begins in ``codes``; ``texts`` are the places where texts begin."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    fresh = np.zeros(len(codes) + 1, bool)
    fresh[texts] = True
    fresh[-1] = True
    start = fresh[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # the last white space before a word is a piece of its own, or part of the word if it is a space
    before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~fresh[1:-1])
    start[before] = True
    start[before[codes[before] == 0x20] + 1] = False
    # contractions count where no space or symbol stands before the apostrophe
    padded = np.concatenate((codes, np.zeros(3, codes.dtype)))
    quotes = np.flatnonzero((codes == 0x27) & start)
    after, then = padded[quotes + 1], padded[quotes + 2]
    inside = ~fresh[quotes + 1]
    one = inside & np.isin(after, [ord(c) for c in "stmd"])
    two = np.zeros(len(quotes), bool)
    for first, second in ("re", "ve", "ll"):
        two |= (after == ord(first)) & (then == ord(second))
    two &= inside & ~fresh[np.minimum(quotes + 2, len(codes))]
    for found, length in ((quotes[one], 2), (quotes[two], 3)):
        for step in range(1, length):
            start[found + step] = False
        ends = found + length
        start[ends[ends < len(codes)]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes texts by looking up each distinct piece once.

    ``encode_pieces`` turns a list of pieces into all their ids in one array and
    the number of ids of each piece. ``specials`` maps strings that stand for
    one id wherever they occur.

    Known pieces are found by a 64-bit hash in a table in which a new piece
    takes the place of an older one, so memory stays bounded. Among a million
    distinct pieces, two share a hash with a chance of 3 in 100 million.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], specials: dict[str, int]):
        self.encode_pieces, self.specials = encode_pieces, specials
        self.hashes = np.zeros(1 << TABLE_BITS, np.uint64)
        self.entries = np.zeros(1 << TABLE_BITS, np.int32)
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def _ids(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all entries in one array, and where each entry's ids begin (one entry more)."""
        counts = self.bounds[entries + 1] - self.bounds[entries]
        total = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[np.arange(total[-1]) + np.repeat(self.bounds[entries] - total[:-1], counts)], total

    def _drop_replaced(self) -> None:
        """Keep the ids of those pieces alone that are still in the table."""
        slots = np.flatnonzero(self.hashes)
        self.ids, self.bounds = self._ids(self.entries[slots])
        self.entries[slots] = np.arange(len(slots))

    def _entries(self, joined: str, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Entry of each piece in ``bounds``, after encoding the new ones."""
        if len(self.bounds) > MOST_ENTRIES:
            self._drop_replaced()
        slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        entries = self.entries[slots].astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            pieces = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            ids, counts = self.encode_pieces(pieces)
            fresh = len(self.bounds) - 1 + np.arange(len(new))
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])
            self.hashes[slots[first]], self.entries[slots[first]] = new, fresh
            entries[missing] = fresh[which]
        return entries

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        places = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
        starts = piece_starts(codes, places[:-1])
        ends = np.append(starts[1:], len(codes))[: len(starts)]
        entries = self._entries(joined, span_hashes(codes.astype(np.uint64), starts, ends), starts, ends)
        ids, total = self._ids(entries)
        return ids, total[np.searchsorted(starts, places)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one entry more)."""
        if not any(name in text for name in self.specials for text in texts):
            return self._encode_plain(texts)
        pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        cut = [pattern.split(text) for text in texts]  # every second part is a special string
        ids, bounds = self._encode_plain([part for parts in cut for part in parts[::2]])
        out, done = [], 0
        for parts in cut:
            row = [ids[bounds[done] : bounds[done + 1]]]
            for name in parts[1::2]:
                done += 1
                row += [np.array([self.specials[name]], np.int32), ids[bounds[done] : bounds[done + 1]]]
            done += 1
            out.append(np.concatenate(row))
        return np.concatenate(out), np.concatenate(([0], np.cumsum([len(row) for row in out])))
