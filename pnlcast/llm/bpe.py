"""Byte-level BPE encoding and decoding with batched merge rounds."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pnlcast.llm.flat_text import frees_memory, row_slices, utf8_column
from pnlcast.llm.pretokens import PieceEncoder

SLICE_BYTES = 1 << 20
_NONE = np.iinfo(np.int64).max


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in ascending order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary, from the JSON text of its file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = _printable_bytes()
        self.specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        size = max([*vocab.values(), *self.specials.values()]) + 1
        self.token_bytes = [b""] * size
        for token, number in vocab.items():
            self.token_bytes[number] = bytes(letters[c] for c in token)
        for token, number in self.specials.items():
            self.token_bytes[number] = token.encode()
        self.lengths = np.array([len(x) for x in self.token_bytes])
        self.flat = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.places = np.concatenate(([0], np.cumsum(self.lengths)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair by binary search over the sorted pair keys."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and their number per piece.

        All pieces are merged together. In each round every piece merges the
        places of its lowest-ranked pair, from left to right; pieces without a
        known pair are done.
        """
        data = [piece.encode() for piece in pieces]
        piece = np.repeat(np.arange(len(data)), [len(x) for x in data])
        symbols = self.first[np.frombuffer(b"".join(data), np.uint8)]
        rank = np.full(len(symbols), _NONE)
        joined = np.flatnonzero(piece[1:] == piece[:-1])
        rank[joined] = self._rank(symbols[joined], symbols[joined + 1])
        done_pieces, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            sizes = np.diff(np.append(starts, len(piece)))
            lowest = np.minimum.reduceat(rank, starts)
            active = np.repeat(lowest != _NONE, sizes)
            done_pieces.append(piece[~active])
            done_symbols.append(symbols[~active])
            chosen = (rank == np.repeat(lowest, sizes))[active]
            piece, symbols, rank = piece[active], symbols[active], rank[active]
            # of pairs that overlap, as in "aaa", every second one is merged
            at = np.flatnonzero(chosen)
            if not len(at):
                break
            fresh = np.concatenate(([True], at[1:] != at[:-1] + 1))
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            piece, symbols, rank = piece[keep], symbols[keep], rank[keep]
            changed = np.unique(np.concatenate((at, at[at > 0] - 1)))
            rank[changed] = _NONE
            changed = changed[changed + 1 < len(piece)]
            changed = changed[piece[changed] == piece[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        pieces_done, ids = np.concatenate(done_pieces), np.concatenate(done_symbols)
        return ids[np.argsort(pieces_done, kind="stable")].astype(np.int32), np.bincount(pieces_done, minlength=len(data))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes that the ids stand for."""
        counts = self.lengths[ids]
        total = np.cumsum(counts)
        return self.flat[np.arange(total[-1] if len(total) else 0) + np.repeat(self.places[ids] - total + counts, counts)]


@lru_cache(maxsize=2)
def _encoder(text: str) -> tuple[ByteBpe, PieceEncoder]:
    bpe = ByteBpe(text)
    return bpe, PieceEncoder(bpe.encode_pieces, bpe.specials)


def text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts of a column (NULL as empty) in slices of bounded size, with each slice's first row."""
    _, offsets = utf8_column(column)
    for low, high in row_slices(offsets, SLICE_BYTES):
        yield low, [text or "" for text in column.slice(low, high - low).to_pylist()]


def encode_column(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) of (doc_id, text) batches."""
    _, encoder = _encoder(vocabulary)
    for batch in batches:
        for low, texts in text_slices(batch.column(1)):
            ids, bounds = encoder.encode(texts)
            rows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(texts)), rows], ["doc_id", "ids"])


def decode_column(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) of (doc_id, ids) batches."""
    bpe, _ = _encoder(vocabulary)
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column(1)[row].values
            text = bpe.decode(ids.to_numpy(zero_copy_only=False)).tobytes().decode("utf-8", "replace") if ids is not None else None
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([text], pa.string())], ["doc_id", "text"])


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids (doc_id, ids) of every whole text, as the vocabulary's own tokenizer gives them.

    NULL and empty texts have no ids. Rows that repeat a doc_id are encoded one
    by one, other columns are ignored and an empty table gives an empty result.
    Strings of special tokens in a text become their ids.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        encode = partial(encode_column, vocabulary=file.read())
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Texts (doc_id, text) of token ids (doc_id, ids); bytes that are no UTF-8 become U+FFFD."""
    with open(vocabulary_file, encoding="utf-8") as file:
        decode = partial(decode_column, vocabulary=file.read())
    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def _decimal(size: int) -> np.ndarray:
    """Decimal digits and a comma for each number below ``size``, one row each, padded with zeros."""
    width = len(str(size)) + 1
    return np.frombuffer(b"".join(f"{n},".encode().ljust(width, b"\0") for n in range(size)), np.uint8).reshape(size, width)


@frees_memory
def _fingerprint(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    bpe, encoder = _encoder(vocabulary)
    decimal = _decimal(len(bpe.lengths))
    widths = (decimal != 0).sum(axis=1)
    for batch in batches:
        for low, texts in text_slices(batch.column(1)):
            ids, bounds = encoder.encode(texts)
            digits = decimal[ids].ravel()
            digits = digits[digits != 0].tobytes()
            digit_ends = np.concatenate(([0], np.cumsum(widths[ids])))[bounds]
            decoded = bpe.decode(ids).tobytes()
            text_ends = np.concatenate(([0], np.cumsum(bpe.lengths[ids])))[bounds]
            listed = [hashlib.sha256(digits[a : max(a, b - 1)]).hexdigest() for a, b in zip(digit_ends[:-1], digit_ends[1:], strict=True)]
            texts_back = [decoded[a:b].decode("utf-8", "replace").encode() for a, b in zip(text_ends[:-1], text_ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, len(texts)),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(listed, pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in texts_back], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )


def token_fingerprints(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    One row per input row: doc_id, n_tokens, ids_sha256 (decimal ids joined by
    commas) and decoded_sha256 (the decoded text in UTF-8). NULL counts as an
    empty text, other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        work = partial(_fingerprint, vocabulary=file.read())
    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
