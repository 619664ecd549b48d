"""Texts are encoded piece by piece; what is known of earlier pieces must stay small and useful."""

from collections import Counter

import numpy as np

from pnlcast.llm import pretokens


def test_known_pieces_outlast_a_full_table(monkeypatch):
    monkeypatch.setattr(pretokens, "MOST_ENTRIES", 100)
    asked = Counter()

    def encode(pieces):
        asked.update(pieces)
        return np.concatenate([np.frombuffer(p.encode(), np.uint8) for p in pieces]).astype(np.int32), np.array([len(p) for p in pieces])

    encoder = pretokens.PieceEncoder(encode, {})
    for start in range(0, 300, 60):
        text = "known" + "".join(f" {chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(start, start + 60))
        ids, bounds = encoder.encode([text, "known"])
        assert bytes(ids.astype(np.uint8)).decode() == text + "known" and list(bounds) == [0, len(text), len(text) + 5]
    assert asked["known"] == 1
