"""Search, language prediction and hard negatives on small made-up rows, with odd rows among them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pnlcast.llm import hard_negatives, language_id, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_documents(docs, query, count):
    """Scores of all documents, one by one."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    held = Counter(t for _, c in counts for t in c)
    scores = []
    for (i, found), length in zip(counts, lengths, strict=True):
        score = sum(
            math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 12 * (75 + 25 * length * n // total)))
            for t in terms(query) if found[t]
        )
        if score > 0:
            scores.append((-score, i))
    return [(i, -score) for score, i in sorted(scores)[:count]]


@pytest.fixture
def random_texts():
    draw = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)] + ["Été", "ÉTÉ", "a", "A"]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 30, 200]))) for _ in range(700)]
    return [*texts, *texts[:40], None, "", " .,;", "w1 " * 5000, "w59"]


@pytest.mark.parametrize("small_shards", [False, True])
def test_search_finds_the_best_documents(spark, random_texts, monkeypatch, small_shards):
    if small_shards:
        monkeypatch.setattr(lexical_search, "BLOCK", 4)
    docs = list(enumerate(random_texts))
    queries = [("one", "w0 w1, W2 w2 w40"), ("rare", "w59 w58"), ("none", "unseen"), ("empty", None), ("all", " ".join(f"w{n}" for n in range(60))), ("été", "été ÉTÉ a")]
    frame = spark.createDataFrame([(i, text, "x", 1) for i, text in docs], "doc_id long, text string, number string, score int")
    found = lexical_search.ranked_documents(frame, spark.createDataFrame(queries, "item_id string, text string"), 7).collect()
    for item, query in queries:
        mine = sorted((row for row in found if row.item_id == item), key=lambda row: row["rank"])
        assert [row["rank"] for row in mine] == list(range(1, len(mine) + 1))
        assert [(row.doc_id, row.score) for row in mine] == best_documents(docs, query, 7)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert lexical_search.ranked_documents(none, queries).count() == 0
    assert lexical_search.ranked_documents(spark.createDataFrame([(None, "word")], "doc_id long, text string"), queries).count() == 0
    assert lexical_search.ranked_documents(spark.createDataFrame([(1, "word")], "doc_id long, text string"), queries.where("false")).count() == 0


def test_postings_survive_compression():
    for docs in ([0], [3, 4, 5], [7, 300, 70_000, 5_000_000]):
        occurrences = np.arange(1, len(docs) + 1) * 200
        back = lexical_search.decompress(lexical_search.compress(np.array(docs), occurrences))
        assert back[0].tolist() == docs and back[1].tolist() == occurrences.tolist()


SAMPLES = {
    "en": "the house is old and we are going to stay there with our friends until they have finished their work",
    "de": "das haus ist alt und wir werden dort mit unseren freunden bleiben bis sie ihre arbeit beendet haben",
    "es": "la casa es vieja y vamos a quedarnos allí con nuestros amigos hasta que hayan terminado su trabajo",
    "fr": "la maison est vieille et nous allons y rester avec nos amis jusqu'à ce qu'ils aient fini leur travail",
}


def test_languages_are_told_apart(spark):
    draw = random.Random(5)
    rows = [(i, lang, " ".join(draw.choices(SAMPLES[lang].split(), k=25))) for i, lang in enumerate(list(SAMPLES) * 60)]
    odd = [(1000, "en", None), (1001, None, ""), (1002, "de", "123 !? 456"), (1003, None, SAMPLES["fr"].upper()), (1004, None, SAMPLES["de"] * 300), (None, None, SAMPLES["es"])]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], "doc_id long, lang string, text string, score string")
    found = {row.doc_id: row for row in language_id.document_languages(frame).collect()}
    assert len(found) == len(rows) + len(odd)
    held = [(found[i].lang_pred, lang) for i, lang, _ in rows if found[i].held_out]
    assert len(held) > 50 and sum(a == b for a, b in held) >= 0.98 * len(held)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003, 1004, None)] == ["und", "und", "und", "fr", "de", "es"]
    assert all(0 <= row.score <= 1 for row in found.values())


def test_languages_without_examples(spark):
    frame = spark.createDataFrame([(1, None, "some words")], "doc_id long, lang string, text string")
    assert [row.lang_pred for row in language_id.document_languages(frame).collect()] == ["und"]
    assert language_id.document_languages(frame.where("false")).count() == 0
    one = spark.createDataFrame([(i, "it", "parole sole") for i in range(9)], "doc_id long, lang string, text string")
    assert {row.lang_pred for row in language_id.document_languages(one).collect()} == {"it"}


def mined(rows):
    """Hard negatives row by row."""
    rows = [(i, label, np.floor(256 * np.array(vector, float))) for i, vector, label in rows if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector)]
    out = []
    for i, label, vector in rows:
        if i % 10:
            continue
        ranked = sorted((-int(other @ vector), j, own) for j, own, other in rows)
        for score, positive in [(-s, j) for s, j, own in ranked if own == label and j != i][:5]:
            band = [(j, -s) for s, j, own in ranked if own != label and 50 * score <= -100 * s <= 95 * score][:3]
            out += [(i, positive, place, j, score, s) for place, (j, s) in enumerate(band, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 40])
def test_hard_negatives_match_single_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 4)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(3, 19))
    rows = [(i, (centres[i % 3] + draw.normal(size=19)).tolist(), int(draw.integers(4))) for i in range(150)]
    rows += [(200 + i, rows[i][1], 0) for i in range(40)]  # repeated vectors tie
    rows += [(300, None, 1), (310, [math.nan] * 19, 1), (320, [None] + [1.0] * 18, 1), (330, [1.0] * 19, None), (340, [0.0] * 19, 2), (341, [900.0] * 19, 3), (342, [-900.0] * 19, 3)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, number string")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows)
    assert hard_negatives.hard_negatives(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_short_and_repeated_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 1.0], 1), (0, [1.0], 1), (1, [1.0, 0.5], 2), (2, [], 2), (None, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    found = sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") == 0).collect()))
    assert found == []  # the only other row of label 1 scores 65,536 with each, and vector 1 scores as much or more
