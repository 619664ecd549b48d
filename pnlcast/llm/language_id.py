"""Language of documents: first the language family, then votes between the languages within it.

Related languages share most of their letter sequences, so one classifier for
all languages spends its weights on telling families apart. Here linear support vector
machines tell a family from all others, and one machine per pair of languages
of a family looks only at what separates these two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlcast.llm.flat_text import IS_NO_TERM, mix, row_slices, utf8_column
from pnlcast.llm.quality import held_out
from pnlcast.llm.scratch import Scratch

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
    "bantu": "sn sw xh zu",
}
#: Documents of each language that the model learns from at most.
TRAINING_DOCUMENTS = 1500
#: Lengths in bytes of the letter sequences counted, and weights of a machine; a sequence's hash names its weight.
GRAMS, BUCKETS = (2, 3, 4), 1 << 16
EPOCHS, PENALTY = 6, 1e-4
#: Values are a text's shares of sequences times SPREAD, which gives ordinary texts a length near 1.
SPREAD = 12.0
SLICE_BYTES = 1 << 19
_SPACE = np.uint8(32)
_NO_LETTER = IS_NO_TERM | ((np.arange(256) >= 48) & (np.arange(256) <= 57))


def family(language: str) -> str:
    """The family of a language code, or the code itself."""
    return next((name for name, members in FAMILIES.items() if language in members.split()), language)


def _grams(column: pa.Array) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Slices of a text column: first row, rows, and per length the buckets of all letter sequences and where each row's begin.

    Letters are lower-cased; runs of anything else in ASCII are one break, which sequences may touch
    but not cross.
    """
    data, offsets = utf8_column(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")))
    for low, high in row_slices(offsets, SLICE_BYTES):
        own = offsets[low : high + 1] - offsets[low] + np.arange(high - low + 1)
        text = np.full(own[-1] + 4, _SPACE)  # one break after every row
        rows = np.repeat(np.arange(high - low), np.diff(own) - 1)
        text[np.arange(len(rows)) + rows] = data[offsets[low] : offsets[high]]
        breaks = _NO_LETTER[text]
        text[breaks] = _SPACE
        keep = ~breaks
        keep[1:] |= ~breaks[:-1]  # the first of a run of breaks
        keep[0] = True
        places = np.flatnonzero(keep)
        text, starts = text[places], np.searchsorted(places, own)
        codes, inner = text.astype(np.uint64), text == _SPACE
        crossed = np.concatenate(([0], np.cumsum(inner)))
        found = []
        gram = codes
        for size in range(2, max(GRAMS) + 1):
            gram = (gram[:-1] << np.uint64(8)) | codes[size - 1 :]
            if size in GRAMS:
                # no break between the first and the last byte
                whole = np.flatnonzero(crossed[size - 1 : len(text)] == crossed[1 : len(text) - size + 2])
                whole = whole[whole < starts[-1]]
                buckets = (mix(gram[whole] + np.uint64(size << 40)) & np.uint64(BUCKETS - 1)).astype(np.intp)
                found.append((buckets, np.searchsorted(whole, starts)))
        yield low, high - low, found


def _machine(examples: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine for sparse vectors and sides of +1 and -1.

    Stochastic subgradient steps on the hinge loss; both sides count alike
    whatever their sizes. The last weight is the intercept.
    """
    weights, scale, step = np.zeros(BUCKETS + 1), 1.0, 0
    balance = {side: 0.5 * len(sides) / max(1, int((sides == side).sum())) for side in (-1, 1)}
    for epoch in range(EPOCHS):
        for at in np.random.default_rng(epoch).permutation(len(examples)):
            step += 1
            rate = 1 / (PENALTY * (step + 1 / PENALTY))
            (names, values), side = examples[at], int(sides[at])
            margin = side * scale * (weights[names] @ values + weights[BUCKETS])
            scale *= 1 - rate * PENALTY
            if margin < 1:
                weights[names] += rate * side * balance[side] * values / scale
                weights[BUCKETS] += rate * side * balance[side] * 0.1 / scale
    return weights * scale


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Machines learned from (lang, text) rows: one per family, and one per pair of languages in a family."""
    examples, languages = [], []
    for batch in batches:
        names = batch.column(0).to_pylist()
        for low, count, grams in _grams(batch.column(1)):
            for at in range(count):
                cells, counts = np.unique(np.concatenate([buckets[rows[at] : rows[at + 1]] for buckets, rows in grams]), return_counts=True)
                if len(cells):
                    examples.append((cells, SPREAD * counts / counts.sum()))
                    languages.append(names[low + at])
    known = np.array(languages, object)
    families = np.array([family(x) for x in languages], object)
    for name in sorted(set(families)):
        own = families == name
        yield _learned(name, "", "", _machine(examples, np.where(own, 1, -1)) if not own.all() else np.zeros(BUCKETS + 1))
        members = sorted(set(known[own]))
        if len(members) == 1:
            yield _learned(name, members[0], "", np.zeros(BUCKETS + 1))
        for one, other in combinations(members, 2):
            pair = np.flatnonzero((known == one) | (known == other))
            yield _learned(name, one, other, _machine([examples[at] for at in pair], np.where(known[pair] == one, 1, -1)))


MODEL = "family string, one string, other string, weights binary"


def _learned(group: str, one: str, other: str, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"family": group, "one": one, "other": other, "weights": weights.astype(np.float32).tobytes()}])


def train_language_model(docs: DataFrame, scratch: Scratch) -> list[tuple[str, str, str, np.ndarray]]:
    """Machines (family, one language, other language, weights), learned from documents (doc_id, text, lang).

    Of each language the TRAINING_DOCUMENTS different texts with the smallest
    hashes are used, so the sample is bounded and does not depend on the order of
    rows. Rows without a language or without letters are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & has_letters()).select("lang", F.xxhash64("text").alias("place"), "text")
    first = Window.partitionBy("lang").orderBy("place")
    chosen = known.select("lang", "place").distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= TRAINING_DOCUMENTS)
    chosen = scratch.store(chosen.select("lang", "place"), "chosen")
    sample = known.join(chosen, ["lang", "place"]).dropDuplicates(["lang", "place"]).repartition(1).sortWithinPartitions("place", "lang")
    model = scratch.store(sample.select("lang", "text").mapInArrow(_train, MODEL), "machines").collect()
    return [(row["family"], row["one"], row["other"], np.frombuffer(bytes(row["weights"]), np.float32)) for row in model]


def _judge(batches: Iterator[pa.RecordBatch], model: list[tuple[str, str, str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Language and score of each text: the best family, then the language with most votes in it."""
    groups = [name for name, one, _, _ in model if not one]
    languages = sorted({x for _, one, other, _ in model for x in (one, other) if x})
    weights = np.stack([x for *_, x in model], axis=1)  # the weights of a sequence lie side by side
    for batch in batches:
        for low, count, grams in _grams(batch.column(1)):
            margins, total = np.zeros((count, len(model))), np.zeros(count)
            for buckets, rows in grams:
                some = np.flatnonzero(np.diff(rows))
                if len(some):
                    margins[some] += np.add.reduceat(weights[buckets], rows[some], axis=0)
                total += np.diff(rows)
            margins = SPREAD * margins / np.maximum(total, 1)[:, None] + weights[BUCKETS]
            sure = 1 / (1 + np.exp(-2 * np.clip(margins, -15, 15)))
            family_scores = sure[:, [at for at, (_, one, _, _) in enumerate(model) if not one]]
            best = family_scores.argmax(axis=1)
            votes = np.zeros((count, len(languages)))
            rounds = np.zeros((count, len(languages)))
            for at, (group, one, other, _) in enumerate(model):
                inside = np.flatnonzero(best == groups.index(group)) if one else []
                if one and not other:
                    votes[inside, languages.index(one)] += 1
                    rounds[inside, languages.index(one)] += 1
                elif one:
                    for name, won in ((one, sure[inside, at]), (other, 1 - sure[inside, at])):
                        votes[inside, languages.index(name)] += (won >= 0.5) + won * 1e-3  # ties go to the surer votes
                        rounds[inside, languages.index(name)] += won
            chosen = votes.argmax(axis=1)
            duels = np.array([max(1, sum(bool(other) and x in (one, other) for _, one, other, _ in model)) for x in languages])
            score = family_scores[np.arange(count), best] * rounds[np.arange(count), chosen] / duels[chosen]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, count), pa.array(np.array(languages, object)[chosen], pa.string()), pa.array(np.clip(score, 0.0, 1.0))], ["doc_id", "lang_pred", "score"]
            )


def has_letters() -> F.Column:
    """Whether a text holds any letter; NULL holds none."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn languages from documents that are not held out and predict that of every whole text.

    ``docs`` holds (doc_id, text, lang). Returns per row doc_id, held_out,
    lang_pred (one of the learned values of lang) and score (0 to 1: how sure
    the family is, times the share of votes won within it). NULL texts and
    texts without a letter get ``und`` and a score of 0, and so does every text
    when there is nothing to learn from. Rows that repeat a doc_id are judged
    one by one. Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "languages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    model = train_language_model(texts.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))), scratch)
    if model:
        judged = texts.where(has_letters()).select("doc_id", "text").mapInArrow(partial(_judge, model=model), "doc_id long, lang_pred string, score double")
        rest = texts.where(~has_letters())
    else:
        judged, rest = None, texts
    rest = rest.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    out = rest if judged is None else judged.unionByName(rest)
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
