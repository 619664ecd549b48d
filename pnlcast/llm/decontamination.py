"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlcast.llm.row_numbers import judged_by_row, number_rows, row_texts, without_rows
from pnlcast.llm.scratch import Scratch, beside

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything that is no word: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a window, and how far its rarest terms may have moved apart in a near match.
WINDOW_WORDS, SLACK = 13, 4
#: Term of the posting that stands behind the last word of a document.
END = ""


def document_words(text: str = "text") -> F.Column:
    """Words of a whole text in order, in their own case; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lowered(word: F.Column) -> F.Column:
    """A-Z as a-z; all other letters stay."""
    return F.translate(word, UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """All windows (item_id, phrase, size) of ``size`` consecutive words; a shorter item is one window."""
    words = benchmark.select("item_id", document_words().alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("window"))
    return windows.select("item_id", lowered(F.concat_ws(" ", "window")).alias("phrase"), F.size("window").alias("size")).distinct()


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` (term) occurs in all documents (term, n)."""
    known = terms.withColumn("key", F.lower("term"))
    found = docs.select(F.explode(document_words()).alias("word")).join(beside(known.select("key").distinct()), F.lower("word") == F.col("key"))
    return found.groupBy("word").agg(F.count("*").alias("n")).groupBy(lowered(F.col("word")).alias("term")).agg(F.sum("n").alias("n"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of ``terms``, and each document's end as term ''."""
    known = terms.select("term").union(terms.sparkSession.range(1).select(F.lit(END))).select(F.lower("term").alias("key")).distinct()
    words = docs.select("doc_id", F.posexplode(F.concat(document_words(), F.array(F.lit(END)))).alias("position", "word"))
    return words.join(beside(known), F.lower("word") == F.col("key")).select(lowered(F.col("word")).alias("term"), "doc_id", "position")


def _with_rarest_terms(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its two rarest terms and their offsets; without phrases that hold an unseen term."""
    terms = phrases.select("phrase", "size", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    ranked = terms.join(counts, "term", "left").groupBy("phrase", "size", "term").agg(F.min("n").alias("n"), F.min("offset").alias("offset"))
    ranked = ranked.groupBy("phrase", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("terms"), F.count("n").alias("seen"), F.count("*").alias("all")
    )
    return ranked.where("seen = all").select("phrase", "size", F.col("terms")[0].alias("one"), F.get("terms", F.lit(1)).alias("two"))


def _meeting(index: DataFrame, anchors: DataFrame, slack: int) -> DataFrame:
    """Places (doc_id, phrase, size, start, shift) where a phrase's two rarest terms meet.

    Both posting lists are shifted by the terms' offsets in the phrase, so a
    shift of 0 means that both point at the same start.
    """
    one = index.join(anchors, F.col("term") == F.col("one.term")).select("doc_id", "phrase", "size", "two", (F.col("position") - F.col("one.offset")).alias("start"))
    alone = one.where("two is null").select("doc_id", "phrase", "size", "start", F.lit(0).alias("shift"))
    cell = F.floor(F.col("start") / (slack + 1))
    one = one.where("two is not null").withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    two = index.join(anchors.where("two is not null"), F.col("term") == F.col("two.term"))
    two = two.select("doc_id", "phrase", (F.col("position") - F.col("two.offset")).alias("other"))
    two = two.withColumn("cell", F.floor(F.col("other") / (slack + 1)))
    shift = F.abs(F.col("start") - F.col("other"))
    both = one.join(two, ["doc_id", "phrase", "cell"]).where(shift <= slack)
    return both.select("doc_id", "phrase", "size", "start", shift.alias("shift")).union(alone)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = SLACK) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    Words are runs of digits, letters and non-ASCII characters, with A-Z as a-z.
    A document word is hit when it lies in an occurrence of a window of
    ``window`` consecutive item words; a shorter item is one window. Returns per
    input row doc_id, n_words, n_hit, n_items (items with occurring windows),
    items_sha256 (their ids, sorted as text and joined by commas), contaminated
    (at least one word in twenty is hit) and n_near (items whose two rarest
    terms meet within ``slack`` words of their distance in some window).

    NULL texts and items have no words. Every row is judged by its own text, also where ids
    repeat or are NULL. Items with a NULL item_id are left out. Other
    columns are ignored; with an empty benchmark nothing is hit.

    The index holds only postings of each window's two rarest terms, counted
    over all documents. Meeting places are confirmed on the documents' words.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    return judged_by_row(docs.select("doc_id", "text"), lambda texts: _overlap(texts, benchmark, window, slack, scratch), scratch)


class _Places(NamedTuple):
    """Stored tables of one search: where benchmark windows occur in texts, and where they nearly do."""

    windows: DataFrame
    index: DataFrame
    meetings: DataFrame
    matches: DataFrame


def _find(texts: DataFrame, benchmark: DataFrame, window: int, slack: int, scratch: Scratch) -> _Places:
    """Intersect the posting lists of each window's rarest terms and confirm the places on the texts' words."""
    windows = scratch.store(benchmark_windows(benchmark.where("item_id is not null"), window), "windows")
    phrases = windows.select("phrase", "size").distinct()
    terms = scratch.store(phrases.select(F.explode(F.split("phrase", " ")).alias("term")).distinct(), "terms")
    counts = scratch.store(term_counts(texts, terms), "counts")
    anchors = scratch.store(_with_rarest_terms(phrases, counts), "anchors")
    rare = scratch.store(anchors.select(F.explode(F.array("one.term", "two.term")).alias("term")).where("term is not null").distinct(), "rare-terms")
    index = scratch.store(positional_index(texts, rare), "index")

    meetings = scratch.store(_meeting(index.where(F.col("term") != END), anchors, slack), "meetings")
    places = meetings.where("shift = 0 and start >= 0").groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("places"))
    places = scratch.store(places.withColumnRenamed("doc_id", "place_id"), "places")
    held = texts.join(beside(places, F.size("places")), F.col("doc_id") == F.col("place_id")).select("doc_id", "places", document_words().alias("words"))
    held = held.select("doc_id", F.explode(F.transform("places", lambda at: F.struct(at["start"].alias("start"), at["size"].alias("size"), F.concat_ws(" ", F.slice("words", at["start"] + 1, at["size"])).alias("phrase")))).alias("at"))
    held = held.select("doc_id", "at.start", "at.size", lowered(F.col("at.phrase")).alias("phrase"))
    matches = scratch.store(held.join(phrases, ["phrase", "size"]).distinct(), "matches")
    return _Places(windows, index, meetings, matches)


def _overlap(texts: DataFrame, benchmark: DataFrame, window: int, slack: int, scratch: Scratch) -> DataFrame:
    """The figures of :func:`contamination` for texts with a doc_id of their own."""
    windows, index, meetings, matches = _find(texts, benchmark, window, slack, scratch)
    ends = F.col("start") + F.col("size")
    spans = matches.groupBy("doc_id", "start").agg(F.max(ends).alias("end"))
    covered = F.expr("coalesce(max(end) over (partition by doc_id order by start rows between unbounded preceding and 1 preceding), 0)")
    hits = spans.select("doc_id", F.greatest(F.lit(0), F.col("end") - F.greatest("start", covered)).alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n_hit"))
    found = matches.join(windows, ["phrase", "size"]).groupBy("doc_id").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    near = meetings.select("doc_id", "phrase").distinct().join(windows, "phrase").groupBy("doc_id").agg(F.countDistinct("item_id").alias("n_near"))
    lengths = index.where(F.col("term") == END).groupBy("doc_id").agg(F.max("position").cast("long").alias("n_words"))

    items = F.array_sort(F.coalesce("items", F.array().cast("array<string>")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        texts.select("doc_id").join(lengths, "doc_id", "left").join(hits, "doc_id", "left").join(found, "doc_id", "left").join(near, "doc_id", "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
            F.coalesce((n_hit > 0) & (20 * n_hit >= F.col("n_words")), F.lit(False)).alias("contaminated"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )


def _runs(places: DataFrame) -> DataFrame:
    """Join overlapping places (doc_id, item_id, kind, start, end) of one item in one text into runs."""
    own = Window.partitionBy("doc_id", "item_id", "kind").orderBy("start", "end")
    apart = F.col("start") >= F.coalesce(F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = places.withColumn("run", F.sum(apart.cast("int")).over(own.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "item_id", "kind", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = SLACK) -> DataFrame:
    """Where benchmark items stand in documents: doc_id, item_id, kind, start and end.

    Places count words from 0, the end not included; overlapping windows of an item are
    one place. ``kind`` is ``phrase`` for words that repeat exactly, and ``near`` where
    only a window's two rarest terms stand within ``slack`` words of their distance, as in a
    reworded copy. Odd rows are judged as by :func:`contamination`; texts without a match have no row.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-matches")

    def places(texts: DataFrame) -> DataFrame:
        windows, _, meetings, matches = _find(texts, benchmark, window, slack, scratch)
        near = meetings.join(matches, ["doc_id", "phrase", "start"], "left_anti")
        kinds = [found.select("doc_id", "phrase", F.greatest("start", F.lit(0)).alias("start"), (F.col("start") + F.col("size")).alias("end"), F.lit(kind).alias("kind")) for kind, found in (("phrase", matches), ("near", near))]
        return _runs(kinds[0].union(kinds[1]).join(windows.select("phrase", "item_id"), "phrase").drop("phrase"))

    return judged_by_row(docs.select("doc_id", "text"), places, scratch)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows, each judged by its own text."""
    scratch = Scratch(docs.sparkSession, "uncontaminated")
    rows = number_rows(docs, scratch)
    return without_rows(rows, _overlap(row_texts(rows), benchmark, WINDOW_WORDS, SLACK, scratch).where("contaminated").select(F.col("doc_id").alias("row")), scratch)
