"""License notices in documents: ordered signature rules behind a keyword prefilter."""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcast.llm.decontamination import document_words, lowered
from pnlcast.llm.row_numbers import judged_by_row
from pnlcast.llm.scratch import Scratch
from pnlcast.llm.spans import match_spans

#: Phrases that always count, with their labels. Rules read normalised text:
#: lower-case words, one space apart.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _short_forms(name: str, major: int, minor: str) -> dict[str, str]:
    """Patterns of an abbreviated name with its version, as in GPL-3.0, GPL v3, GPLv3 and GPL3."""
    spaced = rf"(?:gnu )?{name}(?: licen[cs]e)?(?: version| v)? v?{major}{minor}"
    return {name: spaced} | {word: f"(?:gnu )?{word}{minor}" for word in (f"{name}v{major}", f"{name}{major}")}


#: Per label: patterns of the license's name, each under a word that all its matches hold.
LICENSES = {
    "mit": {"mit": r"mit|x11 mit|expat mit"},
    "apache-2": {"apache": r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? v?2(?: 0)?"},
    "apache-1": {"apache": r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? v?1(?: [01])?"},
    "gpl-3": {"gnu": r"gnu (?:gpl|general public licen[cs]e)(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?3(?: 0)?", **_short_forms("gpl", 3, "(?: 0)?")},
    "gpl-2": {"gnu": r"gnu (?:gpl|general public licen[cs]e)(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?2(?: 0)?", **_short_forms("gpl", 2, "(?: 0)?")},
    "gpl": {"gnu": r"gnu (?:gpl|general public licen[cs]e)", "gpl": "gpl"},
    "lgpl-3": {"gnu": r"gnu (?:lgpl|lesser general public licen[cs]e)(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?3(?: 0)?", **_short_forms("lgpl", 3, "(?: 0)?")},
    "lgpl-2.1": {"gnu": r"gnu (?:lgpl|lesser general public licen[cs]e)(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?2 1", **_short_forms("lgpl", 2, " 1")},
    "lgpl": {"gnu": r"gnu (?:lgpl|lesser general public licen[cs]e)", "lgpl": "lgpl", "lgplv2": "lgplv2"},
    "agpl-3": {"affero": r"(?:gnu )?affero general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?3(?: 0)?", **_short_forms("agpl", 3, "(?: 0)?")},
    "agpl": {"affero": r"(?:gnu )?affero general public licen[cs]e", "agpl": "agpl"},
    "gfdl": {"gnu": r"gnu free documentation licen[cs]e", "gfdl": "gfdl"},
    "bsd-2": {"bsd": r"(?:2|two) clause bsd|bsd 2 clause|simplified bsd", "freebsd": r"freebsd licen[cs]e"},
    "bsd-3": {"bsd": r"(?:3|three) clause bsd|bsd 3 clause|new bsd|modified bsd"},
    "bsd-4": {"bsd": r"(?:4|four) clause bsd|bsd 4 clause|original bsd"},
    "bsd-0": {"bsd": r"(?:0|zero) clause bsd", "0bsd": "0bsd"},
    "mpl-2": {"mozilla": r"mozilla public licen[cs]e(?: version| v)? v?2(?: 0)?", **_short_forms("mpl", 2, "(?: 0)?")},
    "mpl-1.1": {"mozilla": r"mozilla public licen[cs]e(?: version| v)? v?1 1", **_short_forms("mpl", 1, " 1")},
    "epl-2": {"eclipse": r"eclipse public licen[cs]e(?: version| v)? v?2(?: 0)?", **_short_forms("epl", 2, "(?: 0)?")},
    "epl-1": {"eclipse": r"eclipse public licen[cs]e(?: version| v)? v?1(?: 0)?", **_short_forms("epl", 1, "(?: 0)?")},
    "eupl": {"european": r"european union public licen[cs]e", "eupl": "eupl"},
    "cddl": {"distribution": r"common development and distribution licen[cs]e", "cddl": "cddl"},
    "cpl": {"common": r"common public licen[cs]e", "cpl": "cpl 1 0"},
    "isc": {"isc": r"isc"},
    "zlib": {"zlib": r"zlib(?: libpng)?"},
    "boost": {"boost": r"boost software", "bsl": "bsl 1 0"},
    "artistic-2": {"artistic": r"artistic(?: licen[cs]e)? 2(?: 0)?"},
    "artistic": {"artistic": r"artistic"},
    "python": {"python": r"python software foundation", "psf": "psf"},
    "php": {"php": r"php"},
    "postgresql": {"postgresql": r"postgresql"},
    "openssl": {"openssl": r"openssl"},
    "unlicense": {"unlicense": r"unlicense"},
    "wtfpl": {"wtfpl": r"wtfpl"},
    "ofl": {"sil": r"sil open font", "ofl": "ofl 1 [01]"},
    "odbl": {"database": r"open(?: data commons)?(?: open)? database", "odbl": "odbl"},
    "ms-pl": {"microsoft": r"microsoft public", "pl": "ms pl"},
    "cc0": {"cc0": r"cc0(?: 1 0)?(?: universal)?"},
    "cc-by": {"cc": r"cc by(?! nc| sa| nd)"},
    "cc-by-sa": {"cc": r"cc by sa"},
    "cc-by-nd": {"cc": r"cc by nd"},
    "cc-by-nc": {"cc": r"cc by nc(?! sa| nd)"},
    "cc-by-nc-sa": {"cc": r"cc by nc sa"},
    "cc-by-nc-nd": {"cc": r"cc by nc nd"},
    "cc-attribution": {"creative": r"creative commons attribution(?! non| share| no)"},
    "cc-attribution-sharealike": {"creative": r"creative commons attribution share ?alike"},
    "cc-attribution-noncommercial": {"creative": r"creative commons attribution non ?commercial"},
    "public-domain": {"domain": r"public domain"},
    "all-rights-reserved": {"reserved": r"all rights reserved"},
}
#: Names that also have other meanings count only with words around them that speak of a license.
AMBIGUOUS = ("mit", "isc", "zlib", "boost", "artistic", "python", "php", "postgresql", "openssl", "odbl", "public-domain")
#: Ways to name a license: priority (1 wins), confidence, a text that every match holds, the pattern
#: around the name, and whether it is clear enough for ambiguous names.
SIGNATURES = (
    (1, 0.99, "spdx licen", r"spdx licen[cs]e identifier (?:{})", True),
    (2, 0.95, "ed under ", r"(?:licen[cs]ed|released|distributed|published|provided|offered) under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?", True),
    (3, 0.85, " the ", r"(?:under|dedicated to|placed in|in) the (?:{})(?: licen[cs]e)?", False),
    (3, 0.8, " is ", r"(?:this|the) (?:work|software|file|code|text|program|library) is (?:in |under )?(?:the )?(?:{})", False),
    (4, 0.7, " licen", r"(?:{}) licen[cs]e", True),
    (5, 0.6, "", r"(?:{})", False),
)


def rules(spark: SparkSession) -> DataFrame:
    """All rules (keyword, clue, label, priority, confidence, base, pattern), about 450 rows."""
    whole = "(?<![^ ])(?:{})(?![^ ])"
    rows = []
    for phrase, label in BASE_PHRASES.items():
        keyword = next(keyword for names in LICENSES.values() for keyword in names if keyword in phrase.split(" "))
        rows.append((keyword, phrase, label, 0, 1.0, True, whole.format(phrase)))
    for label, names in LICENSES.items():
        for (keyword, name), (priority, confidence, clue, text, clear) in product(names.items(), SIGNATURES):
            if clear or label not in AMBIGUOUS:
                rows.append((keyword, clue, label, priority, confidence, False, whole.format(text.format(name))))
    fields = ("keyword", "clue", "label", "priority", "confidence", "base", "pattern")
    # one literal: thousands of them would take longer to plan than the scan of a small table
    listed = json.dumps([dict(zip(fields, row, strict=True)) for row in rows])
    kinds = "array<struct<keyword:string,clue:string,label:string,priority:int,confidence:double,base:boolean,pattern:string>>"
    return spark.range(1).select(F.explode(F.from_json(F.lit(listed), kinds)).alias("rule")).select("rule.*")


def _may_hold_notice(text: Column) -> Column:
    """A quick look at the raw text: without these letters no rule can match."""
    text = F.lower(text)
    names = {keyword for label, names in LICENSES.items() if label not in AMBIGUOUS for keyword in names} - {"cc"}
    short = {name for name in names if len(name) < 5}  # these are also parts of common words
    held = text.rlike("cc[^a-z0-9]+by") | text.rlike(f"(?<![a-z0-9])(?:{'|'.join(sorted(short))})(?![a-z0-9])")
    for part in sorted((names - short) | {"licen", "spdx"}):
        held = held | text.contains(part)
    return held | text.rlike(r"ed[^a-z0-9]+under")


def _n_words(text: Column) -> Column:
    """Steps to the next word in a piece of normalised text: its spaces."""
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every whole text.

    Returns per input row doc_id, n_words, n_base (places of the base phrases),
    first_word and last_word (smallest and largest start of one, in words from
    0), base_labels, labels (with those of the other rules) and score (highest
    confidence of a detection, 0 without any). Labels are distinct, sorted and
    joined by commas.

    Words are runs of digits, letters and non-ASCII characters, A-Z as a-z. A
    rule is tried only on documents that hold its keyword. A detection is
    dropped when it lies inside one of the same or a better priority; base
    phrases always count. NULL and empty texts have no words and no labels.
    Every row is judged by its own text, also where ids repeat or are NULL. Other
    columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "licenses")
    return judged_by_row(docs.select("doc_id", "text"), lambda texts: _scan(texts, scratch), scratch)


def _scan(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The result of :func:`scan_licenses` for texts with a doc_id of their own."""
    known = rules(docs.sparkSession)
    keywords = sorted({keyword for names in LICENSES.values() for keyword in names})
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_words().alias("words"), _may_hold_notice(F.coalesce("text", F.lit(""))).alias("gated"))
    normalised = F.when(F.col("gated"), lowered(F.concat_ws(" ", "words")))
    scanned = scratch.store(words.select("doc_id", F.size("words").cast("long").alias("n_words"), normalised.alias("notice")), "scanned")

    present = F.array_intersect(F.split("notice", " "), F.array(*map(F.lit, keywords)))
    tried = scanned.where("notice is not null").select("doc_id", "notice", F.explode(present).alias("keyword"))
    tried = tried.join(F.broadcast(known), "keyword").where("contains(notice, clue)")  # a fixed list of rules
    found = tried.select("doc_id", "label", "priority", "confidence", "base", F.explode(match_spans(F.col("notice"), F.col("pattern"), _n_words)).alias("span"))
    found = scratch.store(found.select("doc_id", "label", "priority", "confidence", "base", "span.start", (F.col("span.end") + 1).alias("end")), "found")

    earlier = "over (partition by doc_id order by start, end desc, priority, label rows between unbounded preceding and 1 preceding)"
    levels = " ".join(f"when priority = {level} then max(case when priority <= {level} then end end) {earlier}" for level in range(1, 6))
    other = found.where("not base").withColumn("reach", F.expr(f"case {levels} end")).where("reach is null or reach < end")
    kept = found.where("base").select("doc_id", "label", "confidence", "start", "base").union(other.select("doc_id", "label", "confidence", "start", "base"))
    base = F.col("base")
    per_doc = kept.groupBy("doc_id").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(base, F.col("label"))))).alias("base_labels"), F.concat_ws(",", F.array_sort(F.collect_set("label"))).alias("labels"),
        F.max("confidence").alias("score"),
    )
    empty = F.lit("")
    return scanned.select("doc_id", "n_words").join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", empty).alias("base_labels"), F.coalesce("labels", empty).alias("labels"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
    )
