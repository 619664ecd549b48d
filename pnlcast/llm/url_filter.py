"""URL filter: host and path rules, and for the rest naive Bayes over segmented names."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlcast.llm.decontamination import lowered
from pnlcast.llm.scratch import Scratch, beside

#: (host and path, verdict). A rule holds for its host and all subdomains.
Rule = tuple[str, str]
#: Words that mark unwanted sites; hosts with one of them serve as examples of blocked pages.
UNWANTED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "cheap", "escort", "gambling", "jackpot", "loan", "loans",
    "lottery", "malware", "pharmacy", "phishing", "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "track", "viagra", "warez", "xxx",
)
#: Longest word that a name is cut into.
WORD_LETTERS = 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for a URL without '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return lowered(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (rule, verdict) that fits, else NULL; of equally long ones the first as text."""
    out = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda rule: (len(rule[0]), [-ord(c) for c in rule[0]])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each word (word, n) of a-z occurs in the text of all pages, without markup."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(?:script|style)[^>]*>.*?</(?:script|style)>", " "), "<[^>]*>", " ")
    words = pages.select(F.explode(F.split(F.lower(text), "[^a-z\u0080-\U0010ffff]+")).alias("word"))
    return words.where(f"word rlike '^[a-z]{{2,{WORD_LETTERS}}}$'").groupBy("word").agg(F.count("*").alias("n"))


def _segment(batches: Iterator[pd.DataFrame], total: int) -> Iterator[pd.DataFrame]:
    """Most likely words of each name under a unigram model (Viterbi)."""
    for batch in batches:
        out = []
        for name, known in zip(batch["name"], batch["known"], strict=True):
            counts = {word["word"]: word["n"] for word in known}
            best: list[tuple[float, int]] = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                options = []
                for start in range(max(0, end - WORD_LETTERS), end):
                    word = name[start:end]
                    # an unknown word gets ten times less likely with each letter
                    chance = math.log(counts[word]) if word in counts else math.log(10) * (1 - len(word))
                    options.append((best[start][0] + chance - math.log(max(total, 1)), start))
                best.append(max(options))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1] : end])
                end = best[end][1]
            out.append((name, words[::-1]))
        yield pd.DataFrame(out, columns=["name", "words"])


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Cut distinct ``names`` (a-z only) into words: (name, words).

    Each name meets only the counts of its own substrings, so the word list is
    never copied to the tasks.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    starts = F.sequence(F.lit(1), F.length("name"))
    pieces = F.flatten(F.transform(starts, lambda at: F.transform(F.sequence(F.lit(1), F.least(F.lit(WORD_LETTERS), F.length("name") - at + 1)), lambda size: F.substring("name", at, size))))
    parts = names.where("name <> ''").select("name", F.explode(F.array_distinct(pieces)).alias("word"))
    known = parts.join(counts, "word", "left").groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))
    return known.mapInPandas(partial(_segment, total=int(total)), "name string, words array<string>")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Allow or block every page by its URL.

    Returns per input row page_id, host, path, rule (the longest that fits, else
    NULL), verdict (the rule's, else the classifier's), block_score (the
    classifier's probability of block) and url.

    The classifier is multinomial naive Bayes over the words of host and path.
    Names are first cut into words by a unigram model counted over the text of
    all pages. It learns from pages that no rule decides, since a rule speaks of a
    place and not of the words in its name: hosts with an unwanted word are
    examples of blocked pages, all others of ordinary ones, since most are. NULL
    URLs and those without '://' have an empty host and path and get the verdict
    of the more frequent class. Rows that repeat a page_id are judged one by one.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    names = F.array_remove(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z]+"), "")
    parts = scratch.store(urls.select("url", "host", "path", "match.verdict").distinct().withColumn("names", names), "urls")

    named = parts.select(F.explode("names").alias("name")).distinct()
    segments = scratch.store(segment_names(named, scratch.store(word_counts(pages), "word-counts")), "segments")

    # examples, without pages decided by a rule: hosts that hold an unwanted word, and all others as ordinary pages
    host_names = parts.select("host", F.explode(F.array_remove(F.split("host", "[^a-z]+"), "")).alias("name")).distinct()
    marked = host_names.join(segments, "name").where(F.arrays_overlap("words", F.array(*map(F.lit, unwanted))) | F.col("name").isin(*unwanted)).select("host", F.lit("block").alias("marked")).distinct()
    examples = parts.where("verdict is null").join(marked, "host", "left").select("names", F.coalesce("marked", F.lit("allow")).alias("side"))
    examples = scratch.store(examples, "examples")
    pages_of = {row["side"]: row["count"] for row in examples.groupBy("side").count().collect()}
    prior = math.log((pages_of.get("block", 0) + 1) / (pages_of.get("allow", 0) + 1))

    by_name = examples.select(F.explode("names").alias("name"), "side").groupBy("name").agg(F.count_if(F.col("side") == "block").alias("block"), F.count_if(F.col("side") == "allow").alias("allow"))
    by_word = by_name.join(segments, "name").select(F.explode("words").alias("word"), "block", "allow").groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
    by_word = scratch.store(by_word, "class-counts")
    size, blocked, allowed = by_word.agg(F.count("*"), F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum("allow"), F.lit(0))).first()
    # smoothed towards a word's share of all examples: a rare word says nothing, however few pages one class has
    usual = size * (F.col("block") + F.col("allow")) / max(blocked + allowed, 1)
    weight = F.log((F.col("block") + usual) / (blocked + size)) - F.log((F.col("allow") + usual) / (allowed + size))
    words = segments.select("name", F.explode("words").alias("word")).join(by_word.select("word", weight.alias("weight")), "word")
    weights = scratch.store(words.groupBy("name").agg(F.sum("weight").alias("weight")), "weights")

    scored = parts.select("url", F.explode("names").alias("name")).join(beside(weights), "name").groupBy("url").agg(F.sum("weight").alias("weight"))
    logit = F.coalesce("weight", F.lit(0.0)) + prior
    judged = urls.join(scored, "url", "left").withColumn("block_score", 1 / (1 + F.exp(-logit)))
    own = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", own).alias("verdict"), "block_score", "url")
