"""Personal data in documents: fixed patterns, and further spans by weak supervision.

Candidate spans are voted on by labelers (patterns, a gazetteer of cue words,
context). Expectation-maximisation estimates from the votes alone how reliable
each labeler is. A logistic regression then learns from these estimates to judge
spans by their own features, also where few labelers speak.
"""

from __future__ import annotations

from itertools import product
from math import prod

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlcast.llm.row_numbers import judged_by_row
from pnlcast.llm.scratch import Scratch
from pnlcast.llm.spans import match_spans

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Leftmost matches per kind. No pattern can start twice within one run of its
#: characters, so long runs cost no more than short ones.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[ -]?[0-9]){14})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
CLUES = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}

#: Spans that may be personal wherever they stand: telephone numbers without a country code, and long codes with digits.
CANDIDATE = r"(?<![A-Za-z0-9])(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])|(?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,}+)"
#: Letters and digits from which a code is a candidate wherever it stands.
CODE_LETTERS = 16
#: Words whose value after '=' or ':' is a candidate in any form and length.
CREDENTIAL_CUES = ("password", "passwd", "pwd", "token", "secret", "key", "login")
NAMED = rf"(?i)(?<![a-z0-9])(?:{'|'.join(CREDENTIAL_CUES)})[\"']?\s*[=:]"
#: Such a word with its value: in quotes, or up to white space or a quote, without punctuation at its end.
ASSIGNED = rf"{NAMED}\s*+(?!{NAMED})(?:\"[^\"\n]+\"|'[^'\n]+'|[\"']?[^\s\"']*[^\s\"'.,;:)\]}}])"
#: Cue words right before a span that speak for personal data, or for other numbers.
PERSONAL_CUES = (*CREDENTIAL_CUES, "phone", "tel", "mobile", "call", "fax", "contact", "account")
OTHER_CUES = ("isbn", "doi", "version", "revision", "commit", "sha", "sha1", "md5", "checksum", "page", "figure", "build", "id")
LABELERS = ("shape", "cue", "assigned", "mixed", "telephone")
EM_ROUNDS = 50
#: Share of a further span's probability from which it is reported.
REPORTED = 0.5


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans (start, rank, end, kind) of the fixed patterns, by start and kind."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def of(kind: str) -> Column:
        spans = F.filter(match_spans(text, PATTERNS[kind]), lambda span: _valid(kind, span["found"]))
        named = F.transform(
            spans, lambda span: F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"))
        )
        return F.when(text.rlike(CLUES[kind]), named).otherwise(none)

    return F.array_sort(F.concat(*(of(kind) for kind in PATTERNS)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _overlap(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def _assigned_values(text: Column) -> Column:
    """Spans of the values that follow a credential's name."""

    def value(span: Column) -> Column:
        name = F.regexp_extract(span["found"], "^[^=:]*[=:]\\s*[\"']?", 0)
        rest = F.regexp_replace(F.substring(span["found"], F.length(name) + 1, F.length(span["found"])), "[\"']$", "")
        start = span["start"] + F.length(name)
        return F.struct(start.alias("start"), (start + F.length(rest)).alias("end"), rest.alias("found"))

    return F.when(text.rlike(NAMED), F.transform(match_spans(text, ASSIGNED), value))


def _free_candidates(base: Column, codes: Column, values: Column) -> Column:
    """Candidates that overlap neither fixed spans nor each other; a value goes before the codes inside it."""

    def inside(code: Column, value: Column) -> Column:
        return (value["start"] <= code["start"]) & (code["end"] <= value["end"]) & (code["end"] - code["start"] < value["end"] - value["start"])

    whole = F.filter(values, lambda value: ~F.exists(base, lambda span: _overlap(span, value)) & ~F.exists(codes, lambda code: _overlap(code, value) & ~inside(code, value)))
    rest = F.filter(codes, lambda code: ~F.exists(base, lambda span: _overlap(span, code)) & ~F.exists(whole, lambda value: _overlap(value, code)))
    return F.concat(rest, whole)


def _votes(found: Column, before: Column) -> dict[str, Column]:
    """1 for personal data, 0 against it, -1 for no opinion."""
    telephone = found.rlike("^[(]?[0-9]{3}[)]?[ .-][0-9]{3}[ .-][0-9]{4}$")
    short = (F.length(found) < CODE_LETTERS) & ~telephone  # passwords have no shape of their own
    cue = F.lower(F.regexp_extract(before, r"([A-Za-z0-9]+)[^A-Za-z0-9]*$", 1))
    yes, no, silent = F.lit(1), F.lit(0), F.lit(-1)
    mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return {
        "shape": F.when(found.rlike("^(?:AKIA[A-Z0-9]{16}|[0-9a-f]{18}|[0-9a-f]{40})$") | telephone, yes).when(short, silent).otherwise(no),
        "cue": F.when(cue.isin(*PERSONAL_CUES), yes).when(cue.isin(*OTHER_CUES), no).otherwise(silent),
        "assigned": F.when(before.rlike(r"[=:]\s*[\"']?$"), yes).otherwise(silent),
        "mixed": F.when(telephone, silent).when(short & found.rlike("[^A-Za-z]"), yes).when(mixed & (F.length(F.regexp_replace(found, "[^0-9]", "")) >= 3), yes).otherwise(no),
        "telephone": F.when(telephone, yes).otherwise(silent),
    }


def labeler_reliability(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    ``patterns`` counts the spans per pattern; with five labelers and three
    votes there are 243 at most. Each labeler has a chance of each vote given
    that a span is personal or not; both are learned without any true label.
    """
    size = len(LABELERS)
    belief = {votes: (1 + sum(v == 1 for v in votes)) / (2 + sum(v >= 0 for v in votes)) for votes in patterns}
    for _ in range(EM_ROUNDS):
        total = {side: 1 + sum(n * (belief[v] if side else 1 - belief[v]) for v, n in patterns.items()) for side in (0, 1)}
        chance = {
            (side, i, vote): (0.1 + sum(n * (belief[v] if side else 1 - belief[v]) for v, n in patterns.items() if v[i] == vote)) / (total[side] + 0.3)
            for side, i, vote in product((0, 1), range(size), (-1, 0, 1))
        }
        likely = {side: {v: total[side] * prod(chance[side, i, v[i]] for i in range(size)) for v in patterns} for side in (0, 1)}
        belief = {v: likely[1][v] / (likely[0][v] + likely[1][v]) for v in patterns}
    return belief


def _classified(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Candidates with the span classifier's probability of being personal data."""
    votes = candidates.select("*", *(vote.alias(name) for name, vote in _votes(F.col("found"), F.col("before")).items()))
    votes = scratch.store(votes, "votes")
    patterns = {tuple(row[:-1]): row[-1] for row in votes.groupBy(*LABELERS).count().collect()}
    if len(patterns) < 2:
        return votes.withColumn("probability", F.lit(0.0) if not patterns else F.lit(labeler_reliability(patterns)[next(iter(patterns))]))
    pattern = F.concat_ws(",", *LABELERS)
    belief = F.create_map(*(F.lit(x) for votes_, p in labeler_reliability(patterns).items() for x in (",".join(map(str, votes_)), p)))
    features = votes.select(
        "*", belief[pattern].alias("belief"), F.length("found").cast("string").alias("size"),
        F.regexp_replace(F.regexp_replace(F.regexp_replace("found", "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0").substr(1, 6).alias("form"),
        F.regexp_extract("before", r"([^\sA-Za-z0-9]*)\s*$", 1).alias("left"), F.lower(F.regexp_extract("before", r"([A-Za-z]+)[^A-Za-z0-9]*$", 1)).alias("word"),
    )
    inputs = ["size", "form", "left", "word"]
    # a span counts as both classes, each with its estimated probability
    training = features.select(*inputs, F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight")))).alias("side")).groupBy(*inputs, "side.label").agg(F.sum("side.weight").alias("weight"))
    model = Pipeline(stages=[FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=4096), LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=20)]).fit(training)
    return model.transform(features).withColumn("probability", vector_to_array("probability")[1])


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns per input row doc_id, n_email, n_ip, n_card, n_phone (fixed
    patterns), base_sha256 (of the list of their spans), spans (all spans as
    kind:start:end, in characters, end exclusive) and n_further (spans that the
    classifier adds: telephone numbers without country code, credentials).
    Further spans never overlap those of the fixed patterns.

    NULL counts as an empty text, which has no spans. Every row is judged by its own text,
    also where ids repeat or are NULL. Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    return judged_by_row(docs.select("doc_id", "text"), lambda texts: _spans(texts, scratch), scratch)


def _spans(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The result of :func:`personal_data` for texts with a doc_id of their own."""
    text = F.coalesce("text", F.lit(""))

    def around(spans: Column) -> Column:
        before = lambda span: F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
        listed = F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["found"].alias("found"), before(span).alias("before")))
        return F.coalesce(listed, F.array().cast("array<struct<start:int,end:int,found:string,before:string>>"))

    codes = F.when(text.rlike("[0-9]"), match_spans(text, CANDIDATE))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), base_spans(text).alias("base"), around(codes).alias("codes"), around(_assigned_values(text)).alias("values"))
    found = scratch.store(found, "found")

    free = found.select("doc_id", F.explode(_free_candidates(F.col("base"), F.col("codes"), F.col("values"))).alias("span"))
    judged = _classified(free.select("doc_id", "span.*").distinct(), scratch).where(F.col("probability") >= REPORTED)
    kind = F.when(F.col("telephone") == 1, "phone").otherwise("secret")
    rank = F.when(F.col("telephone") == 1, KINDS.index("phone")).otherwise(KINDS.index("secret"))
    further = judged.groupBy("doc_id").agg(F.collect_set(F.struct("start", rank.alias("rank"), "end", kind.alias("kind"))).alias("further"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    more = F.coalesce("further", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
    return found.select("doc_id", "base").join(further, "doc_id", "left").select(
        "doc_id", *(count(kind) for kind in PATTERNS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", more))).alias("spans"), F.size(more).cast("long").alias("n_further"),
    )
