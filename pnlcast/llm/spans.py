"""Places of regular-expression matches in a text column, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN, CLOSE = "\x01", "\x02"
SPANS = "array<struct<start:int,end:int,found:string>>"


def match_spans(text: Column, pattern: str | Column, size: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost matches that do not overlap, as an array of (start, end, found).

    Matches are enclosed in two control characters, and the places follow from
    the lengths of the pieces between them; one regex pass does it. ``size``
    measures a piece, in characters by default. Should the text hold these
    control characters itself, they count as another control character.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    plain = F.when(text.rlike(f"[{OPEN}{CLOSE}]"), F.translate(text, OPEN + CLOSE, "\x03\x03")).otherwise(text)
    pieces = F.split(F.regexp_replace(plain, pattern, F.lit(f"{OPEN}$0{CLOSE}")), OPEN)

    def step(done: Column, piece: Column) -> Column:
        found = F.substring_index(piece, CLOSE, 1)
        rest = F.substring(piece, F.length(found) + 2, F.length(piece))
        span = F.struct(done["at"].alias("start"), (done["at"] + size(found)).alias("end"), found.alias("found"))
        return F.struct((done["at"] + size(found) + size(rest)).alias("at"), F.array_append(done["spans"], span).alias("spans"))

    start = F.struct(size(pieces[0]).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), start, step, lambda done: done["spans"])
