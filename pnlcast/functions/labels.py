"""Display labels for money and counts, as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BILLION = 1e9
THOUSAND = 1e3


def magnitude_label(v: Column) -> Column:
    """Short label: ``2.5B`` from 1e9 up, ``5000.0K`` from 1e3 up, else ``999.0``.

    There is no millions tier and negative values are never shortened;
    NULL stays NULL.
    """
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= BILLION, F.format_string("%.1fB", v / BILLION))
        .when(v >= THOUSAND, F.format_string("%.1fK", v / THOUSAND))
        .otherwise(F.format_string("%.1f", v))
    )


def display_unit(max_value: Column) -> Column:
    """``B`` when the largest value reaches one billion, else ``K``."""
    return F.when(max_value >= BILLION, F.lit("B")).otherwise(F.lit("K"))


def scale_to_unit(v: Column, unit: Column) -> Column:
    return F.when(unit == "B", v / BILLION).otherwise(v / THOUSAND)
