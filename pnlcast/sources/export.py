"""File export of result frames."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header row and no row index.

    An existing export is never overwritten: the write fails instead.
    """
    writer = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
