"""Reading the source tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlcast import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    A declared schema avoids schema inference and pins column types, so that a
    file whose writer drifted fails loudly here rather than mid-job.
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_sources(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def read_any(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Extract from any Spark-readable source: a path in a given format."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
