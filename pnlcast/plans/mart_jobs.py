"""Mart jobs over a folder of source tables, with the reporting period's parameters.

Each job takes ``(spark, source_dir)``, reads the tables it needs with their
declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pnlcast.config import SNAPSHOT_PERIOD, ReportPeriod
from pnlcast.operators import mart
from pnlcast.operators.requests import ExtractRequest, extracts
from pnlcast.sources.tables import read_table

PERIOD = SNAPSHOT_PERIOD
#: Extracts that are made when a job names none.
EXTRACTS = (
    ExtractRequest("weekly", dt.date(2024, 5, 7), dt.date(2026, 1, 1), "week"),
    ExtractRequest("quarterly", dt.date(2025, 2, 15), dt.date(2025, 12, 1), "quarter"),
    ExtractRequest("fallback", dt.date(2025, 12, 1), dt.date(2026, 1, 1), "Month"),
)


def _mart_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, ...]:
    return tuple(
        read_table(spark, source_dir, t) for t in ("pnl_fact", "key_account", "contact", "bd_account")
    )


def pnl_mart(
    spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD, grain: str = "day"
) -> DataFrame:
    """P&L mart for the reporting period, by day unless another grain is asked for."""
    return mart.pnl_mart(*_mart_inputs(spark, source_dir), period=period, grain=grain)


def fact_enriched(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """In-window facts with contract team and the four labels, one row per match."""
    return mart.fact_enriched(*_mart_inputs(spark, source_dir), period=period)


def pnl_mart_all_grains(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """The mart at year, quarter, month, week and day grain in one result."""
    return mart.mart_all_grains(pnl_mart(spark, source_dir, period))


def key_account_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity envelope per (team, partner) contract holder."""
    return mart.key_account_envelope(read_table(spark, source_dir, "key_account"))


def mart_build_counts(spark: SparkSession, source_dir: str, period: ReportPeriod = PERIOD) -> DataFrame:
    """Row counts and totals at each stage of the mart build."""
    return mart.mart_build_counts(*_mart_inputs(spark, source_dir), period=period)


def mart_extract_on_request(spark: SparkSession, source_dir: str, requests: Sequence[ExtractRequest] = EXTRACTS) -> DataFrame:
    """The mart for several periods and grains at once, built from the days that any of them needs."""
    period = ReportPeriod(start=min(r.start for r in requests), as_of=max(r.end for r in requests), load_time=PERIOD.load_time)
    return extracts(pnl_mart(spark, source_dir, period), list(requests))
