"""Reporting and audit jobs over a folder of source tables.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame; the
reporting period is the configured default one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcast.config import REPORT_START, SNAPSHOT_PERIOD
from pnlcast.operators import analytics, audit, bridges, mart, series
from pnlcast.operators.account_rule import account_rule_impact
from pnlcast.operators.completion import completion_estimate
from pnlcast.operators.hierarchy import account_chains, contact_roots
from pnlcast.operators.statement import ledger_statement
from pnlcast.session import run_folder
from pnlcast.sources.tables import read_table

PERIOD = SNAPSHOT_PERIOD
SLICE = ["province", "service_type"]
TRUCK = {"service_type": "truck"}


def _mart_sources(spark: SparkSession, source_dir: str):
    return tuple(read_table(spark, source_dir, t) for t in ("pnl_fact", "key_account", "contact", "bd_account"))


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.pnl_mart(*_mart_sources(spark, source_dir), period=PERIOD)


def _groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.enriched_groups(*_mart_sources(spark, source_dir), period=PERIOD)


# -- series cut from the mart ---------------------------------------------

def daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily truck sales from the mart: the application's forecast input."""
    return series.daily_series(_mart(spark, source_dir), "gsv_excluded_vat", TRUCK)


def slice_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """All three measures per day for every province, service, customer type and project slice."""
    keys = ["province", "service_type", "customer_type", "project"]
    return series.multi_measure_series(
        _mart(spark, source_dir), keys,
        {"gsv": "gsv_excluded_vat", "stops": "stoppoint", "revenue": "aha_revenue"},
    )


def monthly_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly truck sales from the report start."""
    return series.monthly_actuals(daily_series(spark, source_dir), REPORT_START)


def magnitude_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly truck sales with short thousand/billion labels."""
    return series.with_magnitude_label(monthly_actuals(spark, source_dir)).select("month", "y", "label")


def display_unit_by_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per slice display unit and monthly sales scaled to it."""
    daily = series.daily_series(_mart(spark, source_dir), "gsv_excluded_vat", keys=SLICE)
    monthly = daily.groupBy(*SLICE, F.date_format("ds", "yyyy-MM").alias("month")).agg(F.sum("y").alias("y"))
    return series.with_display_unit(monthly, SLICE).select(*SLICE, "month", "y", "unit", "scaled")


def mart_latest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five latest mart rows of each service type and project."""
    ranked = series.latest_rows(
        _mart(spark, source_dir), ["service_type", "project"], 5, ["province", "customer_type", "partner"]
    )
    return ranked.select(
        "service_type", "project", F.col("rank").cast("int").alias("rank"), "complete_date", "province",
        "customer_type", "partner", "gsv_excluded_vat", "stoppoint", "aha_revenue",
    )


# -- audits ---------------------------------------------------------------

def key_account_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.key_account_overlaps(mart.key_account_envelope(read_table(spark, source_dir, "key_account")))


def fact_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.fact_fanout_audit(*_mart_sources(spark, source_dir), period=PERIOD)


def fact_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every fact and store each once, under ``passed=true`` or, with the
    reasons, under ``passed=false``; returns the quarantine read back.
    """
    root = run_folder(spark, "fact_validation")
    checked = audit.fact_checks(read_table(spark, source_dir, "pnl_fact"), read_table(spark, source_dir, "contact"), PERIOD)
    checked = checked.withColumn("passed", F.size("reasons") == 0)
    checked.write.partitionBy("passed").parquet(f"{root}/facts")
    # The declared schema also reads a table without rows.
    return audit.quarantined_facts(spark.read.schema(checked.schema).parquet(f"{root}/facts"))


def fact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.fact_duplicate_rows(read_table(spark, source_dir, "pnl_fact"))


def fact_order_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.latest_version_per_order(read_table(spark, source_dir, "pnl_fact"))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.late_arrival_profile(read_table(spark, source_dir, "pnl_fact"), PERIOD)


def contact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.contact_orphans(read_table(spark, source_dir, "contact"))


def bd_account_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.bd_account_conflicts(read_table(spark, source_dir, "bd_account"))


def contact_hierarchy_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return contact_roots(read_table(spark, source_dir, "contact"))


def contact_account_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per top-level account: contacts resolving to it and its longest chain."""
    return account_chains(contact_roots(read_table(spark, source_dir, "contact")))


def ledger_mart_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.ledger_fact_reconcile(
        read_table(spark, source_dir, "oc_revenue"), read_table(spark, source_dir, "pnl_fact"),
        PERIOD.start, PERIOD.end,
    )


# -- reports --------------------------------------------------------------

def partner_unattributed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.unattributed_revenue(_groups(spark, source_dir))


def customer_type_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_type_share(_mart(spark, source_dir))


def partner_ranking_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.partner_ranking(_mart(spark, source_dir), 10)


def province_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.province_yoy(_mart(spark, source_dir))


def hot_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hot_customers(read_table(spark, source_dir, "pnl_fact"), PERIOD, 20)


def key_account_contract_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.contract_coverage(
        read_table(spark, source_dir, "pnl_fact"), read_table(spark, source_dir, "key_account"), PERIOD
    )


def revenue_take_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.take_rate_daily(_mart(spark, source_dir))


def ledger_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ledger_monthly(read_table(spark, source_dir, "oc_revenue"))


def refund_summary_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.refunds_monthly(read_table(spark, source_dir, "pnl_fact"), PERIOD)


def ka_team_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.team_revenue_monthly(_groups(spark, source_dir))


def loads_by_business_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.loads_by_business_day(read_table(spark, source_dir, "pnl_fact"))


def active_users_monthly_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.active_users_approx(read_table(spark, source_dir, "pnl_fact"), PERIOD)


def gsv_quantiles_by_service_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.gsv_quantiles_approx(mart.fact_enriched(*_mart_sources(spark, source_dir), period=PERIOD))


def heavy_hitter_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.heavy_hitters(read_table(spark, source_dir, "pnl_fact"), 0.01)


# -- bridges ----------------------------------------------------------------

def customer_sales_bridge_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """What new, returning, growing, shrinking and lost customers add to each month's sales."""
    return bridges.customer_bridge(read_table(spark, source_dir, "pnl_fact"), PERIOD)


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, price and mix effects behind each province's sales against a year earlier."""
    return bridges.change_drivers(_mart(spark, source_dir), (2024, 2025))


def mart_to_net_sales_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repeated rows, restated orders and double matches add to the mart's monthly sales."""
    return bridges.net_sales_bridge(read_table(spark, source_dir, "pnl_fact"), _groups(spark, source_dir), PERIOD)


def mart_account_rule_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whose sales would move if contacts counted towards their top-level account."""
    return account_rule_impact(*_mart_sources(spark, source_dir), period=PERIOD)


# -- closing ------------------------------------------------------------------

def ledger_pnl_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit-and-loss statement of the ledger by company, team and sub-team."""
    return ledger_statement(read_table(spark, source_dir, "oc_revenue"), PERIOD)


def sales_completion_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final sales, stops and revenue expected of each month, counting orders still to arrive."""
    return completion_estimate(read_table(spark, source_dir, "pnl_fact"), PERIOD)
