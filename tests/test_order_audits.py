"""Audits by order group the facts after their shuffle, so a task holds its share of the orders only."""

import re

from conftest import data_dir
from pnlcast.plans import report_jobs


def groups_orders_before_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning(order_id"):]
    return re.search(r"Aggregate\(keys?=\[order_id", below) is not None


def test_fact_duplicate_rows_groups_after_the_shuffle(spark):
    assert not groups_orders_before_shuffle(report_jobs.fact_duplicate_rows(spark, data_dir("sf0.001")))


def test_fact_order_latest_version_groups_after_the_shuffle(spark):
    assert not groups_orders_before_shuffle(report_jobs.fact_order_latest_version(spark, data_dir("sf0.001")))


def test_fact_fanout_audit_groups_after_the_shuffle(spark):
    assert not groups_orders_before_shuffle(report_jobs.fact_fanout_audit(spark, data_dir("sf0.001")))
