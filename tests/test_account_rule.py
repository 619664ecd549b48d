"""The comparison of account rules sums facts by customer before it joins their accounts."""

from conftest import data_dir
from pnlcast.plans import report_jobs


def test_facts_are_summed_before_the_account_join(spark):
    impact = report_jobs.mart_account_rule_impact(spark, data_dir("sf0.001"))
    plan = impact._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [user_id" in plan[plan.index("Join LeftOuter"):]
