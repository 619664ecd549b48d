"""What the mart would credit to whom if contacts counted towards their top-level account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.config import MartRules, ReportPeriod
from pnlcast.operators import mart
from pnlcast.operators.hierarchy import contact_roots


def account_rule_impact(
    pnl_fact: DataFrame, key_account: DataFrame, contact: DataFrame, bd_account: DataFrame, period: ReportPeriod, rules: MartRules = mart.RULES
) -> DataFrame:
    """Enriched rows and sales per customer type and partner, under today's account rule and the top-level one.

    Today a contact counts towards its direct parent; afterwards it would count towards the
    end of its chain of parents. Groups that don't move are listed too, and a group
    found on one side only has 0 rows and sales on the other.

    Both rules are judged in one pass: a contact whose account changes joins its
    facts once for each rule, any other contact once for both. Facts are summed by
    customer, partners and team before that join, so a customer with many facts
    brings few rows to it.
    """
    roots = contact_roots(contact).select(F.col("id").alias("root_id"), "root")
    account = mart.master_account_id(F.col("main_id"), F.col("id"))

    def counted(acct_id: F.Column, before: int, after: int) -> F.Column:
        return F.struct(acct_id.alias("acct_id"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    moved = F.array(counted(account, 1, 0), counted(F.col("root"), 0, 1))
    contacts = contact.join(roots, F.col("id") == F.col("root_id")).select(
        F.col("id").alias("c_id"), F.explode(F.when(account == F.col("root"), F.array(counted(account, 1, 1))).otherwise(moved)).alias("a")
    )
    names = bd_account.select(F.col("main_id").alias("b_main_id"), F.col("name").alias("bd_name"))
    accounts = contacts.select("c_id", "a.*").join(names, F.col("acct_id") == F.col("b_main_id"), "left").drop("b_main_id")

    facts = mart.window_facts(pnl_fact, period).select("complete_date", "user_id", "partner", "stop_partner", "gsv_excluded_vat")
    sums = mart.attach_contracts(facts, key_account, rules).groupBy("user_id", "partner", "stop_partner", "ka_team").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("gsv_excluded_vat").alias("gsv")
    )
    joined = sums.join(accounts, F.col("user_id") == F.col("c_id"), "left")
    labels = mart.label_columns(rules)
    sides = {side: F.coalesce(side, F.lit(1)) for side in ("before", "after")}  # facts without a contact count on both
    rows = joined.select(labels["customer_type"].alias("customer_type"), labels["partner"].alias("partner"), "rows", "gsv", *[c.alias(s) for s, c in sides.items()])
    return rows.groupBy("customer_type", "partner").agg(
        *[F.sum(F.col("rows") * F.col(side)).cast("bigint").alias(f"rows_{side}") for side in sides],
        *[F.coalesce(F.sum(F.when(F.col(side) == 1, F.col("gsv"))), F.lit(0.0)).alias(f"gsv_{side}") for side in sides],
    )
