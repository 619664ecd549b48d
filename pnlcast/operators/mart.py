"""The daily P&L mart: enrich facts from three dimensions, label them, sum them.

Each fact is joined to the contract envelope of its effective partner, to its
customer contact and to the business account of the contact's master account,
then labelled with service type, customer type, partner and project. Joins
are left joins that keep every fan-out match: a fact inside two teams'
overlapping envelopes, or with two contact versions or two account names,
counts once per match, as the reporting has always done.

Scale notes. The facts are shuffled once, by customer, for the join to the
contact-to-account map, which grows with the data. Customers that hold a large share
of the facts are spread over many tasks. The labels then leave few groups, which
map-side partial sums make small before the only other shuffle. The envelope comes from the
fixed-size contract table and is broadcast behind a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlcast.config import MartRules, ReportPeriod
from pnlcast.functions.dates import GRAINS, date_bucket, in_window
from pnlcast.operators.joins import salted_left_join, size_checked_broadcast
from pnlcast.schemas import MEASURES

RULES = MartRules()

# Columns of a fact that the joins and labels read.
LABEL_INPUTS = ["complete_date", "province", "service_id", "partner", "stop_partner", "user_id"]


def key_account_envelope(key_account: DataFrame, rules: MartRules = RULES) -> DataFrame:
    """First start and last end of each (team, partner) contract holder.

    Excluded partners and NULL partners drop out; a NULL team is its own
    group. Gaps between contracts are bridged, and text matches exactly.
    """
    return (
        key_account.filter(~F.col("partner").isin(*rules.envelope_excluded_partners))
        .groupBy("team", "partner")
        .agg(F.min("start_time").alias("start_date"), F.max("end_time").alias("end_date"))
    )


def effective_partner(partner: Column, stop_partner: Column, rules: MartRules = RULES) -> Column:
    """The channel when there is no stop partner (the text sentinel), else the stop partner.

    A true NULL stop partner stays NULL and so matches no contract.
    """
    return F.when(stop_partner == rules.no_stop_partner, partner).otherwise(stop_partner)


def master_account_id(main_id: Column, contact_id: Column) -> Column:
    """A contact's parent id, or its own id when it has none. One hop only;
    an empty parent id stays empty."""
    return F.coalesce(main_id, contact_id)


def contact_accounts(contact: DataFrame, bd_account: DataFrame) -> DataFrame:
    """Per contact row: its master account id and the business account name(s).

    One output row per contact row and matching account row, so repeated
    contacts and accounts with two names fan out exactly as the mart counts them.
    """
    c = contact.select(
        F.col("id").alias("c_id"),
        master_account_id(F.col("main_id"), F.col("id")).alias("acct_id"),
    )
    b = bd_account.select(F.col("main_id").alias("b_main_id"), F.col("name").alias("bd_name"))
    return c.join(b, c.acct_id == b.b_main_id, "left").drop("b_main_id")


def _envelope_side(key_account: DataFrame, rules: MartRules) -> DataFrame:
    env = key_account_envelope(key_account, rules).select(
        F.col("team").alias("ka_team"),
        F.col("partner").alias("ka_partner"),
        F.col("start_date").alias("ka_start"),
        F.col("end_date").alias("ka_end"),
    )
    return size_checked_broadcast(env)


def attach_contracts(facts: DataFrame, key_account: DataFrame, rules: MartRules = RULES) -> DataFrame:
    """Left-join facts to the contract envelopes of their effective partner; adds ``ka_team``."""
    env = _envelope_side(key_account, rules)
    ep = effective_partner(facts.partner, facts.stop_partner, rules)
    return facts.join(
        env,
        (ep == env.ka_partner) & facts.complete_date.between(env.ka_start, env.ka_end),
        "left",
    )


def attach_dimensions(
    facts: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    rules: MartRules = RULES,
    split_hot_customers: bool = False,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Left-join facts to contact accounts and contract envelopes.

    Adds ``ka_team``, ``acct_id`` and ``bd_name``; keeps every match. With
    ``split_hot_customers`` the customer join spreads customers holding a
    large share of the rows over several tasks. ``accounts`` is a
    prepared :func:`contact_accounts` frame, built here when not given.
    """
    if accounts is None:
        accounts = contact_accounts(contact, bd_account)
    if split_hot_customers:
        joined = salted_left_join(facts, accounts, "user_id", "c_id")
    else:
        joined = facts.join(accounts, facts.user_id == accounts.c_id, "left")
    return attach_contracts(joined, key_account, rules)


def label_columns(rules: MartRules = RULES) -> dict[str, Column]:
    """The four P&L labels of an enriched fact; the first true rule wins and
    a NULL test counts as false."""
    partner = F.col("partner")
    stop_partner = F.col("stop_partner")
    service_id = F.col("service_id")
    service_type = (
        F.when(partner == rules.warehouse_partner, "warehouse")
        .when(service_id.rlike(rules.bulky_pattern), "bulky")
        .when(service_id.rlike(rules.truck_pattern), "truck")
        .otherwise("bike")
    )
    customer_type = (
        F.when(partner.isin(*rules.ghn_customer_partners), "ghn")
        .when(
            (F.col("ka_team").isNotNull() & (stop_partner != rules.no_stop_partner))
            | F.col("bd_name").isNotNull(),
            "ka_bd_ops",
        )
        .otherwise("sme")
    )
    partner_label = (
        F.when(partner.isin(*rules.ghn_label_partners), F.lit(rules.ghn_label))
        .when(F.col("bd_name").isNotNull(), F.col("bd_name"))
        .when(
            stop_partner == rules.no_stop_partner,
            F.when(partner.isin(*rules.in_house_partners), F.col("acct_id")).otherwise(partner),
        )
        .otherwise(stop_partner)
    )
    project = (
        F.when(service_id.rlike(rules.truck_pattern), "truck")
        .when(~F.col("province").isin(*rules.core_provinces), "expansion")
        .otherwise("core")
    )
    return {
        "service_type": service_type,
        "customer_type": customer_type,
        "partner": partner_label,
        "project": project,
    }


def window_facts(pnl_fact: DataFrame, period: ReportPeriod) -> DataFrame:
    """Facts whose business day lies in ``[start, as_of - 1]``."""
    return pnl_fact.filter(in_window(F.col("complete_date"), period.start, period.end))


def fact_enriched(
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = RULES,
    split_hot_customers: bool = True,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Each in-window fact with its contract team and four labels, one row per match.

    Customers holding a large share of the facts are split over several join
    tasks; a stream passes ``split_hot_customers=False`` (finding hot keys
    needs a pass over static data).
    """
    period = period or ReportPeriod()
    facts = window_facts(pnl_fact, period).select(
        "order_id", *LABEL_INPUTS, *MEASURES
    )
    joined = attach_dimensions(facts, key_account, contact, bd_account, rules, split_hot_customers, accounts)
    labels = label_columns(rules)
    return joined.select(
        "order_id",
        "complete_date",
        "province",
        "user_id",
        F.col("ka_team").alias("team"),
        labels["service_type"].alias("service_type"),
        labels["customer_type"].alias("customer_type"),
        labels["partner"].alias("partner"),
        labels["project"].alias("project"),
        *MEASURES,
    )


def enriched_groups(
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = RULES,
    split_hot_customers: bool = True,
) -> DataFrame:
    """Enriched and labelled facts, ready to be summed by any of their columns.

    One row per fact and match, like :func:`fact_enriched`, but with the province in lower
    case, as the mart groups it; ``team`` is the matched contract team and
    ``rows`` is 1.
    """
    period = period or ReportPeriod()
    facts = window_facts(pnl_fact, period).select(*LABEL_INPUTS, *MEASURES)
    joined = attach_dimensions(facts, key_account, contact, bd_account, rules, split_hot_customers)
    labels = label_columns(rules)
    return joined.select(
        "complete_date",
        F.lower(F.col("province")).alias("province"),
        labels["service_type"].alias("service_type"),
        labels["customer_type"].alias("customer_type"),
        labels["partner"].alias("partner"),
        labels["project"].alias("project"),
        F.col("ka_team").alias("team"),
        *MEASURES,
        F.lit(1).alias("rows"),
    )


MART_GROUP = ["complete_date", "province", "service_type", "customer_type", "partner", "project"]


def pnl_mart(
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    grain: str = "day",
    rules: MartRules = RULES,
    split_hot_customers: bool = True,
) -> DataFrame:
    """Sales, stops and revenue by day (or bucket), province, service type,
    customer type, partner and project.

    The province is lower-cased, not trimmed. NULL keys form their own groups
    and a sum over only NULLs is NULL.
    """
    period = period or ReportPeriod()
    groups = enriched_groups(pnl_fact, key_account, contact, bd_account, period, rules, split_hot_customers)
    groups = groups.withColumn("complete_date", date_bucket(F.col("complete_date"), grain))
    return groups.groupBy(*MART_GROUP).agg(*[F.sum(m).alias(m) for m in MEASURES])


def mart_all_grains(day_mart: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Re-bucket a day-grain mart at several grains in one aggregation.

    Sums are additive, so coarser buckets are sums of day rows; NULL-only
    groups stay NULL.
    """
    buckets = F.array(
        *[
            F.struct(F.lit(g).alias("grain"), date_bucket(F.col("complete_date"), g).alias("bucket"))
            for g in grains
        ]
    )
    exploded = day_mart.select(F.explode(buckets).alias("gb"), *MART_GROUP[1:], *MEASURES)
    return (
        exploded.select(
            F.col("gb.grain").alias("grain"),
            F.col("gb.bucket").alias("complete_date"),
            *MART_GROUP[1:],
            *MEASURES,
        )
        .groupBy("grain", *MART_GROUP)
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )


def mart_build_counts(
    pnl_fact: DataFrame,
    key_account: DataFrame,
    contact: DataFrame,
    bd_account: DataFrame,
    period: ReportPeriod | None = None,
    rules: MartRules = RULES,
) -> DataFrame:
    """One row of counts and totals at each stage of the mart build."""
    period = period or ReportPeriod()
    in_win = in_window(F.col("complete_date"), period.start, period.end)
    fact_stage = pnl_fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(in_win, 1)).alias("window_rows"),
        F.sum(F.when(in_win, F.col("gsv_excluded_vat"))).alias("window_gsv"),
    )
    groups = enriched_groups(pnl_fact, key_account, contact, bd_account, period, rules).groupBy(*MART_GROUP)
    mart_stage = groups.agg(F.sum("rows").alias("rows"), F.sum("gsv_excluded_vat").alias("gsv")).agg(
        F.sum("rows").alias("enriched_rows"), F.sum("gsv").alias("enriched_gsv"), F.count(F.lit(1)).alias("mart_rows")
    )
    cols = ["fact_rows", "window_rows", "enriched_rows", "mart_rows", "window_gsv", "enriched_gsv"]
    stacked = fact_stage.unionByName(mart_stage, allowMissingColumns=True)
    out = stacked.agg(*[F.max(c).alias(c) for c in cols])
    return out.select(
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.col("window_rows"), F.lit(0)).cast("bigint").alias("window_rows"),
        F.coalesce(F.col("enriched_rows"), F.lit(0)).cast("bigint").alias("enriched_rows"),
        F.coalesce(F.col("mart_rows"), F.lit(0)).cast("bigint").alias("mart_rows"),
        F.col("window_gsv").cast("double").alias("window_gsv"),
        F.col("enriched_gsv").cast("double").alias("enriched_gsv"),
    )


def next_load_date(stored_mart: DataFrame, first_load: dt.date) -> DataFrame:
    """Day after the latest stored day, or ``first_load`` for an empty table.

    Always one row: a global aggregate yields a row even over no input.
    """
    return stored_mart.agg(
        F.coalesce(F.date_add(F.max("complete_date"), 1), F.lit(first_load)).alias("next_date")
    )
