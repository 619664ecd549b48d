"""Bringing the stored mart up to date after key-account contracts were added or renewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcast.config import MartRules, ReportPeriod
from pnlcast.operators import mart
from pnlcast.operators.joins import size_checked_broadcast
from pnlcast.operators.maintenance import logged, stamp
from pnlcast.schemas import MEASURES
from pnlcast.session import materialize
from pnlcast.sources.store import OperationLog, StoredTable, batch_id

#: Names of the three sums in the report of changes, and the difference that makes a change.
SHORT = {"gsv_excluded_vat": "gsv", "stoppoint": "stops", "aha_revenue": "revenue"}
TOLERANCE = 0.01


def changed_envelopes(before: DataFrame, after: DataFrame, rules: MartRules = mart.RULES) -> DataFrame:
    """Contract envelopes (team, partner, start_date, end_date) that only one of two contract tables gives.

    ``added`` is 1 for an envelope of ``after`` and -1 for one of ``before``.
    """
    sides = mart.key_account_envelope(before, rules).withColumn("side", F.lit(-1)).unionByName(
        mart.key_account_envelope(after, rules).withColumn("side", F.lit(1))
    )
    return sides.groupBy("team", "partner", "start_date", "end_date").agg(F.sum("side").alias("added")).filter("added <> 0")


def affected_days(pnl_fact: DataFrame, envelopes: DataFrame, rules: MartRules = mart.RULES) -> DataFrame:
    """Days (complete_date) with facts that match other contract teams since ``envelopes`` changed.

    A renewed contract replaces its team's envelope by a longer one. Days that both
    cover match as before, so only the days between the two ends are affected.
    """
    facts = pnl_fact.select("complete_date", mart.effective_partner(F.col("partner"), F.col("stop_partner"), rules).alias("holder")).distinct()
    e = size_checked_broadcast(envelopes)
    covered = (F.col("holder") == e.partner) & F.col("complete_date").between(e.start_date, e.end_date)
    matches = facts.join(e, covered).groupBy("complete_date", "holder", "team").agg(F.sum("added").alias("added"))
    return matches.filter("added <> 0").select("complete_date").distinct()


def group_changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Mart groups that ``rebuilt`` adds to ``stored``, removes from it or gives other sums.

    A sum is another one when it differs by more than TOLERANCE or only one of the two
    is NULL. Columns: the group's keys, ``change``, and old_ and new_ sums.
    """
    sides = stored.select(*mart.MART_GROUP, *MEASURES, F.lit("old").alias("side")).unionByName(
        rebuilt.select(*mart.MART_GROUP, *MEASURES, F.lit("new").alias("side"))
    )

    def of(side: str, value: F.Column) -> F.Column:
        return F.when(F.col("side") == side, value)

    both = sides.groupBy(*mart.MART_GROUP).agg(
        *[F.count(of(side, F.lit(1))).alias(f"{side}_rows") for side in ("old", "new")],
        *[F.sum(of(side, F.col(m))).alias(f"{side}_{short}") for m, short in SHORT.items() for side in ("old", "new")],
    )
    differs = F.lit(False)
    for short in SHORT.values():
        old, new = F.col(f"old_{short}"), F.col(f"new_{short}")
        differs = differs | (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > TOLERANCE, F.lit(False))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").when(differs, "changed")
    sums = [f"{side}_{short}" for short in SHORT.values() for side in ("old", "new")]
    return both.select(*mart.MART_GROUP, change.alias("change"), *sums).filter(F.col("change").isNotNull())


def contract_change_merge(
    spark: SparkSession,
    store: StoredTable,
    log: OperationLog | None,
    sources: tuple[DataFrame, ...],
    earlier_contracts: DataFrame,
    period: ReportPeriod,
    rules: MartRules = mart.RULES,
) -> DataFrame:
    """Replace the stored groups that changed contracts affect, in one commit, and report them.

    ``sources`` are the facts, the current contracts, the contacts and the business accounts;
    ``earlier_contracts`` are those that the stored mart was built with. Only days with facts that
    now match other contracts are rebuilt, however old they are. Groups that come out as
    stored stay untouched, and only batches holding changed groups are rewritten. A second run
    finds no changes. See :func:`group_changes` for the result.
    """
    pnl_fact, key_account, contact, bd_account = sources
    with logged(log, "merge", period.load_time):
        facts = mart.window_facts(pnl_fact, period)
        # at most one row per day of the period
        days = size_checked_broadcast(materialize(affected_days(facts, changed_envelopes(earlier_contracts, key_account, rules), rules)))
        rebuilt = mart.pnl_mart(facts.join(days, "complete_date", "left_semi"), key_account, contact, bd_account, period, rules=rules)
        changes = materialize(group_changes(store.read().join(days, "complete_date", "left_semi"), rebuilt))
        if not changes.isEmpty():
            keys = changes.select(*[F.col(k).alias(f"_{k}") for k in mart.MART_GROUP], F.lit(True).alias("_changed"))

            def flag(rows: DataFrame) -> DataFrame:
                same = F.lit(True)
                for k in mart.MART_GROUP:
                    same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
                marked = rows.join(keys, same, "left").withColumn("_drop", F.coalesce("_changed", F.lit(False)))
                return marked.select(*rows.columns, "_drop")

            new = changes.filter("change <> 'removed'").select(*mart.MART_GROUP, *[F.col(f"new_{short}").alias(m) for m, short in SHORT.items()])
            store.replace_rows(flag, stamp(new, period.load_time), batch_id(period.load_time, "contracts"))
    return changes
