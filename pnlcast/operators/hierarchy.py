"""Resolving contacts to their top-level account by following parent links.

Parent links form a graph where every contact has at most one parent, so
each path either ends at a root or runs into a cycle. The resolution uses
pointer doubling: every round, each unresolved contact jumps to its
ancestor's ancestor, so a chain of length ``d`` resolves in ``log2(d)``
rounds of one join each, with no per-contact loop on the driver.

Rounds cut their lineage with reliable checkpoints in the session's
checkpoint folder, so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.session import checkpoint_dir, materialize


def parent_links(contact: DataFrame) -> DataFrame:
    """``(id, parent)``: the smallest valid parent id of each contact that has one.

    A link is valid when the parent id is not NULL or empty, differs from the
    contact's id and is itself a contact id.
    """
    ids = contact.select(F.col("id").alias("known")).distinct()
    return (
        contact.filter(
            F.col("main_id").isNotNull() & (F.col("main_id") != "") & (F.col("main_id") != F.col("id"))
        )
        .join(ids, F.col("main_id") == F.col("known"), "left_semi")
        .groupBy("id")
        .agg(F.min("main_id").alias("parent"))
    )


def _jump(state: DataFrame, lookup: DataFrame) -> DataFrame:
    """One doubling round for the unresolved rows of ``state``."""
    active = state.filter(~F.col("done"))
    t = lookup.select(
        F.col("id").alias("t_id"), F.col("anc").alias("t_anc"), F.col("dist").alias("t_dist"),
        F.col("pmin").alias("t_pmin"), F.col("done").alias("t_done"),
    )
    stepped = active.join(t, active.anc == t.t_id, "inner").select(
        "id",
        F.col("t_anc").alias("anc"),
        (F.col("dist") + F.col("t_dist")).alias("dist"),
        F.least("pmin", "t_pmin").alias("pmin"),
        F.col("t_done").alias("done"),
    )
    return state.filter(F.col("done")).unionByName(stepped)


def _resolve(state: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, int]:
    """Double until a round resolves nothing new (or ``max_rounds``); returns (state, rounds)."""
    rounds = 0
    unresolved = state.filter(~F.col("done")).count()
    while unresolved and (max_rounds is None or rounds < max_rounds):
        state = materialize(_jump(state, state))
        rounds += 1
        left = state.filter(~F.col("done")).count()
        if max_rounds is None and left == unresolved:
            break
        unresolved = left
    return state, rounds


def contact_roots(contact: DataFrame) -> DataFrame:
    """``(id, root, depth, in_cycle)`` for every distinct contact id.

    ``root`` is the end of the parent path and ``depth`` the number of links
    followed. A path that runs into a cycle gets the cycle's smallest id as
    root, ``in_cycle`` true, and the number of links to reach the cycle.
    """
    checkpoint_dir(contact.sparkSession)
    ids = contact.select("id").distinct()
    nodes = ids.join(parent_links(contact), "id", "left")
    has_parent = F.col("parent").isNotNull()
    state = nodes.select(
        "id",
        F.coalesce("parent", "id").alias("anc"),
        F.when(has_parent, 1).otherwise(0).alias("dist"),
        F.col("id").alias("pmin"),
        (~has_parent).alias("done"),
    )
    state, rounds = _resolve(state)
    resolved = state.filter(F.col("done")).select(
        "id", F.col("anc").alias("root"), F.col("dist").cast("int").alias("depth"), F.lit(False).alias("in_cycle")
    )

    # Contacts whose path never reaches a root lead into a cycle.
    cyc = materialize(state.filter(~F.col("done")))
    n = cyc.count()
    if n == 0:
        return resolved
    # Keep doubling inside the cycle-bound part until a jump spans all of it:
    # every jump target is then on a cycle and every window covers a whole cycle.
    while (1 << rounds) < n:
        cyc = materialize(_jump(cyc, cyc))
        rounds += 1
    on_cycle = cyc.select(F.col("anc").alias("cid")).distinct()
    cycle_root = cyc.join(on_cycle, cyc.id == on_cycle.cid, "left_semi").select(
        F.col("id").alias("c_id"), F.col("pmin").alias("c_root")
    )
    # Walk the tails to their first cycle contact, which acts as a root.
    links = nodes.select("id", "parent")
    start = (
        cyc.select("id")
        .join(links, "id", "left")
        .join(cycle_root, F.col("id") == F.col("c_id"), "left")
        .select(
            "id",
            F.when(F.col("c_id").isNotNull(), F.col("c_root")).otherwise(F.col("parent")).alias("anc"),
            F.when(F.col("c_id").isNotNull(), 0).otherwise(1).alias("dist"),
            F.col("id").alias("pmin"),
            F.col("c_id").isNotNull().alias("done"),
        )
    )
    tails, _ = _resolve(start)
    in_cycle = tails.select(
        "id", F.col("anc").alias("root"), F.col("dist").cast("int").alias("depth"), F.lit(True).alias("in_cycle")
    )
    return resolved.unionByName(in_cycle)


def account_chains(roots: DataFrame) -> DataFrame:
    """Per top-level account: how many contacts resolve to it, the longest
    chain of links leading to it, and whether it closes a cycle."""
    return roots.groupBy("root").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.max("depth").cast("int").alias("max_depth"),
        F.max(F.col("in_cycle").cast("int")).cast("boolean").alias("in_cycle"),
    )
