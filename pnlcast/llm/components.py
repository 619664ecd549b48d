"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.llm.scratch import Scratch

LINK = "a long, b long"


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one batch of links: each node is linked to its smallest root instead."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[above]
            return node

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        rows = [(node, top) for node in list(parent) if (top := root(node)) != node]
        yield pd.DataFrame(rows, columns=["a", "b"]).astype("int64")


def connected_components(links: DataFrame, scratch: Scratch, label: str) -> DataFrame:
    """Smallest reachable node (``component``) of every ``node`` in ``links`` (a, b).

    Each task first merges its own links with union-find. Rounds of large-star
    and small-star steps then join the pieces: every node is linked to the
    smallest node in its neighbourhood until only stars are left, which takes a
    logarithmic number of rounds. Nodes without links are not returned; an
    empty table gives an empty result.
    """
    links = links.where("a <> b").select("a", "b").mapInPandas(_contract, LINK)
    links = scratch.store(links.distinct(), f"{label}-0")
    before, step = None, 0
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before, step = size, step + 1
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # every link now points from the larger node to the smaller
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = scratch.store(small.where("a <> b").distinct(), f"{label}-{step}")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
