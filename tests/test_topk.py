"""Split top-k against a plain window ranking, ties included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pnlcast.operators.topk import top_k_per_group


def test_rank_with_ties_matches_window(spark):
    rnd = random.Random(4)
    # One hot group holding most rows, and values with many ties.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", f"p{i}", float(rnd.randint(0, 30))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, p STRING, v DOUBLE")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 10, method="rank", split_cols=["p"], buckets=16)
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc()))).filter("rank <= 10")
    assert sorted(map(tuple, got.select("g", "p", "v", "rank").collect())) == sorted(map(tuple, want.select("g", "p", "v", "rank").collect()))


def test_row_number_total_order(spark):
    rows = [(i % 3, i, float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "g INT, p INT, v DOUBLE")
    order = [F.col("v").desc(), F.col("p").asc()]
    got = top_k_per_group(df, ["g"], order, 5)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 5")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_salted_left_join_equals_plain_join(spark):
    from pnlcast.operators.joins import salted_left_join

    # One hot key holding most rows, repeated right-side keys, NULL keys and
    # keys with no match.
    left = spark.createDataFrame(
        [("hot" if i % 3 else f"k{i % 7}", i) for i in range(900)] + [(None, -1), ("nomatch", -2)],
        "uid STRING, v INT",
    )
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", None)], "rid STRING, name STRING")
    got = salted_left_join(left, right, "uid", "rid", share=0.05, buckets=8)
    want = left.join(right, left.uid == right.rid, "left")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
