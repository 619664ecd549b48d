"""Exact duplicates: a stream of digests against keyed state on disk that never expires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcast.llm.row_numbers import number_rows, without_rows
from pnlcast.llm.scratch import Scratch, beside

#: State on disk; without space set aside in advance, which costs megabytes per partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


#: Copies that are compared in one task with the text that stays for them.
COPIES_TOGETHER = 500


def normalised_text(text: str = "text") -> F.Column:
    """The whole text with each run of ASCII white space as one space; NULL reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_feed(rows: DataFrame) -> DataFrame:
    """What the stream sees of each numbered row: its doc_id, its text's SHA-256 and the place where it is stored."""
    return rows.select(F.col("document.doc_id").cast("long").alias("doc_id"), F.sha2(normalised_text("document.text"), 256).alias("digest"), F.col("row").alias("locator"))


def absorb(spark: SparkSession, feed: str, state: str) -> DataFrame:
    """Stream the new files of a feed folder into the state and return the state as a table.

    The state keeps for each digest the smallest doc_id (a NULL one only without others), the
    place of its text and the number of rows so far. It lies in RocksDB with its checkpoints in
    ``state``; a later call with more files in ``feed`` goes on from there, and a
    stopped one resumes without counting a row twice.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        stream = spark.readStream.schema("doc_id long, digest string, locator long").parquet(feed)
        seen = stream.groupBy("digest").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")).alias("first"), F.count("*").alias("n")
        )
        writer = seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    stored = spark.read.format("statestore").load(state)
    return stored.select("key.digest", F.col("value.min.doc_id").alias("first_id"), F.col("value.min.locator").alias("locator"), F.col("value.count").alias("n"))


def _judged(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Per numbered row (row, doc_id, digest): the row that stays for it (keep_row, keep_id) and the size of their group."""
    feed = scratch.store(digest_feed(rows), "feed")
    seen = absorb(rows.sparkSession, scratch.path("feed"), scratch.path("state"))
    groups = scratch.store(seen.where("n > 1").select("digest", F.col("first_id").alias("keep_id"), F.col("locator").alias("keep_row"), "n"), "groups")

    # Hits are compared with the text that stays, which is copied once per COPIES_TOGETHER of them.
    parts = F.floor(F.col("n") / COPIES_TOGETHER)
    hits = feed.join(beside(groups), "digest").where("locator <> keep_row").select(F.col("locator").alias("row"), "keep_row", F.pmod(F.xxhash64("locator"), parts + 1).alias("part"))
    texts = rows.select("row", normalised_text("document.text").alias("content"))
    hits = texts.join(beside(scratch.store(hits, "hits")), "row")
    kept = texts.withColumnsRenamed({"row": "keep_row", "content": "kept_content"}).join(beside(groups.select("keep_row", "n")), "keep_row")
    kept = kept.select("keep_row", "kept_content", F.explode(F.sequence(F.lit(0).cast("long"), parts)).alias("part"))
    differing = hits.join(kept, ["keep_row", "part"]).where("content <> kept_content").select("row", F.lit(True).alias("differs"))
    differing = scratch.store(differing, "differing")

    judged = feed.withColumnRenamed("locator", "row").join(beside(groups), "digest", "left").join(beside(differing), "row", "left")
    alone = F.col("differs").isNotNull() | F.col("n").isNull()
    return judged.select(
        "row", "doc_id", "digest", F.when(alone, F.col("row")).otherwise(F.col("keep_row")).alias("keep_row"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.when(alone, 1).otherwise(F.col("n")).cast("long").alias("group_size"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document the one that stays of its group of equal texts.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space; NULL counts as empty. One row per input row:
    doc_id, keep_id (smallest doc_id of the group), group_size (rows), kept and
    text_sha256. Every row is judged by its own text, and exactly one row of a group
    is kept, also where ids repeat. A NULL doc_id stays only for others without one.
    Other columns are ignored and an empty table gives an empty result.

    A digest that was seen before is a hit. Hits are compared byte by byte
    with the text that stays, found by its place in storage; one that differed would stay on its own.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    judged = _judged(number_rows(docs.select("doc_id", "text"), scratch), scratch)
    return judged.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, also where ids repeat or are NULL."""
    scratch = Scratch(docs.sparkSession, "distinct-texts")
    rows = number_rows(docs, scratch)
    return without_rows(rows, _judged(rows, scratch).where("row <> keep_row"), scratch)
