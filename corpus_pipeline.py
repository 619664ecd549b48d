"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, source_dir) and returns the documents that stay,
with all their columns; the last one returns token counts and fingerprints. Every
row is judged by its own text, also where rows repeat a doc_id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlcast.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from pnlcast.llm.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token count and fingerprints of the ids and the decoded text per document."""
    return bpe.token_fingerprints(docs, bpe.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_distinct_texts),
    ("MinHash near-dedup", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; each result is stored and read again."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, source_dir), f"stage-{number}")
    return docs
