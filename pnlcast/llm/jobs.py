"""Jobs over a folder of tables: each applies one operator to a whole table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlcast.llm import bpe, decontamination, exact_dedup, language_id, lexical_search, license_scan, near_dedup, personal_data, quality, token_blocks, url_filter, web_archive

#: Sites and sections that are always allowed or blocked.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_block_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents as compact binary blocks and list what the files hold."""
    return token_blocks.token_block_checksums(_table(spark, source_dir, "documents"), bpe.tokenizer_file())


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=2, percent=80)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filter_urls(_table(spark, source_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data in every document, for redaction."""
    return personal_data.personal_data(_table(spark, source_dir, "documents"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document and fingerprint both results."""
    return bpe.token_fingerprints(_table(spark, source_dir, "documents"), bpe.tokenizer_file())


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as indexed WARC files and read them back."""
    return web_archive.archive_pages(_table(spark, source_dir, "pages"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones that are not held out."""
    return quality.score_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word."""
    return decontamination.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best."""
    return lexical_search.ranked_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    return language_id.document_languages(_table(spark, source_dir, "documents"))
