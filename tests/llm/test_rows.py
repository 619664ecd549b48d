"""Rows that repeat ids or have none, and columns whose names the operators use themselves."""

import pytest

from pnlcast.llm import decontamination, exact_dedup, license_scan, near_dedup, personal_data, quality, row_numbers
from pnlcast.llm.scratch import Scratch

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen"


def made(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def rows_of(frame, *columns):
    return sorted((tuple(row) for row in frame.select(*columns).collect()), key=repr)


def test_stored_rows_are_numbered_in_place(spark, scratch):
    spark.range(0, 1000, 1, 7).selectExpr("id % 10 as doc_id", "cast(id as string) as text", "id as row").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    run = Scratch(spark, "test-rows")
    first = {row.text: row.doc_id for row in row_numbers.row_texts(row_numbers.number_rows(docs, run)).collect()}
    assert len(set(first.values())) == 1000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # read in other pieces
    try:
        again = row_numbers.number_rows(docs.select("doc_id", "text"), Scratch(spark, "test-rows"))
        assert {row.text: row.doc_id for row in row_numbers.row_texts(again).collect()} == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_exact_duplicates_judge_each_row(spark):
    docs = made(spark, [(3, "same text"), (5, "same  text"), (5, "other text"), (None, "same text"), (None, "alone"), (None, "alone"), (7, None), (8, "")])
    found = rows_of(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept")
    assert found == sorted([(3, 3, 3, True), (5, 3, 3, False), (5, 5, 1, True), (None, 3, 3, False), (None, None, 2, True), (None, None, 2, False), (7, 7, 2, True), (8, 7, 2, False)], key=repr)
    assert rows_of(exact_dedup.drop_exact_duplicates(docs), "doc_id", "text") == sorted([(3, "same text"), (5, "other text"), (None, "alone"), (7, None)], key=repr)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES_TOGETHER", 3)
    found = exact_dedup.exact_duplicates(made(spark, [(i, "copy") for i in range(50)])).collect()
    assert {(row.keep_id, row.group_size) for row in found} == {(0, 50)} and sum(row.kept for row in found) == 1


def test_license_scan_judges_each_row(spark):
    text = "Used under the MIT License here"
    found = rows_of(license_scan.scan_licenses(made(spark, [(1, text), (1, text), (None, text), (1, "nothing")])), "doc_id", "n_base", "base_labels")
    assert found == sorted([(1, 1, "mit"), (1, 1, "mit"), (None, 1, "mit"), (1, 0, "")], key=repr)


def test_personal_data_judges_each_row(spark):
    secret = 'api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0f9e8d7c6"'  # made up for the test
    found = personal_data.personal_data(made(spark, [(500, secret), (500, "short"), (None, "mail a@b.org")])).collect()
    assert len(found) == 3 and [row.spans for row in found if row.n_email == 1] == ["email:5:12"]
    assert all(int(span.split(":")[2]) <= len(secret) for row in found for span in row.spans.split(",") if span)
    assert sum(row.spans == "" for row in found) >= 1


def test_decontamination_judges_each_row(spark):
    items = spark.createDataFrame([("i", ITEM)], "item_id string, text string")
    docs = made(spark, [(1, ITEM), (1, "a clean text"), (None, f"x {ITEM}")])
    found = rows_of(decontamination.contamination(docs, items), "doc_id", "n_words", "n_hit", "contaminated")
    assert found == sorted([(1, 13, 13, True), (1, 3, 0, False), (None, 14, 13, True)], key=repr)
    assert rows_of(decontamination.drop_contaminated(docs, items), "doc_id", "text") == [(1, "a clean text")]


def test_near_duplicates_keep_one_row(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = made(spark, [(4, text), (4, text), (None, text + " end"), (9, "something else entirely in here")])
    assert rows_of(near_dedup.drop_near_duplicates(docs), "doc_id") == [(4,), (9,)]


@pytest.mark.parametrize("name", ["keep_id", "label", "row", "digest", "n"])
def test_columns_may_have_any_name(spark, name):
    docs = spark.createDataFrame([(i, f"text {i % 3}", "x") for i in range(6)], f"doc_id long, text string, {name} string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    assert exact_dedup.exact_duplicates(docs).count() == 6
    assert quality.score_documents(docs, labels).count() == 6
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
