from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from monthfold.llm import documents as shared
from monthfold.llm.documents import (
    KEY_COLUMNS,
    join_with_bloom_filter,
    select_keyed_text,
    sample_labelled_docs,
    split_by_bloom_filter,
)
from tests.llm.samples import to_multiset, create_documents_df, edge_case_docs


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    candidate_ids, rejected_ids = (
        {row.id for row in split.collect()}
        for split in split_by_bloom_filter(df, df.filter("id % 10 = 0"), ["id"])
    )
    assert (
        candidate_ids >= set(range(0, 20_000, 10))
        and len(candidate_ids) < 2_300
        and len(candidate_ids) + len(rejected_ids) == 20_000
    )


@pytest.mark.parametrize("words", [1, 0], ids=["crowded filter", "no filter"])
@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_bloom_filter_join_matches_regular_join(spark, monkeypatch, words, how):
    monkeypatch.setattr(shared, "SIEVE_WORDS", words)
    left = spark.range(90).selectExpr("id DIV 2 AS key_id", "7L AS key_hash", "id")
    right = spark.range(30, 60).selectExpr(
        "id AS key_id", "7L AS key_hash", "-id AS finding"
    )
    assert to_multiset(join_with_bloom_filter(left, right, how)) == to_multiset(
        left.join(right, KEY_COLUMNS, how)
    )


def test_keys_are_unique_except_for_duplicate_rows(spark):
    rows = select_keyed_text(create_documents_df(spark, edge_case_docs())).collect()
    assert len({(row.key_id, row.key_hash) for row in rows}) == len(
        {(row.doc_id, row.text) for row in rows}
    )


def test_repair_option_replaces_invalid_utf8(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert select_keyed_text(docs, repair=True).select(F.hex("text")).first() == (
        "61EFBFBD62",
    )


def test_sample_respects_limit_and_excludes_null_or_conflicting_labels(spark):
    labels = [
        (905, 1),
        (905, 1),
        (906, 0),
        (903, 0),
        (903, 1),
        (902, None),
        (None, 1),
        (900, 1),
        (77, 1),
    ]
    docs = create_documents_df(spark, edge_case_docs())
    labels = spark.createDataFrame(labels, "doc_id long, good int")
    assert to_multiset(
        sample_labelled_docs(docs, labels, "good", 9), "doc_id", "label"
    ) == to_multiset([(900, 1), (905, 1), (906, 0)])
    assert sample_labelled_docs(docs, labels, "good", 2).count() == 2
