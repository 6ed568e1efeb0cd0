from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthfold.llm import queries
from monthfold.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    edge_case_docs,
    read_docs,
    text,
)

DOCS = (
    edge_case_docs()
    + [(doc_id, text(doc_id, 3)) for doc_id in range(1, 200)]
    + [(7, "copy")] * 100
)


def expected_shard_positions(num_rows: int, num_shards: int):
    return to_multiset(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@given(st.integers(0, 600), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == indices.tolist()
    )


def test_permutation_is_uncorrelated_and_depends_on_seed():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_permutation_handles_huge_ranges_without_a_lookup_table():
    permutation = FeistelPermutation(2**62 + 1)
    indices = [0, 12345, 2**62]
    assert permutation.backward(permutation.forward(indices)).tolist() == indices
    with pytest.raises(ValueError, match="only the numbers"):
        permutation.forward([-1])


def test_shard_positions_are_contiguous_invertible_and_independent_of_partitioning(
    spark,
):
    assignments = assign_shards(create_documents_df(spark, DOCS), 7, seed=3).collect()
    assert to_multiset(row[:-3] for row in assignments) == to_multiset(
        (*doc, *CONFLICTING_COLUMNS) for doc in DOCS
    )
    assert to_multiset(
        (row.shard, row.slot) for row in assignments
    ) == expected_shard_positions(len(DOCS), 7)
    row_numbers = FeistelPermutation(len(DOCS), 3).backward(
        [row.slot * 7 + row.shard for row in assignments]
    )
    assert row_numbers.tolist() == [row.row_number for row in assignments]

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert to_multiset(
            assign_shards(
                create_documents_df(spark, DOCS[::-1], partitions=5), 7, seed=3
            )
        ) == to_multiset(assignments)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_written_shards_are_sorted_by_slot_and_replace_conflicting_columns(
    spark, tmp_path
):
    docs_df = spark.range(50).selectExpr(
        "id AS doc_id", "'old' AS shard", "'old' AS slot"
    )
    write_shards(
        assign_shards(docs_df, 3, order_by=["doc_id"]), str(tmp_path / "shards")
    )
    for shard, num_rows in enumerate([17, 17, 16]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(num_rows))


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []


def test_query_assigns_every_document_to_a_shard(spark, data_root):
    docs = [
        (doc_id, body.encode()) for doc_id, body in read_docs(data_root / "sf0.001")
    ]
    assignments_df = queries.shard_assignments(spark, str(data_root / "sf0.001"))
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in docs
    ]
    assert to_multiset(
        assignments_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == to_multiset(expected)
    assert to_multiset(assignments_df, "shard", "slot") == expected_shard_positions(
        len(docs), 40
    )
