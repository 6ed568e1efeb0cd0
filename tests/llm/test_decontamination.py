from __future__ import annotations

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthfold.llm import decontamination, queries
from monthfold.llm.decontamination import drop_contaminated, flag_contaminated
from monthfold.llm.tiling import greedy_string_tiling
from monthfold.operators import joins
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    edge_case_docs,
    random_words,
    read_docs,
    text,
)

TOKENS = st.lists(st.integers(-1, 1), max_size=30)
ITEM_WORDS = random_words("item", 40)
# Synthetic benchmark items for the tests.
BENCHMARK_ITEMS = [
    (1, " ".join(ITEM_WORDS)),
    (2, " ".join(ITEM_WORDS)),
    (3, None),
    (4, "too short"),
    (None, text("shared", 60)),
]


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_tiles(pattern, target, min_match):
    pattern, target, tiles = list(pattern), list(target), []

    def match_length(pattern_pos, target_pos):
        pairs = zip(
            pattern[pattern_pos:], target[target_pos : target_pos + len(pattern)]
        )
        return len(
            list(
                itertools.takewhile(lambda pair: pair[0] == pair[1] is not None, pairs)
            )
        )

    while True:
        starts = (
            (pattern_pos, target_pos)
            for pattern_pos, a in enumerate(pattern)
            for target_pos, b in enumerate(target)
            if a == b
        )
        pattern_pos, target_pos = max(
            starts, key=lambda start: match_length(*start), default=(0, 0)
        )
        if (size := match_length(pattern_pos, target_pos)) < min_match:
            return tiles
        tiles.append((pattern_pos, target_pos, size))
        pattern[pattern_pos : pattern_pos + size] = target[
            target_pos : target_pos + size
        ] = [None] * size


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(pattern, target, min_match):
    assert greedy_string_tiling(pattern, target, min_match) == brute_force_tiles(
        pattern, target, min_match
    )


def test_flags_reordered_and_reformatted_items_and_reports_tiles(spark):
    docs = [
        (1, " ".join(["x", *ITEM_WORDS[25:], "y", "z", *ITEM_WORDS[:25]])),
        (2, ",\n".join(ITEM_WORDS[:20]).replace("k", "K")),
        (3, " ".join(ITEM_WORDS[:19] * 3)),
        (
            4,
            " x ".join(
                " ".join(ITEM_WORDS[start : start + 3]) for start in range(0, 40, 3)
            ),
        ),
    ]
    assert to_multiset(
        flag_contaminated(
            create_documents_df(spark, docs),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    ) == to_multiset(
        [
            (1, True, 1, 1, 1.0, [(0, 18, 25), (25, 1, 15)]),
            (2, True, 1, 1, 0.5, [(0, 0, 20)]),
            (3, False, 0, None, None, None),
            (4, False, 0, None, None, None),
        ]
    )


def test_flags_long_contiguous_match_regardless_of_item_length(spark):
    item = random_words("essay", 200)
    docs = create_documents_df(
        spark, [(1, " ".join(item[50:70])), (2, " ".join(item[50:69] + item[100:119]))]
    )
    flagged = flag_contaminated(docs, create_benchmark_df(spark, [(1, " ".join(item))]))
    assert to_multiset(flagged, "doc_id", "coverage") == to_multiset(
        [(1, 0.1), (2, None)]
    )


@pytest.mark.parametrize(
    "large", [False, True], ids=["small benchmark", "beyond filter and broadcast"]
)
def test_candidate_filters_have_no_false_negatives(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    items = [random_words("template", 7) + random_words(i, 4 + i) for i in range(22)]

    def sample_fragment():
        item = rng.choice(items)
        start = rng.choice([0, rng.randrange(len(item))])
        return item[start : start + rng.randrange(14)] + random_words(rng.random(), 1)

    doc_words = [
        [word for _ in range(3) for word in sample_fragment()] for _ in range(80)
    ]
    expected = [
        sum(
            2 * sum(size for *_, size in brute_force_tiles(item, words, 4)) >= len(item)
            for item in items
        )
        for words in doc_words
    ]
    docs, benchmark_items = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (doc_words, items)
    )
    flagged = flag_contaminated(
        create_documents_df(spark, docs), create_benchmark_df(spark, benchmark_items)
    )
    assert to_multiset(flagged, "doc_id", "n_items") == to_multiset(enumerate(expected))
    assert len(set(expected)) > 3


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [
        (f"question {i:04d}", text(i, 30))
        for i in range(3 * decontamination.ITEMS_PER_ROW + 1)
    ]
    docs = create_documents_df(
        spark,
        [
            (1, "\n".join(body for _, body in reversed(items))),
            (2, items[7][1]),
            (3, "clean"),
        ],
    )
    flagged = flag_contaminated(
        docs, spark.createDataFrame(items, "item_id string, text string")
    )
    assert to_multiset(flagged, "doc_id", "n_items", "item_id", "tiles") == to_multiset(
        [
            (1, len(items), "question 0000", [(0, 30 * (len(items) - 1), 30)]),
            (2, 1, "question 0007", [(0, 0, 30)]),
            (3, 0, None, None),
        ]
    )


def test_drop_contaminated_handles_edge_cases_and_preserves_columns(spark):
    expected = [
        (*doc, *CONFLICTING_COLUMNS)
        for doc in edge_case_docs()
        if text("shared", 60) not in (doc[1] or "")
    ]
    assert to_multiset(
        drop_contaminated(
            create_documents_df(spark, edge_case_docs()),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    ) == to_multiset(expected)


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        create_documents_df(spark, BENCHMARK_ITEMS), create_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    def normalize_text(body: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", body.lower()))

    data_dir = data_root / "sf0.01"
    items = [
        normalize_text(body)
        for body in pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    ]
    normalized_docs = [
        (doc_id, normalize_text(body)) for doc_id, body in read_docs(data_dir)
    ]
    expected = to_multiset(
        (doc_id, any(item in body for item in items))
        for doc_id, body in normalized_docs
    )
    assert (
        to_multiset(
            queries.benchmark_contamination(spark, str(data_dir)),
            "doc_id",
            "contaminated",
        )
        == expected
    )
    assert any(contaminated for _, contaminated in expected)
