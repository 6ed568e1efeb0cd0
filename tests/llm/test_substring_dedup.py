from __future__ import annotations

import random
import re

import pytest

from monthfold.llm import queries
from monthfold.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    to_multiset,
    create_documents_df,
    edge_case_docs,
    random_words,
    contiguous_ranges,
)


def brute_force(docs, window):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in docs
    ]

    def get_windows(doc_id, words):
        num_windows = 0 if doc_id is None else len(words) - window + 1
        return [
            (start, tuple(words[start : start + window]))
            for start in range(num_windows)
        ]

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for _, passage in get_windows(doc_id, words):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            start
            for start, passage in get_windows(doc_id, words)
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(
            removed_positions
        ), contiguous_ranges(removed_positions)


def test_difference_cover_generates_every_residue():
    for period in range(1, 80):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(difference_cover(7)) == 3


def test_finds_passages_at_every_offset_pair_and_in_edge_case_rows(
    spark, small_buckets
):
    docs = edge_case_docs()
    for case in range(7 * 7 * 3):
        passage = random_words(f"passage {case}", 12 + case // 49)
        for copy_index, offset in enumerate([case % 7, case // 7 % 7]):
            words = (
                [f"before{case}.{copy_index}"] * offset
                + passage
                + [f"after{case}.{copy_index}"] * (case % 2)
            )
            docs.append((1000 + 2 * case + copy_index, " \n"[copy_index].join(words)))
    expected = to_multiset(brute_force(docs, 13))
    assert (
        to_multiset(remove_repeated_passages(create_documents_df(spark, docs)))
        == expected
    )
    assert sum(row[3] in (13, 14) for row in expected) == 98


@pytest.mark.parametrize(("window", "period"), [(13, 13), (9, 4)])
def test_result_is_independent_of_period_on_repetitive_texts(
    spark, small_buckets, window, period
):
    rng = random.Random(window)
    docs = [
        (rng.randrange(40), " ".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(50)
    ]
    assert to_multiset(
        remove_repeated_passages(create_documents_df(spark, docs), window, period)
    ) == to_multiset(brute_force(docs, window))


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_rejects_period_larger_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(create_documents_df(spark, []), window=5, period=6)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        queries.repeated_passages(spark, str(data_dir)),
        queries.REPEATED_PASSAGES_SQL,
        data_dir,
    )
