from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthfold.llm import queries
from monthfold.llm.suffix_dedup import remove_repeated_bytes, minimizer_mask
from monthfold.llm.suffix_runs import (
    front_code,
    merge_runs,
    iter_run_entries,
    sort_strings,
)
from tests.llm.samples import (
    to_multiset,
    create_documents_df,
    edge_case_docs,
    read_docs,
    contiguous_ranges,
    text,
)

STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=6).map(bytes)


def brute_force(docs, min_length):
    encoded_docs = [(doc_id, (body or "").encode()) for doc_id, body in docs]
    substring_counts = Counter(
        data[start : start + min_length]
        for _, data in encoded_docs
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = True
        yield doc_id, len(data), contiguous_ranges(
            np.flatnonzero(duplicate_mask).tolist()
        ), bytes(np.frombuffer(data, "u1")[~duplicate_mask])


def random_letters(seed, num_bytes):
    """Return a random lowercase string of exactly ``num_bytes`` bytes."""
    return "".join(
        random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=num_bytes)
    )


def front_coding_round_trip(strings):
    matrix = np.array(
        [list(string.ljust(6, b"?")) for string in strings], np.uint8
    ).reshape(len(strings), 6)
    lengths = np.array([len(string) for string in strings], int)
    order, lcp_lengths = sort_strings(matrix, lengths, np.zeros(len(strings), int))
    assert [strings[index] for index in order] == sorted(strings)
    return iter_run_entries(
        front_code(matrix[order], lengths[order], lcp_lengths).tobytes(),
        lengths[order],
        lcp_lengths,
    )


@given(st.lists(st.lists(STRINGS, max_size=8), min_size=1, max_size=9))
def test_loser_tree_merges_front_coded_runs_and_returns_common_prefix_lengths(batches):
    order, lcp_lengths = merge_runs(
        [front_coding_round_trip(strings) for strings in batches]
    )
    concatenated = [string for strings in batches for string in sorted(strings)]
    merged = [concatenated[index] for index in order]
    assert sorted(order) == list(range(len(merged))) and merged == sorted(merged)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 12))
def test_minimizer_mask_marks_sliding_window_minima(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    expected = {
        i
        for window in windows
        for i in window
        if values[i] == min(values[j] for j in window)
    }
    assert (
        set(np.flatnonzero(minimizer_mask(np.array(values, np.uint32), width)))
        == expected
    )


def test_handles_matches_at_length_threshold_and_edge_case_rows(spark, small_buckets):
    docs = edge_case_docs()
    for case in range(90):
        passage = "".join(random.Random(case).choices("abcdefgh", k=199 + case % 3))
        docs += [
            (1000 + case, f"{text(case, case % 7)}<{passage}>"),
            (2000 + case, f"{passage}]{text(-case, case)}"),
        ]
    docs += [
        (3000, text("halves", 60)[:150]),
        (3001, text("halves", 60)[150:]),
        (3002, text("halves", 60)),
    ]
    expected = to_multiset(brute_force(docs, 200))
    assert (
        to_multiset(remove_repeated_bytes(create_documents_df(spark, docs))) == expected
    )
    assert sum(row[1] - len(row[3]) in (200, 201) for row in expected) == 120


def test_skewed_seed_groups_are_split_without_changing_the_result(spark, small_buckets):
    rng = random.Random(1)
    passage = text("common", 16)

    def make_padding():
        return "".join(rng.choices(["-" * 9, "=" * 9], k=rng.randrange(9)))

    docs = [
        (doc_id, make_padding() + passage + make_padding()) for doc_id in range(150)
    ] + [(None, text("copied", 40))] * 20
    expected = to_multiset(brute_force(docs, 200))
    assert (
        to_multiset(
            remove_repeated_bytes(create_documents_df(spark, docs), max_group=3)
        )
        == expected
    )
    assert 10 < sum(bool(row[2]) for row in expected) < 140


@pytest.mark.parametrize("copies", [3, 4, 5])
def test_removes_high_frequency_header_and_footer_from_every_duplicate(spark, copies):
    header = random_letters("header", 170)
    footer = random_letters("footer", 170)
    bodies = [
        f"{marker}{random_letters(marker, 300)}{marker}"
        for marker in "ABCDEFGHIJKLMNOPQRST"
    ] + [random_letters("body", 300)] * copies
    docs = [(doc_id, header + body + footer) for doc_id, body in enumerate(bodies)]
    expected = to_multiset(brute_force(docs, 200))
    assert (
        to_multiset(
            remove_repeated_bytes(
                create_documents_df(spark, docs, partitions=1), max_group=10
            )
        )
        == expected
    )
    assert Counter(row[2] for row in expected) == {(): 20, ((0, 640),): copies}


def test_high_frequency_anchors_in_one_short_text_are_treated_as_distinct(spark):
    docs = list(
        enumerate(
            random_letters(case, 200 + 2 * case)
            for case in range(50)
            for _ in range(2 + case % 4)
        )
    )
    expected = to_multiset(brute_force(docs, 200))
    assert (
        to_multiset(
            remove_repeated_bytes(
                create_documents_df(spark, docs, partitions=1), max_group=1
            )
        )
        == expected
    )
    assert not any(row[3] for row in expected)


@pytest.mark.parametrize("length", [3, 20])
def test_supports_custom_minimum_match_length(spark, length):
    rng = random.Random(length)
    alphabet = "aé" if length > 10 else "abcdefghijklmnopqrstuvwxyz"
    docs = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(70))))
        for doc_id in range(60)
    ]
    assert to_multiset(
        remove_repeated_bytes(create_documents_df(spark, docs), length)
    ) == to_multiset(brute_force(docs, length))


def test_empty_table(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force(
            read_docs(data_root / "sf0.001"), 200
        )
    ]
    assert to_multiset(
        queries.repeated_bytes(spark, str(data_root / "sf0.001"))
    ) == to_multiset(expected)
