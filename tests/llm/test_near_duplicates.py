from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthfold.llm import queries
from monthfold.llm.alignment import has_alignment, count_banded_matches
from monthfold.llm.components import connected_components
from monthfold.llm.documents import scratch_tables
from monthfold.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from monthfold.llm.order_minhash import OrderMinHash
from tests.costs import costs
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    edge_case_docs,
    random_words,
    read_docs,
    text,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=60)


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for i, right_symbol in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_symbol == right_symbol
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def brute_force(docs):
    """Yield each document's ID and cluster ID using exhaustive pairwise comparison."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (body or "").lower()) for _, body in docs]
    shingles = [
        [hash(tuple(doc_words[i : i + 5])) for i in range(len(doc_words) - 4)]
        for doc_words in words
    ]
    counts, cluster_labels = [Counter(doc_shingles) for doc_shingles in shingles], list(
        range(len(docs))
    )

    def is_near_duplicate(a, b):
        total = len(shingles[a]) + len(shingles[b])
        is_candidate = 0 < 4 * total <= 9 * min(len(shingles[a]), len(shingles[b]))
        is_candidate = is_candidate and 4 * total <= 9 * (counts[a] & counts[b]).total()
        return (
            words[a] == words[b]
            or is_candidate
            and 4 * total <= 9 * lcs_length(shingles[a], shingles[b])
        )

    for a, b in itertools.combinations(range(len(docs)), 2):
        if cluster_labels[a] != cluster_labels[b] and is_near_duplicate(a, b):
            cluster_labels = [
                cluster_labels[a] if label == cluster_labels[b] else label
                for label in cluster_labels
            ]
    for (doc_id, _), label in zip(docs, cluster_labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(docs, cluster_labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, min(member_ids, default=None)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng.random(), rng.randint(0, 1)
        )
    return words


def near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate variants above and below the similarity threshold, a chain of edits, and texts that share a passage."""
    rng = random.Random(0)
    chain = [random_words("chain", 90)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    variants = [
        apply_random_edits(random_words("cloud", 70), rng.randrange(4), rng)
        for _ in range(120)
    ]
    overlapping = [
        random_words("passage", 60) + random_words(seed, rng.randrange(3, 40))
        for seed in range(60)
    ]
    texts = [" ".join(words) for words in chain + variants + overlapping]
    rng.shuffle(texts)
    return list(enumerate(texts, start=1))


@given(SEQUENCES, SEQUENCES, st.integers(0, 5))
def test_banded_alignment_finds_the_longest_common_subsequence(left, right, slack):
    expected_length = lcs_length(left, right)
    arrays = (np.array(left, np.uint64), np.array(right, np.uint64))
    assert count_banded_matches(*arrays, slack) <= expected_length
    assert has_alignment(*arrays, expected_length) and not has_alignment(
        *arrays, expected_length + 1
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = random_words("sketch", 2000)
    texts = [words, words[:1800], words[1000:] + words[:1000], words * 2]
    key_columns = dict.fromkeys(["doc_id", "key_id", "key_hash"], [0] * len(texts))
    batch = pa.record_batch(
        key_columns | {"text": [" ".join(doc_words) for doc_words in texts]}
    )
    sketches = np.array(
        next(OrderMinHash(entries=2000).sketch_rows([batch]))["sketch"].to_pylist()
    )
    assert (sketches[1:] == sketches[0]).mean(axis=1) == pytest.approx(
        [0.81, 0.5, 0.25], abs=0.04
    )


@pytest.mark.parametrize(
    "block_shingles", [250_000, 4_000], ids=["whole cells", "cut cells"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    docs = near_duplicate_docs() + edge_case_docs()
    expected = to_multiset(brute_force(docs))
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, docs), block_shingles=block_shingles
    )
    assert to_multiset(clusters_df, "doc_id", "class_id") == expected
    assert 40 < len({class_id for _, class_id in expected}) < 150
    assert clusters_df.filter("NOT is_duplicate AND NOT doc_id <=> class_id").isEmpty()


def test_keeps_one_row_per_cluster_and_treats_reordered_texts_as_distinct(spark):
    words = random_words("order", 5000)
    unique_docs = [
        (1, " ".join(words)),
        (3, " ".join(words[2500:] + words[:2500])),
        (4, "hi"),
        (4, "ho"),
        (5, None),
    ]
    unique_docs += [(None, text("alone", 20))]
    duplicates = [
        (2, "\n".join(words[400:]).replace("k", "K")),
        (4, "hi"),
        (4, "hi"),
        (None, "HI"),
        (6, " "),
        unique_docs[-1],
    ]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, duplicates + unique_docs))
    ) == to_multiset((*doc, *CONFLICTING_COLUMNS) for doc in unique_docs)


@pytest.fixture
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins to simulate a corpus where every table is large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_candidate_texts_are_shuffled_and_at_most_twice(
    spark, tmp_path, no_automatic_broadcasts
):
    # Use long random hex words so that the texts dominate the shuffle size and do not compress.
    rng = random.Random(0)
    large_texts = [
        " ".join(rng.randbytes(500).hex() for _ in range(100)) for _ in range(40)
    ]
    paired_docs = list(
        enumerate(
            (body + suffix for body in large_texts[:10] for suffix in ("", " more")),
            start=100,
        )
    )
    unique_docs = list(enumerate(large_texts[10:], start=200))
    split_cell_docs = [
        (doc_id, f"{text('family', 70)} {doc_id}") for doc_id in range(20)
    ]
    small_docs = [
        *split_cell_docs,
        *split_cell_docs[:3],
        (None, split_cell_docs[0][1]),
        (1, text("same id", 70)),
        (50, None),
        (None, ""),
    ]
    create_documents_df(spark, paired_docs + unique_docs + small_docs).write.parquet(
        docs_path := str(tmp_path / "documents")
    )
    with costs(spark) as metrics:
        clusters_df = cluster_near_duplicates(
            spark.read.parquet(docs_path), block_shingles=4_000
        )
    expected = [(doc_id, doc_id // 2 * 2) for doc_id, _ in paired_docs] + [
        (doc_id, doc_id) for doc_id, _ in unique_docs
    ]
    assert to_multiset(clusters_df, "doc_id", "class_id") == to_multiset(
        [*expected, *brute_force(small_docs)]
    )
    assert metrics["shuffleWriteBytes"] < 3 * sum(len(body) for _, body in paired_docs)


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (300, 300),
    ]
    with scratch_tables(spark) as store:
        actual = to_multiset(
            connected_components(
                spark.createDataFrame(edges, "node long, root long"), store
            )
        )
    assert actual == to_multiset(
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in [*range(101, 130), 200]]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    clusters_df = queries.near_duplicates(spark, str(data_root / "sf0.001"))
    assert to_multiset(clusters_df, "doc_id", "class_id") == to_multiset(
        brute_force(read_docs(data_root / "sf0.001"))
    )
