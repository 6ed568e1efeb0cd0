from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from monthfold.llm import queries
from monthfold.llm.toxicity import FtrlLearner, score_toxicity, train_toxicity
from tests.llm.samples import to_multiset, create_documents_df, edge_case_docs, text

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults. Every word also occurs in non-toxic phrases, so only bigrams and skip-grams separate the classes.
TOXIC_PHRASES = ["you snarf", "go {} blorp"]
NON_TOXIC_PHRASES = ["snarf you", "blorp {} go"]


def example(doc_id: int) -> tuple[int, str, int]:
    is_toxic = doc_id % 3 == 0
    phrase = (TOXIC_PHRASES if is_toxic else NON_TOXIC_PHRASES)[doc_id % 2].format(
        f"filler{doc_id}"
    )
    return doc_id, f"{text(doc_id, 12)} {phrase} {text(-doc_id, 12)}", int(is_toxic)


def train(spark, partitions=3, **train_kwargs):
    examples = [example(doc_id) for doc_id in range(1, 600)]
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (901, 0),
        (903, None),
        (905, 0),
        (905, 0),
        (906, 0),
        (906, 1),
        (12345, 1),
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in examples] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return train_toxicity(
        create_documents_df(
            spark, [row[:2] for row in examples] + edge_case_docs(), partitions
        ),
        labels_df,
        **train_kwargs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_learner_matches_per_coordinate_ftrl_update():
    rng = random.Random(0)
    learner = FtrlLearner(alpha=0.5, l1=0.7, l2=0.1, epochs=1)
    examples = [sorted(rng.sample(range(8), 3)) for _ in range(60)]
    labels = [int(0 in active_features) for active_features in examples]
    z, n = [0.0] * 9, [0.0] * 9

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.7
            else (math.copysign(0.7, z[i]) - z[i]) / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
        )

    for row in np.random.default_rng(0).permutation(60):
        weights = {i: compute_weight(i) for i in examples[row]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - labels[row]
        for i in weights:
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    assert learner.fit(
        [np.array(active_features) for active_features in examples], labels, 9
    ) == pytest.approx([*map(compute_weight, range(9))])


def test_learns_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out = [example(doc_id) for doc_id in range(1000, 1200)]
    scores = dict(
        score_toxicity(
            create_documents_df(spark, [row[:2] for row in held_out]), model
        ).collect()
    )
    assert [int(scores[doc_id] >= 0.5) for doc_id, _, _ in held_out] == [
        label for _, _, label in held_out
    ]
    assert len(model.features) < 50


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    docs = [*edge_case_docs(), (1, "harmless " * 200_000 + "YOU, Snarf!")]
    scores = score_toxicity(create_documents_df(spark, docs), model).collect()
    assert to_multiset((row.doc_id,) for row in scores) == to_multiset(
        (doc_id,) for doc_id, _ in docs
    )
    assert all(0 <= row.score <= 1 for row in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[900]
        == scores_by_id[901]
        == scores_by_id[902]
        < 0.5
        < scores_by_id[1]
    )


def test_model_is_independent_of_partitioning_and_respects_max_weights(spark, model):
    top_indices = np.sort(np.argsort(-np.abs(model.weights))[:2])
    pruned_model = train(spark, partitions=1, max_weights=2)
    assert pruned_model.features.tolist() == model.features[top_indices].tolist()
    assert pruned_model.weights == pytest.approx(model.weights[top_indices])


def test_model_trained_without_labels_scores_zero(spark):
    empty_model = train_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert to_multiset(
        score_toxicity(create_documents_df(spark, [(1, "you snarf")]), empty_model)
    ) == to_multiset([(1, 0.0)])


def test_empty_table(spark, model):
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    ), confusion_matrix
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    ), confusion_matrix
