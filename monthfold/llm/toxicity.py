"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013). Its per-coordinate learning rate lets a
rare slur gain weight from a few examples while common words converge, and L1 regularization keeps all but a few
hundred of millions of weights at exactly zero. Features can therefore be hashed to 64 bits to avoid collisions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.documents import (
    select_keyed_text,
    sample_labelled_docs,
    scratch_tables,
    count_text_bytes,
)
from monthfold.llm.words import (
    HASH_MULTIPLIER,
    mix64,
    run_starts,
    split_terms,
    slice_by_text_bytes,
)

# Term offsets that make up each feature: unigrams, bigrams, and bigrams that skip one term.
NGRAM_PATTERNS = ((0,), (0, 1), (0, 2))
# Intercept feature, present in every text.
BIAS = 0
SHARD_TEXT_BYTES = 16 << 20
_PREFILTER_SIZE = 1 << 20

Patterns = Sequence[Sequence[int]]


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 7.0
    l2: float = 0.01
    epochs: int = 5

    def fit(
        self, examples: Sequence[np.ndarray], labels: Sequence[int], num_features: int
    ) -> np.ndarray:
        """Fit weights for ``num_features`` binary features. Each example lists its active feature indices."""
        z = np.zeros(num_features)
        grad_sq_sums = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                active = examples[example_index]
                grad_norms = np.sqrt(grad_sq_sums[active])
                weights = self._weights(z[active], grad_norms)
                gradient = _sigmoid(weights.sum()) - labels[example_index]
                grad_sq_sums[active] = updated_sq_sums = (
                    grad_norms * grad_norms + gradient * gradient
                )
                z[active] += (
                    gradient
                    - (np.sqrt(updated_sq_sums) - grad_norms) / self.alpha * weights
                )
        return self._weights(z, np.sqrt(grad_sq_sums))

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse model holding feature hashes in ascending order and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    patterns: Patterns = NGRAM_PATTERNS


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 50_000,
    max_weights: int = 100_000,
    learner: FtrlLearner = FtrlLearner(),
    patterns: Patterns = NGRAM_PATTERNS,
) -> ToxicityModel:
    """Train a classifier for documents whose ``label`` is 1, using the full text of up to ``max_rows`` examples.

    The sample is hash-partitioned into shards of bounded size, each shard is fitted by one task, and Spark
    averages their weights. The model keeps at most ``max_weights`` weights, those with the largest magnitude.
    It does not depend on the order or partitioning of the input. Without usable labels it has no weights and
    scores every text 0.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        vocabulary, examples = _build_training_examples(shard, patterns)
        weights = learner.fit(examples, shard["label"].to_pylist(), len(vocabulary))
        return pa.table(
            {"feature": vocabulary, "weight": weights * shard.num_rows}
        ).filter(weights != 0)

    with scratch_tables(docs.sparkSession) as store:
        sample = store(sample_labelled_docs(docs, labels, label, max_rows))
        num_shards = max(math.ceil(count_text_bytes(sample) / SHARD_TEXT_BYTES), 1)
        by_shard = sample.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
        ).groupBy("shard")
        shard_weights = by_shard.applyInArrow(fit_shard, "feature long, weight double")
        mean_weights = shard_weights.groupBy("feature").agg(
            (F.sum("weight") / max(sample.count(), 1)).alias("weight")
        )
        rows = sorted(
            mean_weights.orderBy(F.abs("weight").desc(), "feature")
            .limit(max_weights)
            .collect()
        )
    features = np.array([row.feature for row in rows], np.int64)
    weights = np.array([row.weight for row in rows])
    return ToxicityModel(features, weights, patterns)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for every input row.

    The weights are broadcast, so there is no shuffle. Scores depend only on the text, so null and duplicate
    ids have no effect; null and empty texts are scored on the bias alone. Other columns are ignored, and empty
    input gives an empty result.
    """
    texts = select_keyed_text(docs, repair=True).select("doc_id", "text")
    if not len(model.features):
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    patterns = model.patterns

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = broadcast.value
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[vocabulary & (_PREFILTER_SIZE - 1)] = True
        for batch in slice_by_text_bytes(batches):
            rows, features = _extract_features(batch["text"], patterns)
            candidates = np.flatnonzero(prefilter[features & (_PREFILTER_SIZE - 1)])
            rows, feature_indices = _lookup_feature_indices(
                rows[candidates], features[candidates], vocabulary
            )
            margins = np.bincount(rows, weights[feature_indices], batch.num_rows)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
            )

    return texts.mapInArrow(score_batches, "doc_id long, score double")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _extract_features(
    texts: pa.Array, patterns: Patterns
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    terms = split_terms(texts)
    hashes = terms.hashes()
    term_rows = np.repeat(np.arange(len(texts)), terms.counts)
    rows = [np.arange(len(texts))]
    features = [np.full(len(texts), BIAS, np.uint64)]
    for pattern_id, pattern in enumerate(patterns, start=1):
        num_ngrams = max(len(hashes) - pattern[-1], 0)
        ngram_hashes = np.full(num_ngrams, pattern_id, np.uint64)
        for offset in pattern:
            ngram_hashes = (
                ngram_hashes * HASH_MULTIPLIER + hashes[offset : offset + num_ngrams]
            )
        in_same_row = term_rows[:num_ngrams] == term_rows[pattern[-1] :]
        rows.append(term_rows[:num_ngrams][in_same_row])
        features.append(mix64(ngram_hashes[in_same_row]))
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _lookup_feature_indices(
    rows: np.ndarray, features: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, vocabulary index) pairs of in-vocabulary features, sorted by row."""
    feature_indices = np.searchsorted(vocabulary, features).clip(
        max=len(vocabulary) - 1
    )
    pairs = np.sort(
        (rows * len(vocabulary) + feature_indices)[
            vocabulary[feature_indices] == features
        ]
    )
    return np.divmod(pairs[run_starts(pairs)], len(vocabulary))


def _build_training_examples(
    shard: pa.Table, patterns: Patterns
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a shard's vocabulary and each text's feature indices, dropping features seen once to avoid overfitting."""
    slices = list(slice_by_text_bytes(shard.to_batches()))
    occurrences = np.concatenate(
        [[BIAS], *(_extract_features(batch["text"], patterns)[1] for batch in slices)]
    )
    occurrences.sort()
    duplicates = occurrences[~run_starts(occurrences)]
    vocabulary = duplicates[run_starts(duplicates)]
    examples = []
    for batch in slices:
        rows, feature_indices = _lookup_feature_indices(
            *_extract_features(batch["text"], patterns), vocabulary
        )
        examples += np.split(
            feature_indices, np.searchsorted(rows, np.arange(1, batch.num_rows))
        )
    return vocabulary, examples
