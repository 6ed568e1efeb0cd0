"""Filter low-quality documents with two fixed rules and a learned decision list.

Text is processed using only built-in Spark functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.decision_list import DecisionList, learn_decision_list
from monthfold.llm.documents import sample_labelled_docs, text_or_empty
from monthfold.llm.text_statistics import text_counts, text_features

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that identify documents whose ``label`` is 0, among those that pass the fixed rules.

    Spark computes features for a sample of at most ``max_rows`` labelled documents, and only numeric values are
    collected to the driver. Each rule must reject with a precision of at least ``min_precision``. Unless both
    classes are present, the decision list is empty and rejects nothing.
    """
    sample = _apply_quality_rules(
        sample_labelled_docs(docs, labels, label, max_rows), DecisionList()
    ).filter("NOT base_failed")
    features = text_features(F.col("counts"))
    rows = sorted(
        sample.select(
            F.xxhash64("row.doc_id"), "row.label", *features.values()
        ).collect()
    )
    columns = (
        np.array([tuple(row) for row in rows], float)
        .reshape(len(rows), len(features) + 2)
        .T
    )
    return learn_decision_list(
        dict(zip(features, columns[2:])), columns[1] == 0, min_precision
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``rejected_by`` and ``kept`` for each input row.

    ``base_failed`` flags texts with fewer than ten words, including null and empty texts, and texts with more
    than 20% of their words in repeats. ``rejected_by`` is the first matching learned rule, or null. A row is
    ``kept`` if neither applies. Rows are evaluated independently, so null and duplicate ids have no effect. Other
    columns are ignored, and empty input produces an empty result.
    """
    evaluated = _apply_quality_rules(docs.select("doc_id", "text"), rules)
    return evaluated.select(
        "row.doc_id", "counts.*", "base_failed", "rejected_by", "kept"
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Drop the rows that :func:`evaluate_quality` rejects, preserving all columns."""
    return _apply_quality_rules(docs, rules).filter("kept").select("row.*")


def _apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    # The generator blocks predicate pushdown, which would recompute all counts for each reference to one.
    counts = F.inline(F.array(F.struct(text_counts(text_or_empty()).alias("counts"))))
    word_count = F.col("counts.n_words")
    repeat_word_count = F.col("counts.n_repeat_words")
    rule_columns = {
        "base_failed": (word_count < MIN_WORDS)
        | (100 * repeat_word_count > MAX_REPEAT_PERCENT * word_count),
        "rejected_by": rules.first_match(text_features(F.col("counts"))),
    }
    evaluated = docs.select(F.struct("*").alias("row"), counts).withColumns(
        rule_columns
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
