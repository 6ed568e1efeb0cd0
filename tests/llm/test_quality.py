from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from monthfold.llm import queries
from monthfold.llm.decision_list import Condition, DecisionList, learn_decision_list
from monthfold.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from monthfold.sources.files import read_source
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    edge_case_docs,
    random_words,
    read_docs,
    text,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs):
    for doc_id, body in docs:
        words = WORD_PATTERN.findall(body or "")
        lines = [line for line in (body or "").split("\n") if WORD_PATTERN.search(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        n_symbols = len(re.findall(r"[#*$%&|<>]", body or ""))
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, base_failed


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "#<😀> ", " "]
    docs = edge_case_docs() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(120)
    ]
    docs += [
        (
            200,
            " ".join(
                random_words(1, 5) + random_words(2, filler_count) + random_words(1, 5)
            ),
        )
        for filler_count in (39, 40)
    ]
    evaluated_df = evaluate_quality(create_documents_df(spark, docs), DecisionList())
    assert to_multiset(evaluated_df, *BASE_COLUMNS, "kept") == to_multiset(
        (*row, not row[-1]) for row in brute_force(docs)
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("x", "y", "z", "noise")}
    true_labels = (features["x"] > 0.8) | (features["y"] <= 0.3) & (features["z"] > 0.6)
    rules = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03)).rules
    actual = [
        {
            (condition.feature, condition.above, round(condition.threshold, 1))
            for condition in rule
        }
        for rule in rules
    ]
    assert actual == [{("x", True, 0.8)}, {("y", False, 0.3), ("z", True, 0.6)}]


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(0)
    features = {"x": rng.random(2000), "constant": np.zeros(2000)}
    for target in (rng.random(2000) < 0.2, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_decision_list(features, target) == DecisionList()


def test_first_matching_rule_is_reported_and_applied(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    too_long = Condition("n_words", True, 20.0)
    rules = DecisionList(((mostly_uppercase, too_long), (too_long,)))
    docs_df = create_documents_df(
        spark,
        [
            (1, text(1, 30).upper()),
            (2, text(2, 30)),
            (3, text(3, 15).upper()),
            (4, None),
        ],
    )
    expected_reasons = {
        1: "capital_share > 0.5 AND n_words > 20.0",
        2: "n_words > 20.0",
        3: None,
        4: None,
    }
    assert to_multiset(
        evaluate_quality(docs_df, rules), "doc_id", "rejected_by"
    ) == to_multiset(expected_reasons.items())
    filtered_df = drop_low_quality(docs_df, rules)
    assert to_multiset(filtered_df) == to_multiset(
        [(3, text(3, 15).upper(), *CONFLICTING_COLUMNS)]
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


def test_learned_rules_generalize_to_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_source(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 4 != 0"), max_rows=1500
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    evaluated_df = (
        evaluate_quality(held_out_df, rules)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2, (pass_rates, rules.describe())


def test_repeated_word_rule_keeps_long_texts_with_few_distinct_words(spark):
    repetitive_docs = [
        (doc_id, " ".join(f"{word} {word}" for word in random_words(doc_id, 15)))
        for doc_id in range(30)
    ]
    labeled_docs = repetitive_docs + [
        (doc_id, text(doc_id, 30)) for doc_id in range(30, 60)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= 30)) for doc_id, _ in labeled_docs],
        "doc_id long, quality int",
    )
    docs_df = create_documents_df(
        spark,
        [
            *labeled_docs,
            (60, " ".join(random.Random(0).choices(random_words("few", 900), k=9000))),
        ],
    )
    filtered_df = drop_low_quality(docs_df, learn_quality_rules(docs_df, labels_df))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(30, 61))


def test_learns_no_rules_from_empty_tables_or_invalid_labels(spark):
    labels_df = spark.createDataFrame(
        [(905, None), (None, 0), (906, 0), (906, 1), (0, 7)], "doc_id long, quality int"
    )
    assert (
        learn_quality_rules(create_documents_df(spark, edge_case_docs()), labels_df)
        == DecisionList()
    )
    assert (
        learn_quality_rules(create_documents_df(spark, []), labels_df.limit(0))
        == DecisionList()
    )
    assert evaluate_quality(create_documents_df(spark, []), DecisionList()).count() == 0


def test_query_counts_match_brute_force(spark, data_root):
    results = to_multiset(
        queries.quality_results(spark, str(data_root / "sf0.001")),
        *BASE_COLUMNS,
        "kept",
    )
    assert to_multiset(row[:-1] for row in results) == to_multiset(
        brute_force(read_docs(data_root / "sf0.001"))
    )
    assert not any(base_failed and kept for *_, base_failed, kept in results)
