from __future__ import annotations

from collections import defaultdict

import pytest

from monthfold.llm import queries
from monthfold.llm.line_dedup import drop_common_lines, remove_common_lines
from monthfold.operators import joins
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    edge_case_docs,
    text,
)

FOOTER = "Subscribe to our Newsletter for more: É!"
RARE, SHORT = "r" * 50, "é" * 39


def brute_force(docs):
    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, body in docs:
        for line in (body or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    canonical_doc_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(doc_ids) >= 5
    }
    for doc_id, body in docs:
        lines = (body or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, body and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


DOCS = [
    (1, f"{FOOTER}\nown\n\n{FOOTER}\n{RARE}\n{SHORT}\n"),
    (2, f"\t {FOOTER.upper()} \r\n{RARE}\n{SHORT}"),
    (3, f"{FOOTER}\n{RARE}\n{SHORT}"),
    (3, f"{FOOTER}\n{RARE}\n{SHORT}"),
    (3, f"other\n{RARE}\n{FOOTER}"),
    (4, f"{SHORT}\n{RARE}\n{FOOTER}"),
    (5, f"{FOOTER}\n{SHORT}\n{FOOTER}"),
    (6, FOOTER.lower()),
    (None, f"{FOOTER}\n{RARE}"),
    *((doc_id, text("shared", 60)) for doc_id in (7, 8)),
    *edge_case_docs(),
]


@pytest.mark.parametrize("broadcast_rows", [50_000, 0], ids=["broadcast", "salted"])
def test_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    actual = to_multiset(remove_common_lines(create_documents_df(spark, DOCS)))
    assert actual == to_multiset(brute_force(DOCS))
    assert (
        actual[1, f"own\n\n{RARE}\n{SHORT}\n", 7, 2]
        == actual[5, DOCS[6][1], 3, 0]
        == actual[7, "", 1, 1]
        == 1
    )


def test_drop_common_lines_preserves_columns_and_avoids_python_udfs(spark):
    docs = create_documents_df(spark, DOCS)
    cleaned = drop_common_lines(docs)
    assert cleaned.columns == docs.columns
    assert to_multiset(cleaned) == to_multiset(
        (*row[:2], *CONFLICTING_COLUMNS) for row in brute_force(DOCS)
    )
    assert "Python" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert remove_common_lines(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.common_lines(spark, str(data_dir)), queries.COMMON_LINES_SQL, data_dir
    )
