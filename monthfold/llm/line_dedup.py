"""Remove boilerplate by deduplicating long lines shared by many documents, using only built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import let
from monthfold.llm.documents import (
    KEY_COLUMNS,
    WHITE_SPACE,
    join_with_bloom_filter,
    select_keyed_text,
    scratch_tables,
    wrap_rows,
)
from monthfold.operators.joins import join_skewed
from monthfold.sources.folders import materialize


def remove_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents, keeping them only in the one with the largest id.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII whitespace and
    lowercasing A to Z. Lines shorter than ``min_length`` code points after trimming are always kept.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` (before removal) and ``n_dropped``.
    A null or empty text counts as one empty line and is unchanged. Documents are counted by distinct ``doc_id``:
    rows that share an id count once, and all keep a line if that id is the largest. Rows with a null id are not
    counted but still have common lines removed. Other columns are ignored, and empty input produces an empty result.
    """
    joined = join_with_bloom_filter(
        wrap_rows(docs.select("doc_id", "text")),
        _find_lines_to_drop(docs, min_documents, min_length),
    )
    newline_count = F.octet_length("row.text") - F.octet_length(
        F.replace("row.text", F.lit("\n"))
    )
    return joined.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        (F.coalesce(newline_count, F.lit(0)).cast("long") + 1).alias("n_lines"),
        F.coalesce(F.array_size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Clean ``text`` as in :func:`remove_common_lines`, preserving all rows and columns."""
    joined = join_with_bloom_filter(
        wrap_rows(docs), _find_lines_to_drop(docs, min_documents, min_length)
    )
    return joined.select(
        F.col("row").withField("text", _remaining_text()).alias("row")
    ).select("row.*")


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of the lines to drop for each affected document."""
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(docs, min_length))
        by_line_hash = (
            lines.select("line_hash", "doc_id").distinct().groupBy("line_hash")
        )
        doc_frequencies = by_line_hash.agg(
            F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        common_lines = store(
            doc_frequencies.filter(F.col("documents") >= min_documents).drop(
                "documents"
            )
        )
        matched = join_skewed(
            lines,
            common_lines,
            "line_hash",
            spread_by=KEY_COLUMNS,
            lookup_rows=common_lines.count(),
        )
        lines_to_drop = matched.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        return materialize(
            lines_to_drop.groupBy(KEY_COLUMNS).agg(
                F.collect_set("position").alias("positions")
            )
        )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_text(docs).select(
        "doc_id",
        *KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(
        F.md5(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    )
    return lines.filter(F.length(trimmed) >= min_length).select(
        "doc_id", *KEY_COLUMNS, "position", line_hash.alias("line_hash")
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "positions"
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(F.isnull("positions"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), join_remaining_lines)
    )
