"""Deduplication of passages that appear in an earlier document, using difference-cover anchors.

A difference cover modulo ``v`` is a set of residues whose differences take every value modulo ``v``. Any two
copies of a passage therefore reach cover positions at the same offset within ``v`` words, wherever they start.
Hashing ``window - v + 1`` words only at cover positions thus gives any two copies of a window a matching anchor
at the same offset. Only repeated anchors are extended, left and right, to the full windows that contain them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.documents import (
    KEY_COLUMNS,
    join_with_bloom_filter,
    select_keyed_text,
    scratch_tables,
    count_text_bytes,
)
from monthfold.llm.repeats import (
    bucket_count,
    find_repeats,
    build_occurrences,
    occurs_in_earlier_document,
    occurs_twice,
)
from monthfold.llm.words import (
    SPANS_TYPE,
    binary_array,
    coverage_mask,
    flatten_lists,
    list_array,
    mask_to_spans,
    counts_to_offsets,
    split_words,
    slice_by_text_bytes,
    hash_windows,
)
from monthfold.sources.folders import materialize

# Perfect difference sets (minimum-size covers), keyed by period.
PERFECT_COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period``.

    Uses a perfect cover if one is known, otherwise the residues up to ``ceil(sqrt(period))`` and its multiples.
    """
    step = math.isqrt(period - 1) + 1
    residues = {
        value % period for value in (*range(step), *range(0, period + step, step))
    }
    return PERFECT_COVERS.get(period, tuple(sorted(residues)))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using a 96-bit fingerprint of the
    window. All windows are matched against the original input. ``period`` does not affect the result: a longer
    period gives fewer but shorter anchors, which match by chance more often.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by single spaces),
    ``n_words``, ``n_removed`` and ``spans`` (the removed half-open ranges of word positions). Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are ignored, and empty input produces an empty result.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window")
    keyed_docs = select_keyed_text(docs)
    texts = keyed_docs.filter(F.col("doc_id").isNotNull()).drop("doc_id")
    num_buckets = bucket_count(count_text_bytes(texts))
    with scratch_tables(docs.sparkSession) as materialize_temp:
        anchors = find_repeats(
            texts,
            partial(_scan_anchors, window=window, period=period),
            occurs_twice,
            num_buckets,
        )
        candidates = join_with_bloom_filter(
            texts, materialize_temp(_collect_positions_by_document(anchors)), "inner"
        )
        extend = partial(_extend_anchors, window=window, period=period)
        repeats = materialize(
            _collect_positions_by_document(
                find_repeats(
                    candidates, extend, occurs_in_earlier_document, num_buckets
                )
            )
        )
    schema = (
        f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_TYPE}"
    )
    return join_with_bloom_filter(keyed_docs, repeats).mapInArrow(
        partial(_remove_passages, window=window), schema
    )


def _collect_positions_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(KEY_COLUMNS).agg(
        F.collect_set("position").alias("positions")
    )


def _scan_anchors(batch: pa.RecordBatch, window: int, period: int) -> np.ndarray:
    words = split_words(batch["text"])
    anchor_width = window - period + 1
    row_indices, positions = words.windows(anchor_width)
    in_cover = np.isin(np.arange(period), difference_cover(period))[positions % period]
    row_indices = row_indices[in_cover]
    positions = positions[in_cover]
    return build_occurrences(
        batch,
        row_indices,
        positions,
        hash_windows(
            words.hashes(), words.bounds[row_indices] + positions, anchor_width
        ),
    )


def _extend_anchors(batch: pa.RecordBatch, window: int, period: int) -> np.ndarray:
    """Return occurrence records for the windows that contain a repeated anchor listed in ``positions``."""
    words = split_words(batch["text"])
    anchors, anchor_rows = flatten_lists(batch["positions"])
    anchors = words.bounds[anchor_rows] + anchors.to_numpy()
    near_anchor = coverage_mask(
        len(words.starts),
        np.maximum(anchors - period + 1, words.bounds[anchor_rows]),
        anchors + 1,
    )
    row_indices, positions = words.windows(window)
    is_candidate = near_anchor[words.bounds[row_indices] + positions]
    row_indices, positions, hashes = (
        row_indices[is_candidate],
        positions[is_candidate],
        words.hashes(),
    )
    window_hashes = (
        hash_windows(hashes, words.bounds[row_indices] + positions, window, lane)
        for lane in (0, 1)
    )
    return build_occurrences(batch, row_indices, positions, *window_hashes)


def _remove_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        words = split_words(batch["text"])
        positions, row_indices = flatten_lists(batch["positions"])
        starts = words.bounds[row_indices] + positions.to_numpy()
        is_removed = coverage_mask(len(words.starts), starts, starts + window)
        words_and_separators = binary_array(
            words.data, np.append(0, np.column_stack([words.starts, words.ends]))
        )
        kept_bounds = counts_to_offsets(~is_removed)[words.bounds]
        kept_words = list_array(
            words_and_separators.take(2 * np.flatnonzero(~is_removed) + 1), kept_bounds
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(kept_words, b" ").view(pa.string()),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_bounds),
                "spans": mask_to_spans(is_removed, words.bounds),
            }
        )
