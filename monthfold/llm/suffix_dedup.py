"""Exact substring deduplication using a suffix array built by distributed merge sort.

Sorting all suffixes would shuffle many times the corpus size, so this uses a sparse suffix array that still
finds every match:

1. Every window of ``length`` bytes has an *anchor* (a minimizer): the position with the lowest hash among its
   first ``reach`` positions. Identical windows have the anchor at the same offset, followed by the same *seed*
   of ``length - reach + 1`` bytes. Only anchors whose seed occurs at least twice remain candidates.
2. Each task sorts the suffixes at its anchors and shuffles them as front-coded runs, bucketed by seed.
   Each suffix also includes the preceding ``reach - 1`` bytes.
3. Each bucket merges its runs with a loser tree, producing the suffix array and the longest common prefix
   (LCP) array. A window is a duplicate if the forward and backward matches between two suffixes cover it.

Skewed seeds that are too frequent for one bucket (flagged ``crowded``) are partitioned by their full context
instead. Identical contexts still share a bucket, and the distinct contexts are searched again with a tenth of
the reach, which gives longer, more selective seeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.sql import union_by_name
from monthfold.llm.documents import (
    KEY_COLUMNS,
    Materializer,
    join_with_bloom_filter,
    select_keyed_text,
    scratch_tables,
    count_text_bytes,
)
from monthfold.llm.repeats import (
    bucket_count,
    find_repeats,
    iter_chunks,
    build_occurrences,
    occurs_twice,
)
from monthfold.llm.suffix_runs import (
    front_code,
    merge_runs,
    iter_run_entries,
    sort_strings,
)
from monthfold.llm.words import (
    HASH_MULTIPLIER,
    SPANS_TYPE,
    binary_array,
    coverage_mask,
    sliding_uint64,
    flatten_bytes,
    flatten_lists,
    mask_to_spans,
    mix64,
    counts_to_offsets,
    pack_records,
    indices_within_groups,
    run_starts,
    hash_spans,
    slice_by_text_bytes,
)
from monthfold.operators.joins import join_skewed
from monthfold.sources.folders import materialize

RUN_SUFFIXES = 20_000
# A suffix is ten times the size of a fingerprint, and in a fully duplicated corpus every anchor emits one.
SUFFIX_BUCKETS_PER_BUCKET = 2

# ``before`` and ``after`` are the context lengths in bytes on each side of the anchor, clipped to the document.
_HEAD_DTYPE = np.dtype(
    [
        ("key_id", "<i8"),
        ("key_hash", "<i8"),
        ("position", "<i4"),
        ("before", "<i4"),
        ("after", "<i4"),
        ("common", "<i4"),
        ("crowded", "?"),
    ]
)
_RUNS_SCHEMA = "bucket long, heads binary, tails binary, backwards binary"
_RANGES_SCHEMA = "key_id long, key_hash long, start long, end long, repeated boolean"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_group: int = 50_000
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries.
    Duplicates are detected on the original input by exact byte comparison. Groups of more than ``max_group``
    suffixes are split, which does not change the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed half-open ranges)
    and ``kept`` (the remaining bytes). ``kept`` is binary because a range may end inside a multibyte character.
    Null text is treated as empty. IDs do not affect matching, so rows with a null ID are processed normally and
    duplicate rows match each other. Other columns are ignored, and empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    keyed_docs = select_keyed_text(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    texts = candidates = keyed_docs.drop("doc_id")
    # The eight bytes hashed to rank a position must lie inside the window.
    reach = max(min(length // 2, length - 7), 1)
    pass_results = []
    with scratch_tables(docs.sparkSession) as store:
        while True:
            search = _SuffixSearch(
                length,
                reach,
                bucket_count(count_text_bytes(candidates) * length // (2 * reach)),
            )
            pass_results.append(
                store(_find_repeated_ranges(candidates, search, max_group, store))
            )
            unresolved = pass_results[-1].filter("NOT repeated")
            if reach == 1 or unresolved.isEmpty():
                break
            candidates = store(
                join_with_bloom_filter(
                    texts, store(_collect_ranges_by_document(unresolved)), "inner"
                ).dropDuplicates(KEY_COLUMNS)
            )
            reach = max(reach // 10, 1)
        repeated_ranges = materialize(
            _collect_ranges_by_document(union_by_name(*pass_results).filter("repeated"))
        )
    return join_with_bloom_filter(keyed_docs, repeated_ranges).mapInArrow(
        _cut, f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    )


def _find_repeated_ranges(
    texts: DataFrame, search: _SuffixSearch, max_group: int, store: Materializer
) -> DataFrame:
    """Return byte ranges confirmed as ``repeated``, plus ranges around skewed seeds that need another pass."""
    seeds = store(find_repeats(texts, search.seeds, occurs_twice, search.buckets))
    seed_counts = seeds.groupBy("fingerprint").count()
    skewed_seeds = store(seed_counts.filter(F.col("count") > max_group))
    flagged_seeds = join_skewed(
        seeds,
        skewed_seeds,
        "fingerprint",
        spread_by=[*KEY_COLUMNS, "position"],
        how="left",
        lookup_rows=skewed_seeds.count(),
    )
    anchor = F.struct("position", F.col("count").isNotNull().alias("crowded"))
    anchors = store(
        flagged_seeds.groupBy(KEY_COLUMNS).agg(F.collect_set(anchor).alias("anchors"))
    )
    # Sort for determinism: a retried task must send each suffix to the same bucket as before.
    runs = (
        join_with_bloom_filter(texts, anchors, "inner")
        .sortWithinPartitions(KEY_COLUMNS)
        .mapInArrow(search.sorted_runs, _RUNS_SCHEMA)
    )
    return runs.groupBy("bucket").applyInArrow(
        lambda bucket: search.merge(bucket), _RANGES_SCHEMA
    )


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )


@dataclass(frozen=True)
class _SuffixSearch:
    """Executor-side logic for one search pass with a fixed ``reach``."""

    length: int
    reach: int
    buckets: int

    @property
    def seed(self) -> int:
        return self.length - self.reach + 1

    def seeds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Fingerprint the seed at each anchor, restricted to ``ranges`` if the batch has that column."""
        data, offsets = flatten_bytes(batch["text"])
        words64 = sliding_uint64(data)
        is_anchor = minimizer_mask(
            (words64 * HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32), self.reach
        )
        if "ranges" in batch.schema.names:
            is_anchor &= _range_mask(batch, offsets)
        anchors = np.flatnonzero(is_anchor)
        rows = np.searchsorted(offsets, anchors, side="right") - 1
        in_bounds = anchors + self.seed <= offsets[rows + 1]
        anchors = anchors[in_bounds]
        rows = rows[in_bounds]
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in range(0, self.seed, 8):
            hashes = mix64(
                hashes
                + HASH_MULTIPLIER
                + (
                    words64[anchors + offset]
                    << np.uint64(8 * max(offset + 8 - self.seed, 0))
                )
            )
        return build_occurrences(batch, rows, anchors - offsets[rows], hashes)

    def sorted_runs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in slice_by_text_bytes(batches)
            for chunk in self._suffixes(batch)
        )
        for suffixes in iter_chunks(chunks, RUN_SUFFIXES):
            _rebalance_duplicate_suffixes(suffixes)
            buckets = (
                suffixes["route"] % np.uint64(self.buckets * SUFFIX_BUCKETS_PER_BUCKET)
            ).astype(np.int64)
            order, lcp = sort_strings(
                suffixes["forwards"], suffixes["head"]["after"], buckets
            )
            suffixes = suffixes.take(order)
            buckets = buckets[order]
            heads = suffixes["head"]
            starts = np.flatnonzero(run_starts(buckets))
            heads["common"], bounds = lcp, np.append(starts, len(heads))
            tails = front_code(suffixes["forwards"], heads["after"], lcp)
            yield pa.record_batch(
                {
                    "bucket": buckets[starts],
                    "heads": pack_records(heads, bounds),
                    "tails": pack_records(
                        tails, counts_to_offsets(heads["after"] - lcp)[bounds]
                    ),
                    "backwards": pack_records(suffixes["backwards"], bounds),
                }
            )

    def merge(self, bucket: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(bucket["heads"].combine_chunks())
        heads = data.view(_HEAD_DTYPE)
        runs = zip(
            np.split(heads, offsets[1:-1] // _HEAD_DTYPE.itemsize),
            bucket["tails"].to_pylist(),
        )
        order, lcp = merge_runs(
            [
                iter_run_entries(tails, run["after"], run["common"])
                for run, tails in runs
            ]
        )
        heads = heads.take(order)
        backwards = flatten_bytes(bucket["backwards"].combine_chunks())[0].reshape(
            len(heads), self.reach - 1
        )[order]
        back_order, back_lcp = sort_strings(
            backwards, heads["before"], np.cumsum(lcp < self.seed)
        )

        # Minimum and maximum distance before each anchor at which a repeated window starts.
        min_distance = np.full(len(heads), self.reach)
        max_distance = np.full(len(heads), -1)
        for distance in range(self.reach):
            indices, is_group_start = _group_equal_suffixes(
                lcp < self.length - distance, back_order, back_lcp < distance
            )
            repeated = indices[occurs_twice(indices, is_group_start)[0]]
            min_distance[repeated], max_distance[repeated] = (
                np.minimum(min_distance[repeated], distance),
                distance,
            )
        repeated_ranges = _build_ranges_table(
            heads, max_distance, self.length - min_distance, repeated=True
        ).filter(max_distance >= 0)

        indices, is_group_start = _group_equal_suffixes(
            lcp < heads["after"], back_order, back_lcp < heads["before"][back_order]
        )
        is_skewed = heads["crowded"][indices]
        distinct = heads.take(
            indices[is_skewed][run_starts(np.cumsum(is_group_start)[is_skewed])]
        )
        return pa.concat_tables(
            [
                repeated_ranges,
                _build_ranges_table(
                    distinct, distinct["before"], distinct["after"], repeated=False
                ),
            ]
        )

    def _suffixes(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield chunks of suffix records with each anchor's forward and backward context and partitioning hash."""
        data, offsets = flatten_bytes(batch["text"])
        anchors, anchor_rows = flatten_lists(batch["anchors"])
        lookback = self.reach - 1
        contexts = sliding_window_view(
            np.pad(data, (lookback, self.length)), lookback + self.length
        )
        suffix_dtype = [
            ("head", _HEAD_DTYPE),
            ("route", "<u8"),
            ("forwards", "u1", (self.length,)),
            ("backwards", "u1", (lookback,)),
        ]
        for start in range(0, len(anchor_rows), RUN_SUFFIXES):
            chunk, rows = (
                anchors.slice(start, RUN_SUFFIXES),
                anchor_rows[start : start + RUN_SUFFIXES],
            )
            suffixes = np.zeros(len(rows), suffix_dtype)
            head = suffixes["head"]
            for name in KEY_COLUMNS:
                head[name] = batch[name].to_numpy()[rows]
            head["position"], head["crowded"] = (
                field.to_numpy(zero_copy_only=False) for field in chunk.flatten()
            )
            anchor_offsets = offsets[rows] + head["position"]
            head["before"] = np.minimum(head["position"], lookback)
            head["after"] = np.minimum(offsets[rows + 1] - anchor_offsets, self.length)
            suffixes["forwards"], suffixes["backwards"] = (
                contexts[anchor_offsets, lookback:],
                contexts[anchor_offsets, :lookback][:, ::-1],
            )
            hash_start = np.where(
                head["crowded"], anchor_offsets - head["before"], anchor_offsets
            )
            suffixes["route"] = hash_spans(
                data,
                hash_start,
                anchor_offsets + np.where(head["crowded"], head["after"], self.seed),
            )
            yield suffixes


def minimizer_mask(values: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions that hold the minimum of at least one sliding window of ``width`` values."""
    if len(values) < width:
        return np.zeros(len(values), bool)
    minima = _sliding_reduce(np.minimum, values, width)
    return _sliding_reduce(np.maximum, np.pad(minima, width - 1), width) == values


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values


def _rebalance_duplicate_suffixes(suffixes: np.ndarray) -> None:
    """Salt the partitioning hash of all but two suffixes in each group of four or more identical skewed contexts.

    The salted copies match each other in any bucket. Both buckets must receive at least two copies, since a
    single copy would not be detected as a duplicate. Contexts are compared on each side of the anchor because
    equal hashes are not enough: several anchors in a short document can have the whole text as their context.
    """
    skewed_indices = np.flatnonzero(suffixes["head"]["crowded"])
    group_ids = suffixes["route"][skewed_indices]
    for context_field, length_field in (("forwards", "after"), ("backwards", "before")):
        lengths = suffixes["head"][length_field][skewed_indices]
        order, lcp = sort_strings(
            suffixes[context_field][skewed_indices], lengths, group_ids
        )
        skewed_indices = skewed_indices[order]
        group_ids = np.cumsum(run_starts(group_ids[order]) | (lcp < lengths[order]))
    group_sizes = np.bincount(group_ids)
    salted_indices = skewed_indices[
        (group_sizes[group_ids] >= 4) & (indices_within_groups(group_sizes) >= 2)
    ]
    salt = suffixes["head"][:1]
    suffixes["route"][salted_indices] ^= mix64(
        (salt["key_id"] ^ salt["key_hash"] ^ salt["position"]).astype(np.uint64)
    )
    suffixes["head"]["crowded"][salted_indices] = False


def _group_equal_suffixes(
    boundaries: np.ndarray, back_order: np.ndarray, back_boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes that match in both directions. Returns indices ordered by group and a mask of group starts."""
    labels = np.cumsum(back_boundaries) << 32 | np.cumsum(boundaries)[back_order]
    order = np.argsort(labels, kind="stable")
    return back_order[order], run_starts(labels[order])


def _build_ranges_table(
    heads: np.ndarray, before: np.ndarray, after: np.ndarray, *, repeated: bool
) -> pa.Table:
    position = heads["position"].astype(np.int64)
    columns = {
        "start": position - before,
        "end": position + after,
        "repeated": np.full(len(heads), repeated),
    }
    return pa.table({name: heads[name].copy() for name in KEY_COLUMNS} | columns)


def _range_mask(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    ranges, rows = flatten_lists(batch["ranges"])
    return coverage_mask(
        offsets[-1], *(offsets[rows] + bound.to_numpy() for bound in ranges.flatten())
    )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        data, offsets = flatten_bytes(batch["text"])
        is_removed = _range_mask(batch, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": mask_to_spans(is_removed, offsets),
                "kept": binary_array(
                    data[~is_removed], counts_to_offsets(~is_removed)[offsets]
                ),
            }
        )
