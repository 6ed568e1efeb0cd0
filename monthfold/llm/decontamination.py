"""Detect documents contaminated with benchmark test items, even when parts of an item are reordered.

A *seed* is an n-gram of ``min_match`` terms. A single scan reduces each document to the spans whose seeds pass a
Bloom filter of the benchmark seeds; tiles can only occur within those spans. Documents and items are then joined
on seed, and pairs with enough overlap go through greedy string tiling on their shared seeds. Work is partitioned
by document, so a widely quoted item does not cause skew. The search never shuffles full texts or collects the
benchmark to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.llm.documents import (
    KEY_COLUMNS,
    join_with_bloom_filter,
    select_keyed_text,
    scratch_tables,
    text_or_empty,
    wrap_rows,
)
from monthfold.llm.tiling import Tile, greedy_string_tiling
from monthfold.llm.words import (
    coverage_mask,
    flatten_lists,
    list_array,
    indices_within_groups,
    split_terms,
    slice_by_text_bytes,
    hash_windows,
)
from monthfold.operators.joins import join_skewed
from monthfold.sources.folders import materialize

# Caps the Bloom filter at 32 MiB. An oversized benchmark only sends more false positives to the join.
MAX_FILTER_WORDS = 1 << 22
# Each seed sets three bits in one word. These shifts of its hash select the bits and the word, respectively.
_BIT_SHIFTS, _WORD_SHIFT = (6, 12, 18), 24
# A seed that occurs in more items than this is treated as template text.
TEMPLATE_ITEMS = 16
# Maximum candidate items per row. A document with more candidates spans several rows.
ITEMS_PER_ROW = 1_000

_TILE_TYPE = pa.struct(
    [("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
)
_OVERLAPS_SCHEMA = """
    key_id long, key_hash long, {item}, coverage double,
    tiles array<struct<item_start: int, doc_start: int, length: int>>
"""


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    long_tile: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and details of the best match for each input row.

    ``benchmark`` must have ``item_id`` and ``text``. Texts are compared as terms, ignoring case, punctuation and
    spacing. A document matches an item if tiles of at least ``min_match`` terms cover ``min_coverage`` of the item,
    or if one tile has at least ``long_tile`` terms, regardless of item length. ``n_items`` counts the distinct
    matching items. ``item_id``, ``coverage`` and ``tiles`` (in term positions) describe the item with the highest
    coverage, with ties broken by lowest id. They are null for a clean document.

    Texts with fewer than ``min_match`` terms, including null and empty texts, never match. Rows are evaluated
    independently, so null and duplicate ids have no effect. Other columns are ignored. With an empty benchmark all
    documents are clean, and empty input produces an empty result.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id", "item"),
    )
    overlaps = _find_overlaps(docs, benchmark, min_match, min_coverage, long_tile)
    matches = materialize(
        overlaps.groupBy(KEY_COLUMNS).agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        )
    )
    joined = select_keyed_text(docs).join(matches, KEY_COLUMNS, "left")
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    long_tile: int = 20,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` flags, preserving all columns."""
    contaminated_keys = materialize(
        _find_overlaps(docs, benchmark, min_match, min_coverage, long_tile)
        .select(KEY_COLUMNS)
        .distinct()
    )
    return join_with_bloom_filter(wrap_rows(docs), contaminated_keys, "anti").select(
        "row.*"
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    long_tile: int,
) -> DataFrame:
    if not 0 < min_match <= long_tile or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be from 1 to long_tile, and min_coverage above 0 and at most 1"
        )
    with scratch_tables(docs.sparkSession) as store:
        by_text = benchmark.groupBy(F.make_valid_utf8(text_or_empty()).alias("text"))
        texts = by_text.agg(F.min("item_id").alias("item_id")).withColumn(
            "item", F.xxhash64("text")
        )
        item_schema = (
            f"item long, item_id {texts.schema['item_id'].dataType.simpleString()}"
        )
        schema = f"{item_schema}, item_terms array<long>, seeds array<long>"
        items = store(
            texts.mapInArrow(partial(_tokenize_items, width=min_match), schema).filter(
                F.size("seeds") > 0
            )
        )
        seeds = items.select(
            "item",
            F.size("item_terms").alias("size"),
            F.posexplode("seeds").alias("start", "seed"),
        )
        seed_count = seeds.count()

        extract_spans = partial(
            _extract_candidate_spans,
            width=min_match,
            bloom=_build_bloom_filter(seeds, seed_count),
        )
        schema = "key_id long, key_hash long, terms array<long>, places array<int>, seeds array<long>"
        doc_spans = store(
            select_keyed_text(docs, repair=True)
            .drop("doc_id")
            .mapInArrow(extract_spans, schema)
            .dropDuplicates(KEY_COLUMNS)
        )

        doc_seeds = doc_spans.select(
            *KEY_COLUMNS, F.explode(F.array_distinct("seeds")).alias("seed")
        )
        required = F.least(
            F.ceil(F.col("size") * min_coverage - 1e-7), F.lit(long_tile)
        )
        seed_index = store(_build_seed_index(seeds, min_match, required))
        shared_seeds = join_skewed(
            doc_seeds, seed_index, "seed", spread_by=KEY_COLUMNS, lookup_rows=seed_count
        )
        pairs = (
            shared_seeds.groupBy(*KEY_COLUMNS, "item", "needed")
            .agg(F.sum("reach").alias("reach"))
            .filter("reach >= needed")
        )
        items_by_doc = _group_items_by_document(
            store(pairs.select(*KEY_COLUMNS, "item")), items.drop("seeds"), seed_count
        )
        candidates = items_by_doc.join(
            doc_spans.drop("seeds").hint("merge"), KEY_COLUMNS
        )
        overlaps = candidates.mapInArrow(
            partial(_compute_tiles, min_match=min_match),
            _OVERLAPS_SCHEMA.format(item=item_schema),
        )
        is_contaminated = (F.col("coverage") >= min_coverage) | (
            F.array_max("tiles.length") >= long_tile
        )
        return materialize(overlaps.filter(is_contaminated))


def _group_items_by_document(
    pairs: DataFrame, items: DataFrame, seed_count: int
) -> DataFrame:
    """Group candidate ``items`` into bounded lists per document key. ``seed_count`` estimates the benchmark size."""
    candidates = join_skewed(
        pairs, items, "item", spread_by=KEY_COLUMNS, lookup_rows=seed_count
    )
    block = F.ceil(
        F.row_number().over(Window.partitionBy(KEY_COLUMNS).orderBy("item"))
        / ITEMS_PER_ROW
    )
    by_block = candidates.withColumn("block", block).groupBy(*KEY_COLUMNS, "block")
    return by_block.agg(F.collect_list(F.struct(items.columns)).alias("items")).drop(
        "block"
    )


def _build_seed_index(seeds: DataFrame, min_match: int, required: Column) -> DataFrame:
    """Build an inverted index with one row per ``seed`` and ``item``.

    ``reach`` is an upper bound on the terms the seed can cover, and ``needed`` is the total the item requires.

    Template seeds would pair every document containing them with every item. They are excluded and assumed to
    match, unless they alone would meet the required term count.
    """
    template_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item") > TEMPLATE_ITEMS).alias("template")
    )
    flagged_seeds = seeds.join(template_flags, "seed")
    template_positions = F.when(
        F.col("template"), F.sequence("start", F.col("start") + min_match - 1)
    )
    template_coverage = flagged_seeds.groupBy("item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(template_positions)))).alias(
            "granted"
        )
    )
    can_skip_template = F.col("granted") < required
    needed = F.when(can_skip_template, required - F.col("granted")).otherwise(required)
    indexed_seeds = flagged_seeds.join(template_coverage, "item").filter(
        ~(can_skip_template & F.col("template"))
    )
    return indexed_seeds.groupBy("seed", "item", needed.alias("needed")).agg(
        (F.count("*") * min_match).alias("reach")
    )


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> Broadcast:
    words = np.zeros(min(2 * seed_count + 1, MAX_FILTER_WORDS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_index = (F.shiftrightunsigned("seed", _WORD_SHIFT) % len(words)).alias("word")
    word_masks = (
        seeds.groupBy(word_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def _may_contain(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    probed_words = words[(seeds >> np.uint64(_WORD_SHIFT)).view(np.int64) % len(words)]
    hits = np.uint64(1)
    for shift in _BIT_SHIFTS:
        hits = hits & (probed_words >> (seeds >> np.uint64(shift) & np.uint64(63)))
    return hits.astype(bool)


def _tokenize_items(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        terms = split_terms(batch["text"])
        hashes, (rows, positions) = terms.hashes(), terms.windows(width)
        seeds = hash_windows(hashes, terms.bounds[rows] + positions, width)
        yield pa.record_batch(
            {
                "item": batch["item"],
                "item_id": batch["item_id"],
                "item_terms": list_array(hashes.view(np.int64), terms.bounds),
                "seeds": list_array(
                    seeds.view(np.int64),
                    np.searchsorted(rows, np.arange(batch.num_rows + 1)),
                ),
            }
        )


def _extract_candidate_spans(
    batches: Iterable[pa.RecordBatch], width: int, bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``seeds`` that pass the Bloom filter, with their ``terms`` and term positions.

    Documents with no hits are omitted.
    """
    for batch in slice_by_text_bytes(batches):
        terms = split_terms(batch["text"])
        hashes, (rows, positions) = terms.hashes(), terms.windows(width)
        starts = terms.bounds[rows] + positions
        seeds = hash_windows(hashes, starts, width)
        hits = _may_contain(bloom.value, seeds)
        starts, seeds = starts[hits], seeds[hits]
        covered_indices = np.flatnonzero(
            coverage_mask(len(hashes), starts, starts + width)
        )
        offsets = np.searchsorted(covered_indices, terms.bounds)
        doc_positions = covered_indices - np.repeat(terms.bounds[:-1], np.diff(offsets))
        columns = {
            "terms": list_array(hashes[covered_indices].view(np.int64), offsets),
            "places": list_array(doc_positions.astype(np.int32), offsets),
            "seeds": list_array(
                seeds.view(np.int64), np.searchsorted(starts, terms.bounds)
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in KEY_COLUMNS} | columns
        ).filter(np.diff(offsets) > 0)


def _compute_tiles(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tiles_per_pair = [], []
        for candidates, terms, positions in zip(
            batch["items"], batch["terms"], batch["places"]
        ):
            doc_index = _DocumentIndex(
                terms.values.to_numpy(), positions.values.to_numpy(), min_match
            )
            for item in candidates.values.field("item_terms"):
                tiles_per_pair.append(doc_index.tiles(item.values.to_numpy()))
                coverages.append(
                    sum(tile.length for tile in tiles_per_pair[-1]) / len(item)
                )
        items, rows = flatten_lists(batch["items"])
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in KEY_COLUMNS}
            | {name: items.field(name) for name in ("item", "item_id")}
            | {
                "coverage": pa.array(coverages, pa.float64()),
                "tiles": pa.array(tiles_per_pair, pa.list_(_TILE_TYPE)),
            }
        )


class _DocumentIndex:
    """Seed index over a document's candidate spans, so tiling only processes the spans shared with an item."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, width: int) -> None:
        self._terms = terms
        self._places = places
        self._width = width
        seeds = self._seeds_of(terms)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Return tiles sorted by item position, with document positions relative to the full document."""
        item_seeds = np.unique(self._seeds_of(item))
        low, high = (
            np.searchsorted(self._seeds, item_seeds, side) for side in ("left", "right")
        )
        starts = self._starts[
            np.repeat(low, high - low) + indices_within_groups(high - low)
        ]
        shared_indices = np.unique(starts[:, None] + np.arange(self._width))
        doc_terms, doc_positions = _insert_gap_markers(
            self._terms[shared_indices].tolist(), self._places[shared_indices].tolist()
        )
        tiles = greedy_string_tiling(item.tolist(), doc_terms, self._width)
        return sorted(
            Tile(item_start, doc_positions[match_start], length)
            for item_start, match_start, length in tiles
        )

    def _seeds_of(self, terms: np.ndarray) -> np.ndarray:
        return hash_windows(
            terms.view(np.uint64), np.arange(len(terms) - self._width + 1), self._width
        )


def _insert_gap_markers(
    terms: list[int], places: list[int]
) -> tuple[list[int | None], list[int]]:
    """Return the terms with ``None`` inserted at each gap, along with each entry's position in the document."""
    marked_terms, doc_positions = [], []
    for term, (prev_position, position) in zip(
        terms, itertools.pairwise([-1, *places])
    ):
        entries = [term] if position == prev_position + 1 else [None, term]
        marked_terms += entries
        doc_positions += [position] * len(entries)
    return marked_terms, doc_positions
