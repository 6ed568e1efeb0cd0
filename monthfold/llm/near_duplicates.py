"""Cluster near-duplicates, using Order MinHash to generate candidates and banded alignment to verify them.

1. Texts with identical word sequences are collapsed into one *node*.
2. Similar nodes share many sketch entries, so each can skip its most frequent entries, which come from
   boilerplate, and still share a bucket with its matches. Buckets with the same minimum node form a *cell*.
3. Each cell's texts are clustered in one task without enumerating pairs. Large cells are split into
   overlapping blocks, and the resulting edges are merged into connected components.
4. Members of a large cell that remain outside its largest component are compared with all of its blocks, so
   splitting a cell loses no matches. Members with too many unique shingles to match anything are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.llm.alignment import cluster_similar_sequences
from monthfold.llm.components import connected_components
from monthfold.llm.documents import (
    KEY_COLUMNS,
    Materializer,
    join_with_bloom_filter,
    select_keyed_text,
    scratch_tables,
    split_by_bloom_filter,
    wrap_rows,
)
from monthfold.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from monthfold.operators.joins import join_skewed
from monthfold.sources.folders import materialize

# Each text counts as at least this many shingles when sizing blocks, which also bounds the texts per block.
MIN_WEIGHT = 500


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each input row.

    Two texts match if their word sequences are identical, or if at least ``threshold`` of the positions agree in
    an alignment of their word shingles. A cluster is a connected component of these matches, and ``class_id`` is
    its lowest ``doc_id``. All rows in a cluster are duplicates except one with that id. ``block_shingles`` limits
    how much data a task holds at a time and does not affect the result.

    Null, empty and blank texts form one cluster. Texts too short to sketch match only identical word sequences.
    One copy of repeated rows is kept, different texts that share an id are evaluated separately, and a row with a
    null id is kept only if all ids in its cluster are null. Other columns are ignored, and empty input produces
    an empty result.
    """
    return _compute_clusters(docs, threshold, sketcher, block_shingles).select(
        "doc_id", "class_id", "is_duplicate"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Keep one row per cluster found by :func:`cluster_near_duplicates`, preserving all columns."""
    by_key = _compute_clusters(docs, threshold, sketcher, block_shingles).groupBy(
        KEY_COLUMNS
    )
    duplicate_flags = by_key.agg(
        F.bool_or("is_duplicate").alias("some_go"),
        F.bool_and("is_duplicate").alias("all_go"),
    )
    duplicates = materialize(duplicate_flags.filter("some_go"))
    deduplicated = join_with_bloom_filter(wrap_rows(docs), duplicates, "anti")
    repeated_keys = duplicates.filter("NOT all_go")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_with_bloom_filter(
                wrap_rows(docs), repeated_keys, "semi"
            ).dropDuplicates(KEY_COLUMNS)
        )
    return deduplicated.select("row.*")


def _compute_clusters(
    docs: DataFrame, threshold: float, sketcher: OrderMinHash, block_shingles: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    keyed_docs = select_keyed_text(docs, repair=True)
    with scratch_tables(docs.sparkSession) as store:
        with_node_ids = keyed_docs.mapInArrow(
            sketcher.sketch_rows, SKETCH_SCHEMA
        ).withColumn("node", F.monotonically_increasing_id())
        sketches = store(with_node_ids)
        rank = F.struct(
            F.col("doc_id").isNull().alias("no_id"), "doc_id", *KEY_COLUMNS, "node"
        )
        distinct_texts = sketches.groupBy("wording", "size").agg(
            F.min(rank).alias("rank"), F.first("sketch").alias("sketch")
        )
        nodes = store(
            distinct_texts.select("*", "rank.node", "rank.key_id", "rank.key_hash")
        )

        components = _NearDuplicateSearch(
            keyed_docs.drop("doc_id"), threshold, sketcher, block_shingles, store
        ).components(nodes)
        clustered = nodes.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        clustered = store(clustered.select("wording", "rank", "root"))
        representatives = clustered.groupBy("root").agg(F.min("rank").alias("leader"))
        representative_by_digest = join_skewed(
            clustered, representatives, "root", spread_by=["wording"]
        ).select("wording", "leader")
        assignments = join_skewed(
            sketches, representative_by_digest, "wording", spread_by=["node"]
        )
        cluster_exprs = [
            "leader.doc_id AS class_id",
            "node != leader.node AS is_duplicate",
        ]
        return materialize(
            assignments.selectExpr("doc_id", *KEY_COLUMNS, *cluster_exprs)
        )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    texts: DataFrame
    threshold: float
    sketcher: OrderMinHash
    block_shingles: int
    store: Materializer

    def components(self, nodes: DataFrame) -> DataFrame:
        members = self._cell_members(nodes)
        texts = self._member_texts(members)

        # Replicate one in eight members to a second block to connect the blocks of a cell.
        primary_block = _draw("home", F.col("blocks"))
        secondary_block = _draw("visit", F.col("blocks"))
        blocks = F.array_distinct(
            F.array(
                primary_block,
                F.when(_draw("visitor", F.lit(8)) == 0, secondary_block).otherwise(
                    primary_block
                ),
            )
        )
        cell_texts = texts.select("node", "text", F.inline("cells"))
        tiles = cell_texts.select(
            "node",
            "text",
            "cell",
            F.explode(blocks).alias("tile"),
            F.lit(False).alias("linked"),
        )
        components = connected_components(self._links(tiles), self.store)

        split_cell_members = members.filter("blocks > 1")
        if split_cell_members.isEmpty():
            return components
        split_cell_texts = texts.filter("in_cut_cell").select("node", "text")
        assignments = self._viable(split_cell_members, split_cell_texts).join(
            components, "node", "left"
        )
        assignments = self.store(
            assignments.select(
                "cell", "node", "weight", F.coalesce("root", "node").alias("root")
            )
        )
        edges = self._links(
            self._straggler_tiles(assignments).join(split_cell_texts, "node")
        )
        return connected_components(components.union(edges), self.store)

    def _cell_members(self, nodes: DataFrame) -> DataFrame:
        """Pair each ``node`` with every ``cell`` where it may have a match, and that cell's number of ``blocks``."""
        entries = nodes.select("node", F.explode("sketch").alias("entry"))
        buckets = entries.groupBy("entry").agg(
            F.count("*").alias("holders"), F.min("node").alias("cell")
        )
        buckets = self.store(buckets.filter("holders > 1"))
        by_node = (
            split_by_bloom_filter(entries, buckets, ["entry"])[0]
            .join(buckets, "entry")
            .groupBy("node")
        )
        ranked = by_node.agg(
            F.sort_array(F.collect_list(F.struct("holders", "entry", "cell"))).alias(
                "buckets"
            )
        )
        # Prefix filtering: for two similar nodes, at least this many buckets follow the rarest shared one in both.
        suffix_length = self.sketcher.min_agreement(self.threshold) - 1
        prefix_cells = F.slice(
            "buckets.cell", 1, F.greatest(F.size("buckets") - suffix_length, F.lit(0))
        )
        cells = ranked.select(
            "node", F.explode(F.array_distinct(prefix_cells)).alias("cell")
        )
        weights = nodes.select(
            "node",
            *KEY_COLUMNS,
            "size",
            F.greatest("size", F.lit(MIN_WEIGHT)).alias("weight"),
        )
        members = self.store(cells.join(weights, "node"))
        block_count = self._blocks(F.sum("weight")).alias("blocks")
        cell_sizes = members.groupBy("cell").agg(
            F.count("*").alias("members"), block_count
        )
        return self.store(self._with_cell(members, cell_sizes.filter("members > 1")))

    def _member_texts(self, members: DataFrame) -> DataFrame:
        """Return each member's ``text`` with its ``cells``, avoiding a later join that would shuffle the text again.

        The number of cells per node is bounded by the sketch length.
        """
        cells_by_node = members.groupBy("node", *KEY_COLUMNS).agg(
            F.collect_list(F.struct("cell", "blocks")).alias("cells"),
            F.bool_or(F.col("blocks") > 1).alias("in_cut_cell"),
        )
        # Only one row per key is needed, and the join has already co-located the duplicates.
        return self.store(
            join_with_bloom_filter(self.texts, self.store(cells_by_node), "inner")
            .dropDuplicates(KEY_COLUMNS)
            .drop(*KEY_COLUMNS)
        )

    def _viable(self, members: DataFrame, member_texts: DataFrame) -> DataFrame:
        """Keep members whose similarity upper bound reaches the threshold.

        The bound assumes that the cell's shortest text contains every shingle the member shares with any other.
        """
        labels = member_texts.mapInArrow(
            self.sketcher.label_rows, "node long, label long"
        )
        label_counts = labels.groupBy("label").agg(
            F.count("*").alias("holders"), F.min("node").alias("node")
        )
        unique_counts = (
            label_counts.filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("own"))
        )
        min_sizes = members.groupBy("cell").agg(F.min("size").alias("shortest"))
        shared_count = F.col("size") - F.coalesce("own", F.lit(0))
        max_similarity = shared_count / (
            F.col("size") + F.greatest("shortest", shared_count) - shared_count
        )
        return (
            self._with_cell(members, min_sizes)
            .join(unique_counts, "node", "left")
            .filter(max_similarity >= self.threshold - 1e-7)
        )

    def _straggler_tiles(self, assignments: DataFrame) -> DataFrame:
        """Build tiles that pair each member outside its cell's largest component with every other member."""
        component_weights = assignments.groupBy("cell", "root").agg(
            F.sum("weight").alias("weight")
        )
        largest_components = component_weights.groupBy("cell").agg(
            F.max(F.struct("weight", "root"))["root"].alias("main")
        )
        # Cells with the same largest component mostly overlap, so merge them into one cell keyed by its root.
        merged = self._with_cell(assignments, largest_components).selectExpr(
            "main AS cell", "node", "weight", "root = main AS linked"
        )
        members = self.store(merged.distinct())
        is_linked = F.col("linked")
        linked_blocks = F.col("inner")
        unlinked_blocks = F.col("outer")
        block_counts = members.groupBy("cell").agg(
            self._blocks(F.sum(F.when(is_linked, F.col("weight")))).alias("inner"),
            self._blocks(F.sum(F.when(~is_linked, F.col("weight")))).alias("outer"),
        )
        # Unlinked members fill the first ``unlinked_blocks`` blocks. A tile pairs one with itself or a later block.
        block = F.when(
            is_linked, unlinked_blocks + _draw("inner", linked_blocks)
        ).otherwise(_draw("outer", unlinked_blocks))
        partner_blocks = F.sequence(
            F.lit(0),
            F.when(is_linked, unlinked_blocks).otherwise(
                unlinked_blocks + linked_blocks
            )
            - 1,
        )
        replicated = self._with_cell(
            members, block_counts.filter(unlinked_blocks > 0)
        ).select(
            "node",
            "cell",
            "linked",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        tile_id = F.shiftleft(F.least("block", "partner"), 32) + F.greatest(
            "block", "partner"
        )
        return replicated.select("node", "cell", tile_id.alias("tile"), "linked")

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Cluster each tile and return at most one edge per member. ``tiles`` must include ``text``."""
        sketcher = self.sketcher
        threshold = self.threshold

        def cluster_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("linked", "descending"), ("node", "ascending")])
            nodes = tile["node"].to_numpy()
            is_linked = tile["linked"].to_numpy()
            roots = nodes[
                cluster_similar_sequences(
                    sketcher.shingles(tile["text"].combine_chunks()),
                    is_linked,
                    threshold,
                )
            ]
            is_new_edge = (roots != nodes) & ~is_linked
            return pa.table({"node": nodes[is_new_edge], "root": roots[is_new_edge]})

        return tiles.groupBy("cell", "tile").applyInArrow(
            cluster_tile, "node long, root long"
        )

    def _with_cell(self, members: DataFrame, cell_stats: DataFrame) -> DataFrame:
        """Join per-cell statistics to members, handling skew since one cell may hold a large share of them."""
        cell_stats = self.store(cell_stats)
        return join_skewed(
            members,
            cell_stats,
            "cell",
            spread_by=["node"],
            lookup_rows=cell_stats.count(),
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)


def _draw(salt: str, num_buckets: Column) -> Column:
    """Hash ``salt``, ``cell`` and ``node`` to a deterministic integer in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(F.lit(salt), "cell", "node"), num_buckets)
