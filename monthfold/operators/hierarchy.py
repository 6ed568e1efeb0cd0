"""Roll up compact rows over an ownership hierarchy that may be arbitrarily deep and contain cycles.

The full transitive closure would be quadratic in the length of a long chain. Instead, ancestors are resolved by
pointer doubling on narrow rows, and totals are propagated through *jump tables*. The first table lists each
entity and its 63 nearest ancestors. Only deeper hierarchies need a second, which lists every 64th ancestor and
propagates the first table's totals further up, and so on. Typical hierarchies therefore need only one pass over
the arrays, and no row is replicated more than 64 times per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.joins import join_skewed
from monthfold.operators.regroup import sum_arrays
from monthfold.sources.folders import materialize
from monthfold.spec import MONTH, FactSpec

OWNER_COLUMN = "owner_id"
MEMBERS_COLUMN = "active_members"
DOUBLINGS_PER_LADDER = 6


def rollup_hierarchy(
    compact: DataFrame, spec: FactSpec, entities: DataFrame, parent: str
) -> DataFrame:
    """Sum the monthly arrays of each entity and all of its direct and indirect descendants.

    ``entities`` has one row per entity, and ``parent`` names its owner column. A chain ends at a null or unknown
    owner. Entities in a cycle all own each other and every descendant of the cycle, each counted once.
    """
    jump_tables, cyclic_chains = _resolve_ancestors(
        entities.select(F.col(spec.key).alias("node"), F.col(parent).alias("next"))
    )
    node_facts = compact.select(
        F.col(spec.key).alias("node"),
        MONTH,
        F.lit(1).alias(MEMBERS_COLUMN),
        *spec.arrays,
    )
    cycle_nodes = cyclic_chains.select(F.col("next").alias("node"), "ring").distinct()

    def sum_by(df: DataFrame, group_key: str) -> DataFrame:
        return sum_arrays(
            df, spec, [group_key], F.sum(MEMBERS_COLUMN).alias(MEMBERS_COLUMN)
        )

    # A path can visit cycle nodes repeatedly, so exclude them here and aggregate per cycle below.
    node_totals = node_facts
    for jump_table in jump_tables:
        ancestor_rows = node_totals.join(jump_table, "node").withColumn(
            "node", F.explode("path")
        )
        node_totals = sum_by(ancestor_rows, "node").join(
            cycle_nodes, "node", "left_anti"
        )

    cycle_totals = sum_by(node_facts.join(cyclic_chains, "node"), "ring")
    cycle_node_totals = join_skewed(
        cycle_nodes, cycle_totals, "ring", spread_by=["node"]
    ).drop("ring")
    return node_totals.unionByName(cycle_node_totals).withColumnRenamed(
        "node", OWNER_COLUMN
    )


def _resolve_ancestors(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Traverse every ancestor chain until it ends or a cycle is detected.

    Returns the jump tables and the nodes whose chain leads into a cycle. For those nodes, ``ring`` is the cycle's
    minimum node ID and ``next`` is some node in the cycle; every node in a cycle appears as a ``next``.
    """
    chains = edges.withColumns(
        {
            "lowest": F.col("node"),
            "ring": F.lit(None).cast(edges.schema["node"].dataType),
        }
    )
    node_count = edges.count()
    jump_tables = []
    while True:
        chains = chains.withColumn("path", F.array("node"))
        for _ in range(DOUBLINGS_PER_LADDER):
            chains = materialize(_pointer_jump(chains, node_count))
            if (
                chains.filter(
                    F.col("next").isNotNull() & F.col("ring").isNull()
                ).count()
                == 0
            ):
                cyclic_chains = chains.filter(F.col("ring").isNotNull()).select(
                    "node", "next", "ring"
                )
                return [*jump_tables, chains.select("node", "path")], cyclic_chains
        jump_tables.append(chains.select("node", "path"))


def _pointer_jump(chains: DataFrame, node_count: int) -> DataFrame:
    """Extend each node's path segment with the segment that starts at its ``next`` node.

    If both segments have the same minimum node, the chain contains a cycle and that node becomes the cycle ID.
    """
    segments = chains.select(
        F.col("node").alias("next"),
        F.struct("next", "lowest", "ring", "path").alias("ahead"),
    )
    active_chains = chains.filter(F.col("next").isNotNull())
    joined = join_skewed(
        active_chains,
        segments,
        "next",
        spread_by=["node"],
        how="left",
        lookup_rows=node_count,
    )
    min_node = F.col("lowest")
    extended = joined.select(
        "node",
        F.col("ahead.next").alias("next"),
        F.least(min_node, "ahead.lowest").alias("lowest"),
        F.coalesce(
            "ring", "ahead.ring", F.when(min_node == F.col("ahead.lowest"), min_node)
        ).alias("ring"),
        F.coalesce(F.concat("path", "ahead.path"), "path").alias("path"),
    )
    return extended.unionByName(chains.filter(F.col("next").isNull()))
