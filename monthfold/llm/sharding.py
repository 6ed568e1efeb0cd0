"""Shard assignment in a reproducible random order.

Rows are numbered, and a keyed permutation maps each row number to a position in the shuffled corpus. The
permutation is computed arithmetically, so readers can map rows to slots and back without a lookup table.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.words import HASH_MULTIPLIER, mix64
from monthfold.sources.folders import materialize

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``.

    A Feistel network permutes the integers below a power of four. Cycle walking reapplies it to out-of-range
    results until they are in range, which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * HASH_MULTIPLIER
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = np.uint64((max(self.size - 1, 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    order_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows are numbered from 0 in ``order_by`` order, nulls first. Row ``n`` maps to position
    ``p = FeistelPermutation(row count, seed).forward(n)``, which is slot ``p // num_shards`` of shard
    ``p % num_shards``. Slots are therefore contiguous, shard sizes differ by at most one row, and the result is
    independent of input partitioning. Rows that tie on ``order_by`` get distinct positions in arbitrary order.
    Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = _number_rows(df, order_by)
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    row = (
        F.col("row")
        .withField("row_number", F.col("number"))
        .withField("shard", (F.col("place") % num_shards).cast("int"))
        .withField("slot", F.expr(f"place DIV {num_shards:d}"))
    )
    return (
        numbered.withColumn("place", permute("number"))
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in filename order yields rows in slot order."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return each ``row`` with its global ``number``, and the total row count.

    Rows are numbered within range partitions; only per-partition aggregates are collected to the driver.
    """
    sort_keys = [F.col("row")[name] for name in order_by]
    # The source partition id lets rows with equal keys split across partitions and is stable across task retries.
    with_origin = df.select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("origin")
    )
    sorted_df = with_origin.repartitionByRange(
        *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    with_ids = materialize(
        sorted_df.select(
            "row",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    partition_stats = sorted(
        with_ids.groupBy("range").agg(F.count("*"), F.min("serial")).collect()
    )
    starts = list(
        itertools.accumulate((count for _, count, _ in partition_stats), initial=0)
    )
    offsets = {
        "range": pa.array(
            [partition_id for partition_id, _, _ in partition_stats], pa.int32()
        ),
        "shift": pa.array(
            [start - min_id for start, (_, _, min_id) in zip(starts, partition_stats)],
            pa.int64(),
        ),
    }
    with_offsets = with_ids.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(offsets))), "range"
    )
    return (
        with_offsets.select("row", (F.col("serial") + F.col("shift")).alias("number")),
        starts[-1],
    )
