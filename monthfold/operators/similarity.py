"""Find entities with correlated daily counts.

An exact result requires comparing all pairs, so the cost is quadratic in the number of entities, though not
in the number of events. It is computed as a blocked matrix product: each task processes a tile (a pair of
blocks of bounded size) and emits only the top matches per entity rather than every pair.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_total
from monthfold.functions.dates import days_in_month, month_number
from monthfold.spec import MONTH, FactSpec

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRELATION_DECIMALS = 6
MIN_BLOCKS = 3


def find_similar_entities(
    compact: DataFrame, spec: FactSpec, top_n: int = 3, block_size: int = 1024
) -> DataFrame:
    """Return each entity's ``top_n`` matches, ranked by positive Pearson correlation of daily counts.

    A series covers every calendar day of every month in the table. Constant series are excluded.
    Correlations are rounded to six decimals, and ties are broken by the lowest key. Reads ``compact`` twice.
    """
    days, num_entities = compact.agg(
        array_total(F.transform(F.collect_set(MONTH), days_in_month), "bigint"),
        F.approx_count_distinct(spec.key),
    ).first()
    num_blocks = max(MIN_BLOCKS, math.ceil(num_entities / block_size))

    replicated = compact.select(
        F.col(spec.key).alias("entity"),
        month_number(MONTH).alias("month"),
        F.col(spec.count.array).alias("counts"),
        F.pmod(F.hash(spec.key), F.lit(num_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("other"),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    key_type = compact.schema[spec.key].dataType.simpleString()

    def find_tile_matches(tile: pd.DataFrame) -> pd.DataFrame:
        return _top_matches_in_tile(tile, days, top_n)

    candidates = tiles.groupBy("low", "high").applyInPandas(
        find_tile_matches, f"entity {key_type}, partner {key_type}, correlation double"
    )
    rank_window = Window.partitionBy("entity").orderBy(F.desc("correlation"), "partner")
    return candidates.select(
        F.col("entity").alias(spec.key),
        F.row_number().over(rank_window).alias("similarity_rank"),
        F.col("partner").alias(f"similar_{spec.key}"),
        "correlation",
    ).where(F.col("similarity_rank") <= top_n)


class _SeriesBlock:
    """Daily series for one block of entities, sorted by key. Stored per month, since inactive months contribute nothing."""

    def __init__(self, pdf: pd.DataFrame, days: int) -> None:
        self.ids, entity_indices = np.unique(
            pdf["entity"].to_numpy(), return_inverse=True
        )
        counts = np.stack(pdf["counts"].to_numpy()).astype(float)
        self.months = {
            month: (entity_indices[idx], counts[idx])
            for month, idx in pdf.groupby("month").indices.items()
        }
        self.totals = np.bincount(entity_indices, counts.sum(axis=1))
        sum_squares = np.bincount(entity_indices, (counts**2).sum(axis=1))
        is_constant = (
            self.totals
            == days
            * pd.Series(counts.max(axis=1)).groupby(entity_indices).max().to_numpy()
        )
        self.spreads = np.sqrt(
            np.where(is_constant, np.inf, days * sum_squares - self.totals**2)
        )


def _top_matches_in_tile(tile: pd.DataFrame, days: int, top_n: int) -> pd.DataFrame:
    """Return each entity's top matches from the tile's other block, or from its own block for a diagonal tile."""
    low, high = (tile[tile["block"] == tile[side]] for side in ("low", "high"))
    if low.empty or high.empty:
        return pd.DataFrame()
    left = _SeriesBlock(low, days)
    right = _SeriesBlock(high, days)
    scores = _correlations(left, right, days)
    if len(low) == len(tile):
        np.fill_diagonal(scores, 0)
        return _select_top_matches(scores, left.ids, right.ids, top_n)
    return pd.concat(
        [
            _select_top_matches(scores, left.ids, right.ids, top_n),
            _select_top_matches(scores.T, right.ids, left.ids, top_n),
        ]
    )


def _correlations(left: _SeriesBlock, right: _SeriesBlock, days: int) -> np.ndarray:
    """Compute the rounded Pearson correlation matrix, with 0 where either series is constant."""
    dot_products = np.zeros((len(left.ids), len(right.ids)))
    for month in left.months.keys() & right.months.keys():
        (left_indices, left_counts), (right_indices, right_counts) = (
            left.months[month],
            right.months[month],
        )
        dot_products[np.ix_(left_indices, right_indices)] += (
            left_counts @ right_counts.T
        )
    correlations = (
        days * dot_products - np.outer(left.totals, right.totals)
    ) / np.outer(left.spreads, right.spreads)
    return (
        np.floor(correlations * 10**CORRELATION_DECIMALS + 0.5)
        / 10**CORRELATION_DECIMALS
    )


def _select_top_matches(
    scores: np.ndarray, entity_ids: np.ndarray, candidate_ids: np.ndarray, top_n: int
) -> pd.DataFrame:
    """Select the ``top_n`` positive scores in each row. Ties go to the first column, which has the lowest key."""
    remaining = scores.copy()
    row_indices = np.arange(len(entity_ids))
    matches = []
    for _ in range(top_n):
        best_indices = remaining.argmax(axis=1)
        matches.append(
            {
                "entity": entity_ids,
                "partner": candidate_ids[best_indices],
                "correlation": remaining[row_indices, best_indices],
            }
        )
        remaining[row_indices, best_indices] = 0
    return pd.concat(map(pd.DataFrame, matches)).query("correlation > 0")
