"""Detect level shifts (change points) in an entity's daily volume using binary segmentation."""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_mean, to_date_order
from monthfold.functions.dates import dates_of_month
from monthfold.spec import MONTH, FactSpec

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def level_shifts(
    compact: DataFrame, spec: FactSpec, min_days: int = 28, min_gain: float = 0.1
) -> DataFrame:
    """Return the change points in each entity's daily count, with the mean before and after each one.

    An entity's series covers every calendar day of its active months. A segment is split at the point that most
    reduces its sum of squared deviations, provided both sides have at least ``min_days`` days and the relative
    reduction exceeds ``min_gain``. A series has one value per day, so its length is bounded by the date range.
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    required_gain = Fraction(str(min_gain))

    @F.pandas_udf("array<int>")
    def segment_bounds(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda counts: _find_segment_bounds(counts, min_days, required_gain)
        )

    month_struct = F.struct(MONTH, to_date_order(spec.count.array).alias("counts"))
    histories = compact.groupBy(*spec.keys).agg(
        F.sort_array(F.collect_list(month_struct)).alias("_history")
    )
    series = histories.select(
        *spec.keys,
        F.col("_history")[MONTH].alias("_months"),
        F.flatten("_history.counts").alias("_counts"),
    )
    bounds, index = F.col("_bounds"), F.col("_index")
    inner_bounds = F.slice(bounds, 2, F.size(bounds) - 2)
    change_points = series.withColumn("_bounds", segment_bounds("_counts")).select(
        "*", F.posexplode(inner_bounds).alias("_index", "_cut")
    )

    def segment_mean(segment: Column) -> Column:
        return array_mean(
            F.slice(
                "_counts", bounds[segment] + 1, bounds[segment + 1] - bounds[segment]
            )
        )

    return change_points.select(
        *spec.keys,
        F.flatten(F.transform("_months", dates_of_month))[F.col("_cut")].alias(
            "shift_date"
        ),
        segment_mean(index).alias("mean_before"),
        segment_mean(index + 1).alias("mean_after"),
    )


def _find_segment_bounds(
    counts: np.ndarray, min_days: int, min_gain: Fraction
) -> list[int]:
    """Return the start index of each final segment, followed by the length of the series."""
    bounds = [0, len(counts)]
    pending = [(0, len(counts))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(counts[start:end], min_days, min_gain):
            bounds.append(start + split)
            pending += [(start, start + split), (start + split, end)]
    return sorted(bounds)


def _find_best_split(
    counts: np.ndarray, min_days: int, min_gain: Fraction
) -> int | None:
    """Return the number of days before the best split, or None if no valid split exceeds ``min_gain``.

    For n days with sum S, splitting after a days with sum L reduces the cost n * sum(x^2) - S^2 by
    (nL - aS)^2 / (a(n - a)). Floats are only used to shortlist candidates; ties and the threshold use exact fractions.
    """
    size = len(counts)
    if size < 2 * min_days or counts.min() == counts.max():
        return None
    counts = counts.astype(
        np.int64 if size * int(np.abs(counts).max()) < 2**31 else object
    )
    total = int(counts.sum())
    left_days = np.arange(min_days, size - min_days + 1)
    imbalances = (
        size * counts.cumsum()[left_days - 1] - left_days.astype(counts.dtype) * total
    )
    weights = left_days * (size - left_days)
    approx_gains = imbalances.astype(float) ** 2 / weights
    exact_gains = {
        int(left_days[i]): Fraction(int(imbalances[i]) ** 2, int(weights[i]))
        for i in np.flatnonzero(approx_gains >= approx_gains.max() * (1 - 1e-9))
    }
    best_split = max(exact_gains, key=exact_gains.get)
    return (
        best_split
        if exact_gains[best_split] > min_gain * (size * int(counts @ counts) - total**2)
        else None
    )
