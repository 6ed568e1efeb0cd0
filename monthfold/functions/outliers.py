"""Outlier detection within an array of daily values."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_total, let
from monthfold.spec import SLOTS

_LARGEST_SQUARABLE = math.isqrt(2**63 - 1)


def outlier_flags(values: Column, deviations: float, integral: bool) -> Column:
    """Flag each value that is more than ``deviations`` population standard deviations from the mean.

    Sparse months can land exactly on the threshold, where floating-point error would decide the result. Integers
    are therefore compared without division or square roots: as bigints if their squares fit, else as decimals.
    """
    if deviations <= 0:
        raise ValueError("deviations must be positive")
    threshold = Fraction(str(deviations))
    if not integral:
        return _compute_outlier_flags(values, threshold, "double")
    max_safe_range = _LARGEST_SQUARABLE // (
        SLOTS * max(threshold.numerator, threshold.denominator)
    )
    fits_bigint = F.array_max(values) - F.array_min(values) <= max_safe_range
    return F.when(
        fits_bigint, _compute_outlier_flags(values, threshold, "bigint")
    ).otherwise(_compute_outlier_flags(values, threshold, "decimal(38,0)"))


def _compute_outlier_flags(values: Column, threshold: Fraction, dtype: str) -> Column:
    """Evaluate ``(n*x - sum(x))^2 > threshold^2 * (n*sum(x^2) - sum(x)^2)``, where ``x = value - min(values)``."""

    def flag_outliers(shifted: Column, total: Column) -> Column:
        size = F.size(shifted)
        sum_of_squares = array_total(F.transform(shifted, lambda x: x * x), dtype)
        distances = F.transform(
            shifted, lambda x: (size * x - total) * threshold.denominator
        )
        return let(
            (size * sum_of_squares - total * total) * threshold.numerator**2,
            lambda bound: F.transform(
                distances, lambda distance: distance * distance > bound
            ),
        )

    shifted_expr = let(
        F.array_min(values),
        lambda minimum: F.transform(values, lambda x: (x - minimum).cast(dtype)),
    )
    return let(
        shifted_expr,
        lambda shifted: let(
            array_total(shifted, dtype), lambda total: flag_outliers(shifted, total)
        ),
    )


def remove_outliers(values: Column, deviations: float, integral: bool) -> Column:
    """Apply iterative sigma clipping until no outliers remain.

    Returns a struct with ``kept``, the remaining values, and ``rounds``, the number of passes that removed a value.
    """
    if deviations < 1:
        raise ValueError("clipping below one standard deviation could remove every day")

    def make_state(remaining: Column, rounds: Column, converged: Column) -> Column:
        return F.struct(
            remaining.alias("kept"), rounds.alias("rounds"), converged.alias("settled")
        )

    def clip_once(state: Column, _: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            removed_any = F.size(remaining) < F.size(state.kept)
            return make_state(
                remaining, state.rounds + removed_any.cast("int"), ~removed_any
            )

        flags = outlier_flags(state.kept, deviations, integral)
        inliers = let(
            flags,
            lambda is_outlier: F.filter(
                state.kept, lambda _, index: ~is_outlier[index]
            ),
        )
        return F.when(state.settled, state).otherwise(let(inliers, update_state))

    return F.aggregate(values, make_state(values, F.lit(0), F.lit(False)), clip_once)
