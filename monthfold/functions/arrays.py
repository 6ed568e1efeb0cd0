"""Arithmetic on slot arrays, so reports can run without expanding compact rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthfold.functions.dates import days_in_month
from monthfold.functions.sql import ColumnLike, identifier, aliased_expr
from monthfold.spec import MONTH, SLOTS, Metric


def zero_array(dtype: str, length: int | Column = SLOTS) -> Column:
    return F.array_repeat(F.lit(0).cast(dtype), length)


def coalesce_to_zeros(values: ColumnLike, dtype: str) -> Column:
    """Replace a null array, such as one from an unmatched outer join row, with an all-zero month."""
    return F.coalesce(values, zero_array(dtype))


def array_total(values: ColumnLike, dtype: str) -> Column:
    return F.aggregate(
        values, F.lit(0).cast(dtype), lambda total, value: (total + value).cast(dtype)
    )


def month_total(metric: Metric) -> Column:
    """Sum a metric's array and alias the result to the metric's name."""
    sum_lambda = f"(total, value) -> cast(total + value AS {metric.dtype})"
    return aliased_expr(
        f"aggregate({identifier(metric.array)}, cast(0 AS {metric.dtype}), {sum_lambda})",
        metric.name,
    )


def array_mean(values: ColumnLike) -> Column:
    """Return the mean of an array without nulls, or null if it is empty."""
    return F.try_divide(array_total(values, "double"), F.size(values))


def array_stddev(values: ColumnLike) -> Column:
    """Return the population standard deviation. Uses two passes, so the result is exactly 0 for equal counts."""
    return let(
        array_mean(values),
        lambda mean: F.sqrt(
            array_mean(
                F.transform(values, lambda value: (value - mean) * (value - mean))
            )
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Spark would otherwise recompute it for each element of a loop inside ``body``."""
    return F.transform(F.array(value), body)[0]


def activity_flag(count: Column) -> Column:
    """Return 1 for a positive count and 0 otherwise, including for null."""
    return F.coalesce(count > 0, F.lit(False)).cast("int")


def activity_flags(counts: ColumnLike) -> Column:
    return F.transform(counts, activity_flag)


def count_active_days(counts: ColumnLike) -> Column:
    return F.size(F.filter(counts, lambda count: count > 0))


def is_active(counts: ColumnLike) -> Column:
    return F.array_max(counts) > 0


def trim_padding(values: ColumnLike) -> Column:
    """Drop the padding slots, leaving the month's 28 to 31 daily values, latest first."""
    return F.slice(values, 1, days_in_month(MONTH))


def to_date_order(values: ColumnLike) -> Column:
    """Return the month's daily values in chronological order, without padding."""
    return F.reverse(trim_padding(values))


def mask_slots(values: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Zero out every slot whose index does not satisfy ``predicate``."""
    return F.transform(
        values, lambda value, slot: F.when(predicate(slot), value).otherwise(0)
    )


def running_totals(values: ColumnLike, dtype: str) -> Column:
    """Return the month-to-date sum for each slot, including the slot's own day."""
    return F.aggregate(
        F.reverse(values),
        zero_array(dtype, 1),
        lambda totals, value: F.concat(
            F.array((totals[0] + value).cast(dtype)), totals
        ),
        lambda totals: F.slice(totals, 1, SLOTS),
    )


def slotwise_sum(array: str) -> Column:
    """Aggregate function: sum a group's arrays element-wise.

    Uses one built-in sum per slot, which allows partial aggregation before the shuffle and limits the
    aggregation buffer to 31 numbers regardless of group size.
    """
    sums = ", ".join(f"sum({identifier(array)}[{slot}])" for slot in range(SLOTS))
    return aliased_expr(f"array({sums})", array)
