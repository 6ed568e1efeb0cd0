"""Exact distinct counts of members, such as a site's visitors, from one activity bitmask per member and month.

The spec's last key identifies the member, and the preceding keys are the grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.dates import month_of
from monthfold.operators.layouts import expand_masks
from monthfold.spec import FactSpec


def _explode_active_days(masks: DataFrame, spec: FactSpec) -> DataFrame:
    """Explode bitmasks into active days, repartitioning by member first so that only monthly rows are shuffled."""
    return expand_masks(masks.repartition(*spec.keys), spec)


def rolling_active_members(
    masks: DataFrame, spec: FactSpec, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct members per group and active date over trailing ``windows``, given in days.

    Distinct counts are not additive, but their deltas are. A member enters an N-day window when active after a
    long enough gap and exits N days after its last activity. Running sums of these entries and exits give exact
    counts without materializing each window's members.
    """
    group_keys = spec.keys[:-1]
    names = {
        days: f"daily_{spec.entity}s" if days == 1 else f"{spec.entity}s_{days}d"
        for days in {1, *windows}
    }
    day = F.col(spec.date)
    by_member = Window.partitionBy(*spec.keys).orderBy(spec.date)
    activity = _explode_active_days(masks, spec).withColumns(
        {
            "_since": F.datediff(day, F.lag(day).over(by_member)),
            "_until": F.datediff(F.lead(day).over(by_member), day),
        }
    )

    def build_delta(
        days: int, effective_date: Column, gap_col: str, step: int
    ) -> Column:
        delta = F.when(F.col(gap_col) <= days, 0).otherwise(step)
        return F.struct(
            effective_date.alias(spec.date),
            F.lit(days).alias("window"),
            delta.alias("change"),
        )

    entries = [build_delta(days, day, "_since", 1) for days in names]
    exits = [build_delta(days, F.date_add(day, days), "_until", -1) for days in names]
    deltas = (
        activity.select(*group_keys, F.inline(F.array(*entries, *exits)))
        .groupBy(*group_keys, spec.date)
        .agg(
            *(
                F.sum(F.when(F.col("window") == days, F.col("change"))).alias(name)
                for days, name in names.items()
            )
        )
    )
    running_window = Window.partitionBy(*group_keys).orderBy(spec.date)
    counts = deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in names.values()}
    )
    return counts.filter(F.col(names[1]) > 0).select(
        *group_keys, spec.date, *(names[days] for days in windows)
    )


def cohort_retention(masks: DataFrame, spec: FactSpec) -> DataFrame:
    """Compute day-N retention per group and cohort, where a member's cohort is its month of first activity."""
    cohort_keys = [*spec.keys[:-1], "cohort_month"]
    active_col = f"active_{spec.entity}s"
    counts = (
        _explode_active_days(masks, spec)
        .withColumn("_first", F.min(spec.date).over(Window.partitionBy(*spec.keys)))
        .withColumns(
            {
                "cohort_month": month_of("_first"),
                "day_offset": F.datediff(spec.date, "_first"),
            }
        )
        .groupBy(*cohort_keys, "day_offset")
        .agg(F.count("*").alias(active_col))
    )
    # Every member is active at offset 0, so the maximum count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max(active_col).over(Window.partitionBy(cohort_keys))
    )
    return with_cohort_size.withColumn(
        "retention", F.col(active_col) / F.col("cohort_size")
    )
