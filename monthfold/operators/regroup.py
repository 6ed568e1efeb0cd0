"""Aggregations and comparisons across entities that preserve the compact layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.arrays import (
    array_total,
    count_active_days,
    activity_flags,
    mask_slots,
    coalesce_to_zeros,
    slotwise_sum,
)
from monthfold.functions.dates import (
    days_in_month,
    month_number,
    month_of,
    date_to_slot,
)
from monthfold.functions.sql import all_not_null
from monthfold.operators.joins import join_skewed, full_outer_join_by_key
from monthfold.operators.pack import with_activity_flags
from monthfold.sources.folders import materialize
from monthfold.spec import MONTH, SLOT, SLOTS, FactSpec


def sum_arrays(
    compact: DataFrame, spec: FactSpec, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum arrays element-wise by month and the ``group_by`` columns. ``extra_aggs`` precede the arrays in the output."""
    return compact.groupBy(*group_by, MONTH).agg(
        *extra_aggs, *map(slotwise_sum, spec.arrays)
    )


def rollup_by(compact: DataFrame, spec: FactSpec, attribute: str) -> DataFrame:
    """Roll up compact rows by an attribute, counting the entities with non-null keys in each group."""
    count_column = f"{spec.entity}_count"
    rollup_spec = spec.per(attribute, attribute)
    totals = sum_arrays(
        compact,
        spec,
        [attribute],
        F.count_if(all_not_null(*spec.keys)).alias(count_column),
    )
    return with_activity_flags(totals, rollup_spec).select(
        attribute, MONTH, count_column, *rollup_spec.columns[2:]
    )


def uptime_by(compact: DataFrame, spec: FactSpec, attribute: str) -> DataFrame:
    """Compute reporting entities, daily active entities and the share of active days per attribute and month."""
    reporting_column = f"reporting_{spec.entity}s"
    active_column = f"daily_active_{spec.entity}s_array"
    grouped = compact.withColumn(
        active_column, activity_flags(spec.count.array)
    ).groupBy(attribute, MONTH)
    return grouped.agg(
        F.count("*").alias(reporting_column), slotwise_sum(active_column)
    ).withColumn(
        "uptime",
        array_total(active_column, "bigint")
        / (F.col(reporting_column) * days_in_month(MONTH)),
    )


def compare_activity(
    children: DataFrame, child_spec: FactSpec, parents: DataFrame, spec: FactSpec
) -> DataFrame:
    """Compare the daily activity of child entities, such as a vendor's devices, with their parent's events.

    ``children`` holds compact rows that include the parent's keys. For each parent and month with an active child,
    returns the daily active child counts, the children's summed measures, the parent's event counts, and the number
    of days on which only one side was active.
    """
    active_column = f"daily_active_{child_spec.entity}s_array"
    count_column = spec.count.array
    array_columns = [active_column, *(measure.array for measure in child_spec.measures)]
    child_activity = children.filter(all_not_null(*spec.keys)).withColumn(
        active_column, activity_flags(child_spec.count.array)
    )
    totals = child_activity.groupBy(spec.row_keys).agg(
        *map(slotwise_sum, array_columns)
    )
    joined = totals.join(
        parents.select(*spec.row_keys, count_column), spec.row_keys, "left"
    )

    def count_left_only_days(left_column: str, right_column: str) -> Column:
        return count_active_days(
            F.zip_with(
                left_column, right_column, lambda left, right: F.when(right == 0, left)
            )
        )

    return joined.withColumn(
        count_column, coalesce_to_zeros(count_column, spec.count.dtype)
    ).withColumns(
        {
            f"days_without_{spec.count.label}": count_left_only_days(
                active_column, count_column
            ),
            f"days_without_{child_spec.count.label}": count_left_only_days(
                count_column, active_column
            ),
        }
    )


def net_flow(departures: DataFrame, arrivals: DataFrame, spec: FactSpec) -> DataFrame:
    """Join the daily counts of two compact tables and compute net inflow (arrivals minus departures)."""
    departure_counts, arrival_counts = (
        coalesce_to_zeros(F.col(side)[spec.count.array], spec.count.dtype)
        for side in ("old", "new")
    )
    return full_outer_join_by_key(departures, arrivals, spec.row_keys).select(
        *spec.row_keys,
        departure_counts.alias("daily_departures_array"),
        arrival_counts.alias("daily_arrivals_array"),
        F.zip_with(
            arrival_counts, departure_counts, lambda inflow, outflow: inflow - outflow
        ).alias("daily_net_inflow_array"),
    )


def market_share(
    compact: DataFrame, spec: FactSpec, metric_name: str | None = None
) -> DataFrame:
    """Compute each entity's daily and monthly share of the total across entities, or 0 where that total is 0.

    Reads ``compact`` twice: once for the totals, which have one row per month, and once for the shares.
    """
    metric = spec.metric(metric_name)
    market_totals = materialize(
        compact.groupBy(MONTH).agg(slotwise_sum(metric.array).alias("_market"))
    )
    joined = join_skewed(
        compact,
        market_totals,
        MONTH,
        spread_by=spec.keys,
        lookup_rows=market_totals.count(),
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    return joined.select(
        *spec.row_keys,
        F.zip_with(metric.array, "_market", safe_divide).alias("daily_share_array"),
        safe_divide(
            array_total(metric.array, metric.dtype),
            array_total("_market", metric.dtype),
        ).alias("month_share"),
    )


def split_by_history(
    compact: DataFrame,
    spec: FactSpec,
    history: DataFrame,
    *,
    attribute: str,
    valid_from: str,
    tiebreak: str,
) -> DataFrame:
    """Split compact rows by a slowly changing attribute, assigning each day to the value effective on that date.

    Each row yields one row per attribute value with events, with the other days zeroed out. The value is null
    before an entity's first change. If several changes share an effective date, the highest ``tiebreak`` wins.

    This is an as-of join implemented as a union and a window: changes and compact rows are ordered by month
    per entity, and the attribute value is forward-filled.
    """
    latest_per_day = (
        history.filter(all_not_null(*spec.keys, valid_from))
        .groupBy(
            *spec.keys,
            month_of(valid_from).alias(MONTH),
            date_to_slot(valid_from).alias(SLOT),
        )
        .agg(F.max_by(attribute, F.struct(valid_from, tiebreak)).alias("value"))
    )
    changes_latest_first = F.sort_array(F.collect_list(F.struct(SLOT, "value")))
    monthly_changes = latest_per_day.groupBy(spec.row_keys).agg(
        changes_latest_first.alias("_changes")
    )

    window = Window.partitionBy(*spec.keys).orderBy("_month_number")
    previous_changes = F.last("_changes", ignorenulls=True).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    current_changes = F.last("_changes", ignorenulls=True).over(
        window.rangeBetween(0, 0)
    )
    initial_period = F.struct(
        F.lit(SLOTS).alias(SLOT), previous_changes[0]["value"].alias("value")
    )
    with_periods = (
        compact.unionByName(monthly_changes, allowMissingColumns=True)
        .withColumn("_month_number", month_number(MONTH))
        .withColumn(
            "_periods",
            F.concat(F.coalesce(current_changes, F.array()), F.array(initial_period)),
        )
        .filter(F.col("_changes").isNull())
    )

    def get_effective_value(_: Column, slot: Column) -> Column:
        return F.filter("_periods", lambda period: period[SLOT] >= slot)[0]["value"]

    values = F.col("_values")
    counts = F.col(spec.count.array)
    constant_values = F.array_repeat(F.col("_periods")[0]["value"], SLOTS)
    effective_values = F.when(F.size("_periods") == 1, constant_values).otherwise(
        F.transform(counts, get_effective_value)
    )
    return (
        with_periods.withColumn("_values", effective_values)
        .withColumn(
            attribute,
            F.explode(
                F.array_distinct(F.filter(values, lambda _, slot: counts[slot] > 0))
            ),
        )
        .select(
            *spec.row_keys,
            attribute,
            *(
                mask_slots(
                    a, lambda slot: values[slot].eqNullSafe(F.col(attribute))
                ).alias(a)
                for a in spec.arrays
            ),
        )
    )
