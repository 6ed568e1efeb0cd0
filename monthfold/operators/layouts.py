"""Alternative packed layouts: hourly, yearly, gauge, bitmask and sparse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import trim_padding, zero_array
from monthfold.functions.dates import (
    slot_to_date,
    day_of,
    days_in_month,
    month_of,
    date_to_slot,
)
from monthfold.functions.sql import all_not_null
from monthfold.operators.pack import pack_slots, slot_value, with_activity_flags
from monthfold.operators.rollup import (
    filter_attributable_events,
    daily_rollup,
    indexed_daily_rollup,
    add_month_and_slot,
)
from monthfold.spec import ACTIVITY_YEAR, MASK, MONTH, SLOT, SLOTS, FactSpec, Metric

HOUR_SLOTS = 24
YEAR_SLOTS = 366


def compact_hourly(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Pack events into 24 slots per entity and date; slot i is hour 23 minus i. Null keys form their own group."""
    events = raw.filter(all_not_null(spec.time)).withColumn(
        SLOT, HOUR_SLOTS - 1 - F.hour(spec.time)
    )
    hourly = daily_rollup(events, spec.per(spec.entity, *spec.keys, SLOT))
    values = {
        "hourly_" + metric.array.removeprefix("daily_"): slot_value(metric)
        for metric in spec.metrics
    }
    return pack_slots(
        hourly.withColumns(values), spec.keys, spec.date, list(values), width=HOUR_SLOTS
    )


def repack_yearly(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Repack monthly rows into 366 slots per entity and year; slot i is December 31 minus i days."""
    monthly = compact.select(
        *spec.keys,
        F.trunc(MONTH, "year").alias("_january"),
        (12 - F.month(MONTH)).alias(SLOT),
        *(trim_padding(array).alias(array) for array in spec.arrays),
    )

    def concat_months(metric: Metric) -> Column:
        def fill_missing_month(month_array: Column, slot: Column) -> Column:
            return F.coalesce(
                month_array,
                zero_array(
                    metric.dtype, days_in_month(F.add_months("_january", 11 - slot))
                ),
            )

        year_array = F.flatten(F.transform(metric.array, fill_missing_month))
        return F.slice(
            F.concat(year_array, zero_array(metric.dtype, 1)), 1, YEAR_SLOTS
        ).alias(metric.array)

    yearly = pack_slots(
        monthly, spec.keys, "_january", spec.arrays, width=12, fill=None
    )
    return yearly.select(
        *spec.keys,
        F.year("_january").alias(ACTIVITY_YEAR),
        *map(concat_months, spec.metrics),
    )


def compact_gauges(
    raw: DataFrame, spec: FactSpec, gauges: Mapping[str, Column]
) -> DataFrame:
    """Pack non-additive metrics. ``gauges`` maps each array name to an aggregate over one day's events.

    Empty slots are null because 0 is a valid reading.
    """
    grouped = filter_attributable_events(raw, spec).groupBy(
        *spec.keys, day_of(spec.time).alias(spec.date)
    )
    daily = grouped.agg(*(gauge.alias(name) for name, gauge in gauges.items()))
    return pack_slots(
        add_month_and_slot(daily, spec), spec.keys, MONTH, list(gauges), fill=None
    )


def _slot_bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), slot)


def compact_masks(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Pack activity flags into one integer bitmask per entity-month, where bit i is slot i.

    Bitwise OR is idempotent, so this needs only one shuffle and no deduplication.
    """
    grouped = filter_attributable_events(raw, spec).groupBy(
        *spec.keys, month_of(spec.time).alias(MONTH)
    )
    return grouped.agg(F.bit_or(_slot_bit(date_to_slot(spec.time))).alias(MASK))


def expand_masks(masks: DataFrame, spec: FactSpec) -> DataFrame:
    """Explode bitmasks into one row per set bit, replacing the month and mask columns with the date."""
    slots = masks.withColumn(SLOT, F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    active_slots = slots.filter(F.bit_get(MASK, SLOT) == 1)
    return active_slots.withColumn(spec.date, slot_to_date(MONTH, SLOT)).drop(
        MONTH, MASK, SLOT
    )


def _sparse_name(metric: Metric) -> str:
    return "active_" + metric.array.removeprefix("daily_").removesuffix("_array")


def compact_sparse(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Pack events into a day bitmask and each metric's active-day values in slot order. Suits rarely active entities."""
    day_struct = F.struct(
        SLOT, *(slot_value(metric).alias(metric.name) for metric in spec.metrics)
    )
    monthly = (
        indexed_daily_rollup(filter_attributable_events(raw, spec), spec)
        .repartition(*spec.keys)
        .groupBy(spec.row_keys)
        .agg(
            F.bit_or(_slot_bit(F.col(SLOT))).alias(MASK),
            F.sort_array(F.collect_list(day_struct)).alias("_days"),
        )
    )
    return monthly.select(
        *spec.row_keys,
        MASK,
        F.bit_count(MASK).alias("active_days"),
        *(
            F.col("_days")[metric.name].alias(_sparse_name(metric))
            for metric in spec.metrics
        ),
    )


def sparse_to_dense(sparse: DataFrame, spec: FactSpec) -> DataFrame:
    """Convert sparse rows to the dense 31-slot arrays that reports expect, without a shuffle."""

    def to_dense_array(metric: Metric) -> Column:
        def get_slot_value(slot: Column) -> Column:
            sparse_index = F.bit_count(F.col(MASK).bitwiseAND(_slot_bit(slot) - 1))
            return F.when(
                F.bit_get(MASK, slot) == 1, F.get(_sparse_name(metric), sparse_index)
            ).otherwise(0)

        return F.transform(
            F.sequence(F.lit(0), F.lit(SLOTS - 1)), get_slot_value
        ).alias(metric.array)

    return with_activity_flags(
        sparse.select(*spec.row_keys, *map(to_dense_array, spec.metrics)), spec
    )
