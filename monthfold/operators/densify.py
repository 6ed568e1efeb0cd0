"""Step-by-step packing, for building gap-filled daily tables and inspecting how a compact row is built.

These steps produce the same rows as :func:`~monthfold.operators.pack.compact_monthly`, which is faster
because it never generates rows for inactive days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import activity_flag
from monthfold.functions.sql import all_not_null
from monthfold.operators.pack import slot_value
from monthfold.spec import FLAGS, SLOT, SLOTS, FactSpec

FLAG_COLUMN = "activity_flag"
DAYS_COLUMN = "days"


def entity_months(df: DataFrame, spec: FactSpec) -> DataFrame:
    """Return the distinct entity-months in any table with a month column."""
    return df.select(spec.row_keys).distinct()


def day_grid(monthly: DataFrame) -> DataFrame:
    """Explode each row into one row per slot."""
    return monthly.withColumn(SLOT, F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))


def densify_days(indexed_daily: DataFrame, spec: FactSpec) -> DataFrame:
    """Return 31 rows per entity-month. Metrics are null for inactive days, padding, and a null entity or month."""
    entry = F.struct(SLOT, F.struct(*(metric.daily for metric in spec.metrics)))
    by_slot = F.map_from_entries(
        F.collect_list(F.when(all_not_null(*spec.row_keys), entry))
    )
    # Fill gaps after the shuffle so that only active days are shuffled.
    monthly = (
        indexed_daily.repartition(*spec.keys)
        .groupBy(spec.row_keys)
        .agg(by_slot.alias("_by_slot"))
    )
    slots = day_grid(monthly).withColumn("_day", F.try_element_at("_by_slot", SLOT))
    return slots.select(*spec.row_keys, SLOT, "_day.*")


def zero_fill(dense: DataFrame, spec: FactSpec) -> DataFrame:
    """Add a daily activity flag, cast metrics to their array element types and replace nulls with 0."""
    return dense.select(
        *spec.row_keys,
        SLOT,
        activity_flag(F.col(spec.count.daily)).alias(FLAG_COLUMN),
        *(slot_value(metric).alias(metric.name) for metric in spec.metrics),
    )


def collect_ordered_days(filled: DataFrame, spec: FactSpec) -> DataFrame:
    """Collect each entity-month's 31 zero-filled days into an array of structs sorted by slot."""
    day_struct = F.struct(SLOT, FLAG_COLUMN, *(metric.name for metric in spec.metrics))
    return filled.groupBy(spec.row_keys).agg(
        F.sort_array(F.collect_list(day_struct)).alias(DAYS_COLUMN)
    )


def split_metric_arrays(collected: DataFrame, spec: FactSpec) -> DataFrame:
    """Split the array of daily structs into one array per metric to allow column pruning."""
    fields = {FLAGS: FLAG_COLUMN} | {
        metric.array: metric.name for metric in spec.metrics
    }
    return collected.withColumns(
        {array: F.col(DAYS_COLUMN)[name] for array, name in fields.items()}
    ).select(spec.columns)
