"""Update compact rows incrementally, without rebuilding them from raw events."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import is_active, mask_slots
from monthfold.functions.dates import slot_to_date
from monthfold.functions.sql import (
    identifier,
    aliased_expr,
    all_not_null,
    union_by_name,
)
from monthfold.operators.joins import full_outer_join_by_key
from monthfold.operators.pack import (
    NullPolicy,
    to_day_cells,
    pack_slots,
    with_activity_flags,
)
from monthfold.spec import MONTH, SLOT, SLOTS, FactSpec, Metric

LAST_LOAD_COLUMN = "last_load_date"
RESTATED_DAYS_COLUMN = "restated_days"

# How to merge each metadata column's stored and incoming values. A value is null if its side has no matching row.
MetadataMergeRules = Mapping[str, Callable[[Column, Column], Column]]


def _metric_array_sql(side: str, metric: Metric) -> str:
    """Return SQL for a metric's array on the ``old`` or ``new`` side of a join, or zeros if that row is missing."""
    return f"coalesce({side}.{identifier(metric.array)}, array_repeat(cast(0 AS {metric.dtype}), {SLOTS}))"


def _add_arrays(left_sql: str, right_sql: str, metric: Metric) -> Column:
    return aliased_expr(
        f"zip_with({left_sql}, {right_sql}, (a, b) -> cast(a + b AS {metric.dtype}))",
        metric.array,
    )


def _merge_rows(
    stored: DataFrame,
    incoming: DataFrame,
    spec: FactSpec,
    merge_array: Callable[[Metric], Column],
    notes: MetadataMergeRules,
) -> DataFrame:
    """Full outer join the tables and apply ``merge_array`` per metric. Metadata without a rule keeps its stored value."""
    metadata = {name: F.col("old")[name] for name in get_metadata_columns(stored, spec)}
    metadata |= {
        name: rule(metadata.get(name, F.lit(None)), F.col("new")[name])
        for name, rule in notes.items()
    }
    merged = full_outer_join_by_key(stored, incoming, spec.row_keys).select(
        *spec.row_keys,
        *map(merge_array, spec.metrics),
        *(value.alias(name) for name, value in metadata.items()),
    )
    return with_activity_flags(merged, spec)


def _has_events(spec: FactSpec, nulls: NullPolicy) -> Column:
    """Return a predicate for rows that still have events, including the ``"blank"`` policy's all-zero placeholders."""
    return is_active(spec.count.array) | (
        F.lit(nulls == "blank") & ~all_not_null(*spec.row_keys)
    )


def get_metadata_columns(compact: DataFrame, spec: FactSpec) -> dict[str, str]:
    """Return the names and types of a compact table's metadata columns: those that are neither keys nor arrays."""
    return {
        name: dtype
        for name, dtype in compact.drop(*spec.row_keys).dtypes
        if not dtype.startswith("array")
    }


def with_null_metadata(
    packed: DataFrame, stored: DataFrame, spec: FactSpec
) -> DataFrame:
    """Add the stored table's metadata columns to newly packed rows as typed nulls."""
    return packed.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in get_metadata_columns(stored, spec).items()
        }
    )


def add_compact(
    stored: DataFrame,
    delta: DataFrame,
    spec: FactSpec,
    notes: MetadataMergeRules | None = None,
) -> DataFrame:
    """Sum two compact tables element-wise. ``notes`` holds the merge rules for metadata columns."""
    return _merge_rows(
        stored,
        delta,
        spec,
        lambda m: _add_arrays(
            _metric_array_sql("old", m), _metric_array_sql("new", m), m
        ),
        notes or {},
    )


def add_daily(stored: DataFrame, delta: DataFrame, spec: FactSpec) -> DataFrame:
    """Sum two daily fact tables by entity and date. A sum is null if all its inputs are null."""
    grouped = stored.unionByName(delta).groupBy(*spec.row_keys, spec.date)
    return grouped.agg(
        *(
            F.sum(m.daily).cast(stored.schema[m.daily].dataType).alias(m.daily)
            for m in spec.metrics
        )
    )


def upsert_day(
    stored: DataFrame,
    incoming: DataFrame,
    spec: FactSpec,
    day: date,
    nulls: NullPolicy = "blank",
) -> DataFrame:
    """Upsert one day's slot from ``incoming``, which must be packed from only that day's events.

    The slot is overwritten rather than incremented, so reloading a day is idempotent. ``last_load_date`` is the
    latest day whose load contributed events to the row.
    """
    target_slot_sql = f"datediff(last_day({MONTH}), DATE '{day}')"
    is_target_day = (
        f"{MONTH} = DATE '{day.replace(day=1)}' AND slot = {target_slot_sql}"
    )

    def overwrite_slot(metric: Metric) -> Column:
        cleared_sql = f"transform({_metric_array_sql('old', metric)}, (value, slot) -> if({is_target_day}, 0, value))"
        return _add_arrays(cleared_sql, _metric_array_sql("new", metric), metric)

    merged = _merge_rows(
        stored,
        incoming.withColumn(LAST_LOAD_COLUMN, F.lit(day)),
        spec,
        overwrite_slot,
        {LAST_LOAD_COLUMN: F.greatest},
    )
    return merged.filter(_has_events(spec, nulls))


def restate_daily_slots(
    stored: DataFrame, daily: DataFrame, spec: FactSpec, nulls: NullPolicy = "blank"
) -> DataFrame:
    """Overwrite slots with the given daily rows. An all-zero row clears its day.

    Entity-months are inserted and deleted as needed. ``restated_days`` counts the overwritten slots in each row.
    """
    restated_count = F.count("*").cast("int").alias(RESTATED_DAYS_COLUMN)
    patches = pack_slots(
        to_day_cells(daily, spec, "keep"),
        spec.keys,
        MONTH,
        spec.arrays,
        fill=None,
        also=[restated_count],
    )

    def apply_patch(metric: Metric) -> Column:
        patch_sql = f"coalesce(new.{identifier(metric.array)}, array())"
        return aliased_expr(
            f"zip_with({patch_sql}, {_metric_array_sql('old', metric)}, (stated, was) -> coalesce(stated, was))",
            metric.array,
        )

    merged = _merge_rows(
        stored,
        patches,
        spec,
        apply_patch,
        {RESTATED_DAYS_COLUMN: lambda _, new: F.coalesce(new, F.lit(0))},
    )
    return merged.filter(_has_events(spec, nulls))


def expire_days(
    compact: DataFrame, spec: FactSpec, cutoff: date, nulls: NullPolicy = "blank"
) -> DataFrame:
    """Zero out the days before ``cutoff`` and drop rows with no remaining events."""
    cutoff_slot = F.datediff(F.last_day(MONTH), F.lit(cutoff))
    retained = compact.filter(F.col(MONTH) >= cutoff.replace(day=1)).withColumns(
        {
            array: mask_slots(array, lambda slot: slot <= cutoff_slot)
            for array in spec.arrays
        }
    )
    return with_activity_flags(retained.filter(_has_events(spec, nulls)), spec)


def add_metric_array(
    stored: DataFrame,
    packed: DataFrame,
    spec: FactSpec,
    metric: Metric,
    validate_counts: bool = False,
) -> DataFrame:
    """Add the ``metric`` array from ``packed`` to each stored row, for active days only. No rows are added or dropped.

    With ``validate_counts``, the job fails if a stored row's event counts differ from those in ``packed``.
    """
    incoming = packed.select(*spec.row_keys, spec.count.array, metric.array)
    joined = full_outer_join_by_key(
        stored.drop(metric.array), incoming, spec.row_keys
    ).filter(F.col("old").isNotNull())
    counts_sql = _metric_array_sql("old", spec.count)
    values_sql = f"zip_with({_metric_array_sql('new', metric)}, {counts_sql}, (value, events) -> if(events > 0, value, 0))"
    if validate_counts:
        error_sql = "raise_error('the table and the raw events are out of step; bring the table up to date first')"
        values_sql = f"if({counts_sql} = {_metric_array_sql('new', spec.count)}, {values_sql}, {error_sql})"
    return joined.select("old.*", aliased_expr(values_sql, metric.array))


def backfill_history(
    current: DataFrame, archived: DataFrame, spec: FactSpec
) -> DataFrame:
    """Union current and archived rows, tagged with their ``origin``. Current rows take precedence per entity-month."""
    archive_only = archived.join(current, spec.row_keys, "left_anti")
    sources = {"current": current, "archive": archive_only}
    return union_by_name(
        *(
            df.select(*spec.columns, F.lit(origin).alias("origin"))
            for origin, df in sources.items()
        )
    )


def diff_compact(old: DataFrame, new: DataFrame, spec: FactSpec) -> DataFrame:
    """Build a change feed of the days whose count differs between two versions, with old and new metric values.

    Whole count arrays are compared first, so only changed months are exploded.
    """
    metric_arrays = {
        f"{side}_{m.label}": F.expr(_metric_array_sql(side, m))
        for m in spec.metrics
        for side in ("old", "new")
    }
    counts_differ = f"{_metric_array_sql('old', spec.count)} != {_metric_array_sql('new', spec.count)}"
    changed = (
        full_outer_join_by_key(old, new, spec.row_keys)
        .filter(counts_differ)
        .withColumns(metric_arrays)
    )
    slots = changed.select(
        *spec.row_keys, F.posexplode(F.arrays_zip(*metric_arrays)).alias(SLOT, "_day")
    )
    old_count = F.col("_day")[f"old_{spec.count.label}"]
    new_count = F.col("_day")[f"new_{spec.count.label}"]
    return slots.filter(old_count != new_count).select(
        *spec.keys,
        slot_to_date(MONTH, SLOT).alias(spec.date),
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
        .alias("change_type"),
        "_day.*",
    )
