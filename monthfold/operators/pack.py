"""Pack daily rows into one row of fixed-length arrays per entity and period.

Events are first aggregated per day on the map side, so a hot key shuffles no more data than any other key.
The collect step then handles at most one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthfold.functions.arrays import activity_flags
from monthfold.functions.sql import identifier, aliased_expr, all_not_null
from monthfold.operators.rollup import (
    add_calendar_keys,
    daily_rollup,
    add_month_and_slot,
)
from monthfold.spec import FLAGS, MONTH, SLOT, SLOTS, FactSpec, Metric

NullPolicy = Literal["blank", "keep", "drop"]
# The null policy is stored in the month column's metadata so that later updates can apply the same policy.
_NULL_POLICY_KEY = "monthfold.nulls"


def compact_monthly(
    raw: DataFrame, spec: FactSpec, nulls: NullPolicy = "blank"
) -> DataFrame:
    """Pack raw events into one row per entity and month, with a 31-slot array per metric.

    Slot i is the month's last day minus i days. Inactive days and padding are 0; inactive months have no row.

    Args:
        nulls: how to handle events with a null key or timestamp.
            ``"blank"`` emits an all-zero row, which records their presence but discards their values.
            ``"keep"`` treats a null key as its own entity and drops events with a null timestamp.
            ``"drop"`` drops both.
    """
    if spec.measures:
        return compact_daily(daily_rollup(raw, spec), spec, nulls)
    # For count-only specs, one aggregate per slot avoids the second shuffle. With measures it costs more than it saves.
    slot_counts_sql = ", ".join(
        f"count(*) FILTER (WHERE {SLOT} = {slot})" for slot in range(SLOTS)
    )
    grouped = _assign_slots(add_calendar_keys(raw, spec), spec, nulls).groupBy(
        spec.row_keys
    )
    packed = grouped.agg(
        aliased_expr(
            f"array({slot_counts_sql})::array<{spec.count.dtype}>", spec.count.array
        )
    )
    return with_activity_flags(packed, spec).withMetadata(
        MONTH, {_NULL_POLICY_KEY: nulls}
    )


def compact_daily(
    daily: DataFrame,
    spec: FactSpec,
    nulls: NullPolicy = "blank",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Pack a daily fact table like :func:`compact_monthly`. ``also`` lists extra aggregates per entity-month."""
    packed = pack_slots(
        to_day_cells(daily, spec, nulls), spec.keys, MONTH, spec.arrays, also=also
    )
    return with_activity_flags(packed, spec).withMetadata(
        MONTH, {_NULL_POLICY_KEY: nulls}
    )


def get_null_policy(schema: StructType) -> NullPolicy:
    """Read the policy for null keys and timestamps from a compact table's schema."""
    return schema[MONTH].metadata.get(_NULL_POLICY_KEY, "blank")


def to_day_cells(daily: DataFrame, spec: FactSpec, nulls: NullPolicy) -> DataFrame:
    """Prepare daily rows for :func:`pack_slots` by adding the month, the slot and one value column per array."""
    return _assign_slots(daily, spec, nulls).withColumns(
        {metric.array: slot_value(metric) for metric in spec.metrics}
    )


def _assign_slots(df: DataFrame, spec: FactSpec, nulls: NullPolicy) -> DataFrame:
    """Filter rows by the null policy and add their month and slot. Rows whose values are discarded get a null slot."""
    required_columns = {
        "blank": [],
        "keep": [spec.date],
        "drop": [*spec.keys, spec.date],
    }
    if nulls not in required_columns:
        raise ValueError(
            f"nulls must be one of {list(required_columns)}, not {nulls!r}"
        )
    indexed = add_month_and_slot(
        df.filter(all_not_null(*required_columns[nulls])), spec
    )
    return (
        indexed.withColumn(SLOT, F.when(all_not_null(*spec.keys), F.col(SLOT)))
        if nulls == "blank"
        else indexed
    )


def slot_value(metric: Metric) -> Column:
    """Cast an already aggregated daily value to the array's element type, replacing null with 0."""
    return F.expr(f"cast(coalesce({identifier(metric.daily)}, 0) AS {metric.dtype})")


def with_activity_flags(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Derive activity flags from the counts if the spec enables them, and put the spec's columns first, in order."""
    if spec.flags:
        compact = compact.withColumn(FLAGS, activity_flags(spec.count.array))
    return compact.select(
        *spec.columns, *(name for name in compact.columns if name not in spec.columns)
    )


def pack_slots(
    cells: DataFrame,
    keys: Sequence[str],
    period: str,
    value_columns: Sequence[str],
    *,
    width: int = SLOTS,
    fill: int | None = 0,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Pack each of ``value_columns`` into an array of ``width`` slots per entity and period.

    ``cells`` must have at most one row per entity, period and slot, or the job fails. A row with a null slot
    still produces an output row but contributes no array values. Missing slots are set to ``fill``.

    The result is partitioned by entity only, so downstream per-entity windows, aggregations and dimension joins
    need no extra shuffle. This is safe from skew because the calendar bounds the number of rows per entity.
    """
    dtypes = dict(cells.dtypes)
    fields_sql = ", ".join(map(identifier, value_columns))
    fill_sql = ", ".join(
        f"cast({'NULL' if fill is None else fill} AS {dtypes[c]}) AS {identifier(c)}"
        for c in value_columns
    )

    collect_sql = f"collect_list(if({SLOT} IS NULL, NULL, struct({SLOT} AS _slot, struct({fields_sql}) AS _value)))"
    collected = (
        cells.repartition(*keys)
        .groupBy(*keys, period)
        .agg(aliased_expr(collect_sql, "_cells"), *also)
    )
    with_missing_slots = collected.selectExpr(
        "*",
        f"array_except(sequence(0, {width - 1}), _cells._slot) AS _slot",
        f"array_repeat(struct({fill_sql}), {width} - size(_cells)) AS _value",
    )
    ordered = with_missing_slots.selectExpr(
        "*",
        f"""if(
            size(_slot) + size(_cells) = {width},
            sort_array(concat(_cells, arrays_zip(_slot, _value)))._value,
            raise_error('cannot pack: a slot is out of range or has more than one row')
        ) AS _slots""",
    )
    arrays = (
        aliased_expr(f"_slots.{identifier(name)}", name) for name in value_columns
    )
    return ordered.select(*keys, period, *arrays, *collected.columns[len(keys) + 2 :])
