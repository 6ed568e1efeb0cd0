"""Point lookups by entity and month. Filters on keys, months and years prune partitions and row groups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import month_bounds
from monthfold.functions.sql import all_of
from monthfold.operators.expand import DaySelection, expand
from monthfold.spec import MONTH, YEAR, FactSpec


def filter_entity(df: DataFrame, spec: FactSpec, entity: object) -> DataFrame:
    """Filter to one entity. Pass a tuple for a composite key.

    The value is cast to the column's type. Casting the column instead would prevent predicate pushdown and
    could fail on other rows.
    """
    key_values = entity if isinstance(entity, tuple) else (entity,)
    return df.filter(
        all_of(
            F.col(k) == F.lit(v).cast(df.schema[k].dataType)
            for k, v in zip(spec.keys, key_values, strict=True)
        )
    )


def filter_entity_month(
    df: DataFrame, spec: FactSpec, entity: object, month: date
) -> DataFrame:
    """Filter any table with a month column to one entity-month. ``month`` can be any date in that month."""
    month_start = F.lit(month.replace(day=1)).cast(df.schema[MONTH].dataType)
    return filter_entity(df, spec, entity).filter(F.col(MONTH) == month_start)


def filter_days(raw: DataFrame, spec: FactSpec, start: date, end: date) -> DataFrame:
    """Filter raw events to the dates ``start`` through ``end`` inclusive, pruning year partitions if present."""
    event_time = F.col(spec.time)
    dtype = raw.schema[spec.time].dataType
    events = raw.filter(
        (event_time >= F.lit(start).cast(dtype))
        & (event_time < F.date_add(F.lit(end), 1).cast(dtype))
    )
    return (
        events.filter(F.col(YEAR).between(start.year, end.year))
        if YEAR in raw.columns
        else events
    )


def sort_rows(df: DataFrame, *columns: str | int) -> DataFrame:
    """Sort ascending with nulls first, by column name or 1-based ordinal."""
    return df.orderBy(*columns)


def preview(
    df: DataFrame, limit: int = 50, order_by: Sequence[str | int] = ()
) -> DataFrame:
    """Return the first ``limit`` rows. With ``order_by``, each task keeps only its top N, avoiding a full sort."""
    return (sort_rows(df, *order_by) if order_by else df).limit(limit)


def lookup_compact(
    compact: DataFrame, spec: FactSpec, entity: object, month: date
) -> DataFrame:
    """Return the entity's compact row for the month, if any."""
    return filter_entity_month(compact, spec, entity, month)


def drill_down(
    compact: DataFrame,
    spec: FactSpec,
    entity: object,
    month: date,
    days: DaySelection = "active",
) -> DataFrame:
    """Expand the entity's compact row into the selected ``days``, sorted by date."""
    return sort_rows(
        expand(lookup_compact(compact, spec, entity, month), spec, days), spec.date
    )


def lookup_daily(
    daily: DataFrame, spec: FactSpec, entity: object, month: date
) -> DataFrame:
    """Return the entity's daily rows for the month, sorted by date."""
    return sort_rows(filter_entity_month(daily, spec, entity, month), spec.date)


def lookup_raw(
    raw: DataFrame, spec: FactSpec, entity: object, month: date
) -> DataFrame:
    """Return the entity's raw events for the month, sorted by event time."""
    return sort_rows(
        filter_days(filter_entity(raw, spec, entity), spec, *month_bounds(month)),
        spec.time,
    )
