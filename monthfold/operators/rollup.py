"""Aggregate raw events to one row per entity and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import day_of, month_of, date_to_slot
from monthfold.functions.sql import identifier, aliased_expr, all_not_null
from monthfold.spec import MONTH, SLOT, YEAR, FactSpec


def add_year(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Add the event's calendar year, the partition column of raw tables."""
    return raw.withColumn(YEAR, F.year(spec.time))


def add_calendar_keys(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Add the event's date and the first day of its month."""
    return raw.withColumns({spec.date: day_of(spec.time), MONTH: month_of(spec.time)})


def add_reverse_day_index(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Add the event's array slot (its reverse day index within the month)."""
    return raw.withColumn(SLOT, date_to_slot(spec.time))


def filter_attributable_events(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Return events with non-null entity keys and a non-null timestamp."""
    return raw.filter(all_not_null(*spec.keys, spec.time))


def get_distinct_months(df: DataFrame, time_col: str) -> list[str]:
    """Collect the distinct month start dates of ``time_col``. Result size depends on the date range, not the row count."""
    return df.agg(F.collect_set(month_of(time_col)).cast("array<string>")).first()[0]


def deduplicate_events(
    events: DataFrame, event_id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per event ID with the given columns, assuming rows that share an ID are exact duplicates.

    Partial aggregation removes duplicates before the shuffle, so a heavily duplicated event does not cause skew.
    """
    return events.select(event_id_col, *columns).distinct()


def daily_rollup(raw: DataFrame, spec: FactSpec, *also: Column) -> DataFrame:
    """Build the daily fact: the count and sums per entity and date, followed by any extra aggregates in ``also``.

    The input is not cleaned. Null keys and dates form their own groups, and a sum is null if all of its
    inputs are null. The month column is a timestamp at midnight on the first day of the month.
    """
    sums = [
        aliased_expr(f"sum({identifier(measure.source)})", measure.daily)
        for measure in spec.measures
    ]
    daily = raw.groupBy(*spec.keys, day_of(spec.time).alias(spec.date))
    daily = daily.agg(aliased_expr("count(*)", spec.count.daily), *sums, *also)
    month = month_of(spec.date).cast("timestamp_ntz").alias(MONTH)
    return daily.select(*spec.keys, month, *daily.columns[len(spec.keys) :])


def add_month_and_slot(daily: DataFrame, spec: FactSpec) -> DataFrame:
    """Add month and slot columns derived from each daily row's date."""
    return daily.withColumns(
        {MONTH: month_of(spec.date), SLOT: date_to_slot(spec.date)}
    )


def indexed_daily_rollup(raw: DataFrame, spec: FactSpec) -> DataFrame:
    """Build the daily fact keyed by month and slot instead of date."""
    return add_month_and_slot(daily_rollup(raw, spec), spec).select(
        *spec.row_keys, SLOT, *(m.daily for m in spec.metrics)
    )
