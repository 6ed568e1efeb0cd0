"""Jobs that query daily and monthly data from the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthfold.functions.dates import month_bounds
from monthfold.operators import lookup
from monthfold.operators.expand import DaySelection, expand
from monthfold.operators.rebuild import read_raw
from monthfold.plans.inputs import stored_compact, stored_daily, stored_raw
from monthfold.presets import TRIPS
from monthfold.sources.tables import Warehouse, month_partition


def expand_active_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode the compact fact into one row per vendor and date with trips."""
    return expand(stored_compact(spark, data_dir, warehouse).read(), TRIPS, "active")


def expand_calendar_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode the compact fact into one row per calendar day, including inactive days, for charts and averages."""
    return expand(stored_compact(spark, data_dir, warehouse).read(), TRIPS, "calendar")


def expand_all_slots(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode the compact fact into 31 rows per vendor-month, including inactive days and padding."""
    return expand(stored_compact(spark, data_dir, warehouse).read(), TRIPS, "slots")


def lookup_compact_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    vendor_id: int = 2,
    month: date = date(2009, 1, 1),
) -> DataFrame:
    """Return one vendor-month row from the compact fact table."""
    return lookup.lookup_compact(
        stored_compact(spark, data_dir, warehouse).read(), TRIPS, vendor_id, month
    )


def drill_down_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    vendor_id: int = 2,
    month: date = date(2019, 9, 1),
    days: DaySelection = "active",
) -> DataFrame:
    """Explode one vendor-month of the compact fact table into daily rows, ordered by date.

    ``days`` selects ``active`` days, all ``calendar`` days, or all 31 ``slots`` including padding.
    """
    return lookup.drill_down(
        stored_compact(spark, data_dir, warehouse).read(), TRIPS, vendor_id, month, days
    )


def lookup_daily_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    vendor_id: int = 2,
    month: date = date(2019, 9, 1),
) -> DataFrame:
    """Return the daily fact rows for one vendor-month, ordered by date."""
    daily = stored_daily(spark, data_dir, warehouse).read(month_partition(month))
    return lookup.lookup_daily(daily, TRIPS, vendor_id, month)


def lookup_raw_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    vendor_id: int = 2,
    month: date = date(2019, 9, 1),
) -> DataFrame:
    """Return the trips for one vendor-month from the year-partitioned raw table, ordered by pickup time."""
    raw = stored_raw(spark, data_dir, warehouse)
    return lookup.lookup_raw(
        read_raw(raw.warehouse, TRIPS, raw.name, month_bounds(month)),
        TRIPS,
        vendor_id,
        month,
    )
