"""Jobs that expose the intermediate stages from raw trips to compact rows, for all trips or one vendor or month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthfold.functions.dates import month_bounds
from monthfold.operators import densify, lookup, rollup
from monthfold.presets import TRIPS
from monthfold.sources.files import read_source
from monthfold.spec import SLOT


def _read_filtered_trips(
    spark: SparkSession, data_dir: str, vendor_id: int | None, month: date | None
) -> DataFrame:
    trips = read_source(spark, data_dir, "trips")
    if vendor_id is not None:
        trips = lookup.filter_entity(trips, TRIPS, vendor_id)
    return lookup.filter_days(trips, TRIPS, *month_bounds(month)) if month else trips


def trip_calendar_keys(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return each trip with its date, month and day slot."""
    trips = _read_filtered_trips(spark, data_dir, vendor_id, month)
    return rollup.add_reverse_day_index(rollup.add_calendar_keys(trips, TRIPS), TRIPS)


def indexed_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int | None = None,
    month: date | None = None,
) -> DataFrame:
    """Count trips and sum the eight measures per vendor, month and slot."""
    return rollup.indexed_daily_rollup(
        _read_filtered_trips(spark, data_dir, vendor_id, month), TRIPS
    )


def preview_indexed_days(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the first rows of the indexed daily rollup, ordered by key."""
    return lookup.preview(
        indexed_daily_rollup(spark, data_dir), limit, [*TRIPS.row_keys, SLOT]
    )


def entity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vendor-months in the trips, which are the expected keys of the compact fact."""
    return densify.entity_months(trip_calendar_keys(spark, data_dir), TRIPS)


def day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spine of all 31 slots per observed vendor-month for joining other daily data."""
    return densify.day_grid(entity_months(spark, data_dir))


def dense_day_grid(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return 31 indexed rows per observed vendor-month, with nulls for days without trips."""
    return densify.densify_days(
        indexed_daily_rollup(spark, data_dir, vendor_id, month), TRIPS
    )


def zero_filled_days(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return the dense day grid with an activity flag and typed zeros, for tools that cannot handle missing values."""
    return densify.zero_fill(dense_day_grid(spark, data_dir, vendor_id, month), TRIPS)


def collect_ordered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each vendor-month into an array of 31 day records, the format that document stores expect."""
    return densify.collect_ordered_days(zero_filled_days(spark, data_dir), TRIPS)


def split_metric_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compact fact from day records, as an independent cross-check of the direct packing."""
    return densify.split_metric_arrays(collect_ordered_days(spark, data_dir), TRIPS)
