"""Jobs that audit the tables and measure the savings from compaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthfold.functions.dates import month_bounds
from monthfold.operators import audit, trip_rules
from monthfold.operators.estimates import estimate_row_reduction
from monthfold.operators.layouts import compact_masks
from monthfold.operators.lookup import filter_entity
from monthfold.operators.pack import compact_daily
from monthfold.operators.rebuild import FactTables, read_raw
from monthfold.plans.inputs import (
    read_raw_trips,
    stored_compact,
    stored_daily,
    get_or_build_fact_tables,
)
from monthfold.presets import READINGS, TRIP_FARES, TRIPS, VISITOR_HITS
from monthfold.sources.files import read_source
from monthfold.sources.tables import Warehouse, month_partition

CANDIDATE_KEYS = {
    "vendor": ["vendor_id"],
    "zone": ["pickup_zone_id"],
    "route": ["pickup_zone_id", "dropoff_zone_id"],
    "vendor_zone": ["vendor_id", "pickup_zone_id"],
}


def reconcile_three_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    vendor_id: int | None = None,
    month: date | None = None,
    raw_table: str | None = None,
) -> DataFrame:
    """Reconcile every vendor-day of the stored compact fact against the stored daily fact and the raw trips.

    Consistent tables report ``match`` everywhere, except ``missing`` for trips with a null vendor or pickup time,
    whose values the compact fact does not store. ``vendor_id`` and ``month`` limit both the check and the data read.
    ``raw_table`` defaults to the warehouse's ``trips`` table, falling back to ``source_trips`` (the source files).
    """
    daily = stored_daily(spark, data_dir, warehouse, raw_table)
    if warehouse:
        compact = stored_compact(spark, data_dir, warehouse, raw_table)
    else:
        compact = FactTables.of(daily.warehouse, TRIPS).compact.replace(
            compact_daily(daily.read(), TRIPS)
        )
    raw = read_raw_trips(
        spark, data_dir, warehouse, raw_table, month and month_bounds(month)
    )
    inputs = [
        table.read(month and month_partition(month)) for table in (compact, daily)
    ] + [raw]
    if vendor_id is not None:
        inputs = [filter_entity(df, TRIPS, vendor_id) for df in inputs]
    return audit.reconcile(*inputs, TRIPS)


def trace_vendor_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    vendor_id: int = 2,
    month: date = date(2019, 9, 1),
) -> DataFrame:
    """Compare one vendor-month across the stored raw, daily and compact tables to find the source of a mismatch.

    Returns one row per metric and slot, including inactive days and padding.
    """
    raw, daily, compact = get_or_build_fact_tables(spark, data_dir, warehouse)
    trips = read_raw(raw.warehouse, TRIPS, raw.name, month_bounds(month))
    inputs = (
        compact.read(month_partition(month)),
        daily.read(month_partition(month)),
        trips,
    )
    return audit.trace_month(
        *(filter_entity(df, TRIPS, vendor_id) for df in inputs), TRIPS, month
    )


def spot_check_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rate: float = 0.1,
    seed: int = 0,
    raw_table: str | None = None,
) -> DataFrame:
    """Compare trip counts and fares in a seeded random sample of compact rows with the raw data, as a cheap routine audit.

    ``raw_table`` defaults to the warehouse's ``trips`` table, falling back to ``source_trips`` (the source files).
    """
    compact = stored_compact(spark, data_dir, warehouse, raw_table).read()
    return audit.spot_check(
        compact,
        read_raw_trips(spark, data_dir, warehouse, raw_table),
        TRIP_FARES,
        rate,
        seed,
    )


def check_compact_layout(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count stored compact rows with duplicate keys or invalid array lengths, padding or flags, per month."""
    return audit.check_layout(stored_compact(spark, data_dir, warehouse).read(), TRIPS)


def table_footprint(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the row count and storage size of the raw, daily and compact tables.

    ``row_reduction`` is the daily table's row count divided by each table's. Fewer rows do not always mean fewer bytes.
    """
    tables = get_or_build_fact_tables(spark, data_dir, warehouse)
    return audit.table_footprint(
        spark, {table.name: table.register() for table in tables}, tables.daily.name
    )


def audit_trip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undated, out-of-range, late, negative-total, incomplete and duplicate raw rows per vendor and delivery month."""
    return trip_rules.quality_report(read_source(spark, data_dir, "trips"))


def compaction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active days per compact row and the resulting row reduction for vendors, devices and visitors."""
    source_specs = {
        "trips": TRIPS,
        "device_readings": READINGS,
        "web_hits": VISITOR_HITS,
    }
    return audit.activity_density(
        {
            spec.entity: compact_masks(read_source(spark, data_dir, source), spec)
            for source, spec in source_specs.items()
        }
    )


def estimate_compaction_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and compact row counts for four candidate keys without building any tables."""
    return estimate_row_reduction(
        read_source(spark, data_dir, "trips"), TRIPS.time, CANDIDATE_KEYS
    )
