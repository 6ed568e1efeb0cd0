"""Jobs that export and import compact rows for systems without an array type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators import expand, revise, strings
from monthfold.plans.inputs import read_compact_fact
from monthfold.presets import TRIP_FARES, TRIPS
from monthfold.sources.files import read_source
from monthfold.sources.tables import Warehouse

TEXT_COLUMNS = {
    "activity_flags_array": "flags_text",
    "daily_trip_counts_array": "counts_text",
    "daily_passenger_counts_array": "passengers_text",
    "daily_fare_amounts_array": "fares_text",
}


def encode_day_strings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Encode each vendor-month's flags, trips, passengers and fares as comma-separated strings.

    Every string has 31 fields in slot order. Fares have two decimals, or are empty if not finite.
    """
    spec = TRIPS.only("passenger_count", "fare_amount")
    return strings.encode_day_strings(
        read_compact_fact(spark, data_dir, warehouse, spec), spec, TEXT_COLUMNS
    )


def pivot_day_columns(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    metric: str = "trip_count",
) -> DataFrame:
    """Pivot one metric into 31 columns per vendor-month, where ``day_0`` is the last day of the month."""
    spec = TRIPS.only(metric)
    return expand.pivot_day_columns(
        read_compact_fact(spark, data_dir, warehouse, spec), spec, metric
    )


def _read_validated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return strings.validate_lines(
        read_source(spark, data_dir, "archive_months"), TRIP_FARES, TEXT_COLUMNS
    )


def validate_day_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each archive line: the failed validation rule, ``superseded`` or ``ok``.

    A valid line has a vendor, a month start date, 31 plain numbers in each string, and zeros in the padding slots.
    If a vendor-month has several valid lines, the latest export supersedes the others.
    """
    return strings.add_line_status(
        _read_validated_archive(spark, data_dir), TRIP_FARES, "line_id"
    )


def decode_day_strings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the text archive into ``fact_vendor_fares_archive``; invalid lines go to ``quarantined_archive_lines``."""
    warehouse = warehouse or Warehouse(spark)
    validated = _read_validated_archive(spark, data_dir)
    quarantine = warehouse.table(
        "quarantined_archive_lines", partition_by=strings.VALIDATION_ERROR
    )
    quarantine.replace(validated.filter(F.col(strings.VALIDATION_ERROR).isNotNull()))
    decoded = strings.decode_day_strings(validated, TRIP_FARES, TEXT_COLUMNS, "line_id")
    return (
        warehouse.table("fact_vendor_fares_archive", TRIPS.keys).replace(decoded).read()
    )


def full_vendor_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each vendor's full trip and fare history, backfilling gaps in the compact fact from the archive."""
    archived = strings.decode_day_strings(
        _read_validated_archive(spark, data_dir), TRIP_FARES, TEXT_COLUMNS, "line_id"
    )
    return revise.backfill_history(
        read_compact_fact(spark, data_dir, warehouse, TRIP_FARES), archived, TRIP_FARES
    )
