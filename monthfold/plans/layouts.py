"""Jobs that apply the compact layout to other keys, grains and metric types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators import layouts
from monthfold.operators.estimates import compact_quantiles
from monthfold.operators.pack import compact_monthly
from monthfold.operators.rollup import deduplicate_events
from monthfold.operators.trip_rules import payment_key
from monthfold.plans.inputs import read_compact_fact
from monthfold.presets import READINGS, TRIP_FARES, TRIPS, VISITOR_HITS, ZONE_TRIPS
from monthfold.sources.files import read_source
from monthfold.sources.tables import Warehouse

ROUTES = (
    TRIPS.per("route", "pickup_zone_id", "dropoff_zone_id")
    .only("trip_distance", "fare_amount")
    .without_flags()
)
PAYMENTS = (
    TRIPS.per("payment", "vendor_id", "payment_key")
    .only("fare_amount", "tip_amount")
    .without_flags()
)


def compact_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily trips, distances and fares per pickup and dropoff zone pair, keeping null zones."""
    return compact_monthly(read_source(spark, data_dir, "trips"), ROUTES, "keep")


def compact_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily trips, fares and tips per vendor and normalized payment type."""
    trips = read_source(spark, data_dir, "trips").withColumn(
        "payment_key", payment_key()
    )
    return compact_monthly(trips, PAYMENTS, "drop")


def compact_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly trips and fares into one row of 24-slot arrays per pickup zone and day."""
    return layouts.compact_hourly(
        read_source(spark, data_dir, "trips"), ZONE_TRIPS.only("fare_amount")
    )


def repack_yearly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repack daily trips and fares into one row of 366-slot arrays per vendor and year, for long histories."""
    return layouts.repack_yearly(
        read_compact_fact(spark, data_dir, warehouse, TRIP_FARES), TRIP_FARES
    )


def compact_sparse_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each visitor-month as a day bitmask plus hit counts for active days only."""
    hits = deduplicate_events(
        read_source(spark, data_dir, "web_hits"), "hit_id", VISITOR_HITS.sources
    )
    return layouts.compact_sparse(hits, VISITOR_HITS)


def widen_sparse_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sparse visitor-months to the dense 31-slot arrays that reports expect."""
    return layouts.sparse_to_dense(
        compact_sparse_visitors(spark, data_dir), VISITOR_HITS
    )


def compact_device_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily min and max temperature and last battery level; null if not reported."""
    temperature = F.when(~F.isnan("temperature_c"), F.col("temperature_c"))
    battery_reading = F.when(
        F.col("battery_pct").isNotNull(),
        F.struct("read_at", "reading_id", "battery_pct"),
    )
    gauges = {
        "daily_min_temperatures_array": F.min(temperature),
        "daily_max_temperatures_array": F.max(temperature),
        "daily_last_battery_array": F.max(battery_reading)["battery_pct"],
    }
    return layouts.compact_gauges(
        read_source(spark, data_dir, "device_readings"), READINGS, gauges
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor-month's approximate median and 95th percentile fare, plus daily medians."""
    return compact_quantiles(
        read_source(spark, data_dir, "trips"), TRIPS, "fare_amount"
    )
