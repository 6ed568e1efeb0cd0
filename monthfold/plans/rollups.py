"""Reports that aggregate compact rows across vendors, zones or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_total
from monthfold.operators import regroup
from monthfold.operators.hierarchy import rollup_hierarchy
from monthfold.operators.joins import join_dimension
from monthfold.operators.pack import compact_monthly
from monthfold.operators.rebuild import FactTables
from monthfold.operators.rollup import deduplicate_events
from monthfold.operators.similarity import find_similar_entities
from monthfold.operators.summaries import monthly_totals, subtotals
from monthfold.plans.inputs import read_compact_fact
from monthfold.presets import READINGS, TRIP_COUNTS, TRIP_FARES, TRIPS, ZONE_TRIPS
from monthfold.sources.files import read_source
from monthfold.sources.folders import materialize
from monthfold.sources.tables import Warehouse

ZONE_COUNTS = TRIP_COUNTS.per("zone", "zone_id").without_flags()


def _zone_counts(trips: DataFrame, prefix: str) -> DataFrame:
    """Build compact trip counts per zone, where ``prefix`` selects the ``pickup`` or ``dropoff`` columns."""
    events = trips.select(f"{prefix}_zone_id", f"{prefix}_datetime").toDF(
        ZONE_COUNTS.key, ZONE_COUNTS.time
    )
    return compact_monthly(events, ZONE_COUNTS, "drop")


def district_rollup_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pickup zones to districts by summing their arrays element-wise.

    Null zones, zones missing from ``dim_zone`` and zones without a district are grouped under a null district.
    """
    spec = ZONE_TRIPS.only("fare_amount")
    zones = compact_monthly(read_source(spark, data_dir, "trips"), spec, "keep")
    districts = read_source(spark, data_dir, "dim_zone").select(
        F.col("zone_id").alias(spec.key), "district"
    )
    return regroup.rollup_by(join_dimension(zones, spec, districts), spec, "district")


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily departures, arrivals and net inflow of cabs.

    Pickups and dropoffs are counted on their own dates. A steady outflow shows where cabs have to return empty.
    """
    trips = read_source(spark, data_dir, "trips")
    return regroup.net_flow(
        _zone_counts(trips, "pickup"), _zone_counts(trips, "dropoff"), ZONE_COUNTS
    )


def similar_zones(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Find the zones with the most similar daily demand to each pickup zone.

    Similarity is the correlation of daily trip counts; only positive correlations are kept.
    """
    zones = materialize(_zone_counts(read_source(spark, data_dir, "trips"), "pickup"))
    return find_similar_entities(zones, ZONE_COUNTS, top)


def daily_market_share(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each vendor's daily and monthly share of all trips."""
    spec = TRIP_COUNTS.without_flags()
    return regroup.market_share(
        read_compact_fact(spark, data_dir, warehouse, spec, reread=True), spec
    )


def tier_history_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate daily trips and fares per licence tier, using each vendor's tier as of that day.

    A vendor that changes tier mid-month counts in both. Days before its first tier are grouped under a null tier.
    """
    spec = TRIP_FARES.without_flags()
    by_tier = regroup.split_by_history(
        read_compact_fact(spark, data_dir, warehouse, spec),
        spec,
        read_source(spark, data_dir, "vendor_tiers"),
        attribute="tier",
        valid_from="valid_from",
        tiebreak="change_id",
    )
    return regroup.rollup_by(by_tier, spec, "tier")


def fleet_class_subtotals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate vendors, trips, fares and tips by fleet class, year and month, with subtotals for dashboards."""
    spec = TRIPS.only("fare_amount", "tip_amount")
    compact = read_compact_fact(spark, data_dir, warehouse, spec)
    classes = read_source(spark, data_dir, "dim_vendor").select(
        "vendor_id", "fleet_class"
    )
    totals = subtotals(
        join_dimension(monthly_totals(compact, spec), spec, classes),
        spec,
        "fleet_class",
        "class",
    )
    return totals.withColumn("fare_per_trip", F.try_divide("fare_amount", "trip_count"))


def owner_group_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll up daily trips and fares for each vendor and all its descendants in the ownership hierarchy.

    The hierarchy may contain cycles; a vendor still counts once per group. Vendors not in ``dim_vendor`` are excluded.
    """
    spec = TRIP_FARES.without_flags()
    compact = read_compact_fact(spark, data_dir, warehouse, spec, reread=True)
    return rollup_hierarchy(
        compact,
        spec,
        read_source(spark, data_dir, "dim_vendor"),
        parent="parent_vendor_id",
    )


def device_uptime_by_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute daily active device counts and monthly uptime per device model.

    Uptime is the fraction of days with at least one reading, across the devices that reported that month.
    """
    spec = READINGS.only()
    if warehouse and (table := FactTables.of(warehouse, READINGS).compact).exists():
        compact = table.read()
    else:
        # No need to deduplicate: uptime depends only on whether a day has any readings.
        compact = compact_monthly(
            read_source(spark, data_dir, "device_readings"), spec, "drop"
        )
    models = read_source(spark, data_dir, "dim_device").select(
        "device_id", "device_model"
    )
    return regroup.uptime_by(
        join_dimension(compact, spec, models), spec, "device_model"
    )


def vendor_terminal_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each vendor's terminal activity with its trips to find days with readings but no reported trips.

    Devices without a known vendor and months without readings are excluded. Arrays are not exploded into daily rows.
    """
    if warehouse and (table := FactTables.of(warehouse, READINGS).compact).exists():
        devices = table.read()
    else:
        readings = deduplicate_events(
            read_source(spark, data_dir, "device_readings"),
            "reading_id",
            READINGS.sources,
        )
        devices = compact_monthly(readings, READINGS, "drop")
    device_vendors = read_source(spark, data_dir, "dim_device").select(
        "device_id", "vendor_id"
    )
    trips = read_compact_fact(spark, data_dir, warehouse, TRIP_COUNTS)
    activity = regroup.compare_activity(
        join_dimension(devices, READINGS, device_vendors), READINGS, trips, TRIP_COUNTS
    )
    energy = array_total(READINGS.metric("energy_wh").array, "double")
    count = array_total(TRIPS.count.array, "bigint")
    return activity.withColumn("energy_per_trip", F.try_divide(energy, count))
