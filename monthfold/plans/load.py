"""Jobs that build the warehouse tables from source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators import audit, trip_rules
from monthfold.operators.pack import compact_daily, compact_monthly
from monthfold.operators.rebuild import (
    FactTables,
    ingest,
    read_raw,
    rebuild,
    verified_totals,
    verify,
)
from monthfold.operators.rollup import add_year, daily_rollup, deduplicate_events
from monthfold.operators.sessions import compact_sessions
from monthfold.presets import (
    PUBLISHED_COLUMNS,
    READINGS,
    SITE_HITS,
    SURCHARGE_METRIC,
    TRIP_FARES,
    TRIPS,
)
from monthfold.sources.deliveries import IngestedFileLog, file_fingerprints
from monthfold.sources.files import read_source, scan_parquet, source_path
from monthfold.sources.folders import materialize
from monthfold.sources.schemas import FEED_SCHEMAS, require_columns
from monthfold.sources.tables import Warehouse

# Table name used to read the trip files directly in place of a raw table.
SOURCE_TRIPS = "source_trips"


def fingerprint_columns(trips: DataFrame) -> list[str]:
    """Return the columns used to compute a trip file's content fingerprint."""
    return [
        name
        for name in (*TRIPS.sources, trip_rules.DELIVERY_DATE)
        if name in trips.columns
    ]


def trip_file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fingerprints of the trip files. Only needed for tables that persist across runs."""
    trips = read_source(spark, data_dir, "trips")
    return file_fingerprints(trips, fingerprint_columns(trips))


def _read_trips_table(warehouse: Warehouse, data_dir: str, raw_table: str) -> DataFrame:
    if raw_table == SOURCE_TRIPS:
        raw_table = warehouse.attach(SOURCE_TRIPS, source_path(data_dir, "trips"))
    return read_raw(warehouse, TRIPS, raw_table)


def ingest_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    append: bool = False,
) -> DataFrame:
    """Load the trip files, without cleaning, into the ``trips`` table, partitioned by pickup year.

    Existing data is replaced only after the load succeeds. With ``append``, files that have not been ingested
    yet are appended instead.
    """
    table = FactTables.of(warehouse or Warehouse(spark), TRIPS).raw
    trips = read_source(spark, data_dir, "trips")
    file_log = IngestedFileLog(table)
    if append and table.exists():
        columns = fingerprint_columns(trips)
        return file_log.take_in(
            trips, columns, lambda df, change: table.append(add_year(df, TRIPS), change)
        ).read()
    return ingest(
        table,
        trips,
        TRIPS,
        file_log.change_to(warehouse and trip_file_fingerprints(spark, data_dir)),
    ).read()


def build_daily_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    raw_table: str = SOURCE_TRIPS,
) -> DataFrame:
    """Replace ``fact_vendor_daily_activity``: the trip count and eight sums per vendor and day.

    ``raw_table`` names a table of the warehouse or the catalog to read in place of the source files.
    """
    warehouse = warehouse or Warehouse(spark)
    daily = daily_rollup(_read_trips_table(warehouse, data_dir, raw_table), TRIPS)
    return FactTables.of(warehouse, TRIPS).daily.replace(daily).read()


def build_compact_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    raw_table: str = SOURCE_TRIPS,
) -> DataFrame:
    """Replace ``fact_vendor_activity``: one row of ten 31-slot arrays per vendor and month.

    ``raw_table`` names a table of the warehouse or the catalog to read in place of the source files. The fact
    remembers the files that it was built from, so that merging them later does not count them again.
    """
    raw, _, compact = FactTables.of(warehouse or Warehouse(spark), TRIPS)
    fingerprints = (
        IngestedFileLog(raw).known() if raw_table in (raw.name, raw.sql_name) else None
    )
    if warehouse and raw_table == SOURCE_TRIPS:
        fingerprints = trip_file_fingerprints(spark, data_dir)
    monthly = compact_monthly(
        _read_trips_table(compact.warehouse, data_dir, raw_table), TRIPS
    )
    return compact.replace(
        monthly, IngestedFileLog(compact).change_to(fingerprints)
    ).read()


def rebuild_all_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table_format: str = "parquet",
    database: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild and reconcile the raw, daily and compact tables, and return monthly control totals.

    Every step overwrites its table, so an interrupted load is safe to rerun. Given the same ``run_id``, it
    resumes after the last completed table.
    """
    warehouse = Warehouse(spark, target, table_format, database)
    trips = read_source(spark, data_dir, "trips")
    fingerprints = trip_file_fingerprints(spark, data_dir) if target else None
    return verified_totals(
        rebuild(warehouse, trips, TRIPS, run_id, fingerprints), TRIPS
    )


def load_published_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: dict[str, str] | None = None,
    columns: dict[str, str] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load published trip files into the three tables, reconcile them, and return totals per vendor-month.

    The Parquet files must be directly under ``data_dir``. Schemas are merged: the raw table keeps every column
    under its published name, null where a file lacks it. ``options`` are passed to the reader and its file system.
    ``columns`` maps names such as ``vendor_id`` to source column names that differ from the camel case defaults.
    """
    mapping = PUBLISHED_COLUMNS | (columns or {})
    if unknown := mapping.keys() - PUBLISHED_COLUMNS.keys():
        raise ValueError(
            f"unknown columns {sorted(unknown)}; choose from {list(PUBLISHED_COLUMNS)}"
        )
    spec = TRIPS.reading(mapping)
    trips = scan_parquet(spark, data_dir, **{"mergeSchema": "true", **(options or {})})
    if missing := [
        name
        for name in spec.sources
        if name.lower() not in map(str.lower, trips.columns)
    ]:
        raise ValueError(
            f"the files have no column {missing}; say what they call these among {trips.columns}"
        )

    tables = rebuild(warehouse or Warehouse(spark), trips, spec, run_id)
    raw, daily, compact = (table.read() for table in tables)
    surcharge = (
        F.col(mapping[SURCHARGE_METRIC.source])
        if mapping[SURCHARGE_METRIC.source] in raw.columns
        else F.lit(None)
    )
    raw_sums = {"raw_surcharge": surcharge.cast("double")}
    # Materialize the report so that verification and totals share one scan of the raw and daily tables.
    report = materialize(
        audit.collapse_matching_days(
            audit.reconcile(compact, daily, raw, spec, raw_sums=raw_sums), spec
        )
    )
    verify(tables, spec, report)
    totals = audit.entity_totals(compact, report, spec, raw_sums)
    return totals.select(
        F.col(spec.key).cast("string").alias("vendor_code"), *totals.columns[1:]
    )


def compact_from_daily_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert the stored daily fact into ``fact_vendor_activity_converted``, keeping the unknown vendor's values."""
    warehouse = warehouse or Warehouse(spark)
    daily_table = FactTables.of(warehouse, TRIPS).daily
    daily = (
        daily_table.read()
        if daily_table.exists()
        else build_daily_fact(spark, data_dir, warehouse)
    )
    table = warehouse.table("fact_vendor_activity_converted", TRIPS.keys)
    return table.replace(compact_daily(daily, TRIPS, "keep")).read()


def compact_validated_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a compact fact from valid, deduplicated trips; invalid rows go to ``quarantined_trips``."""
    trips = require_columns(
        read_source(spark, data_dir, "trips"), FEED_SCHEMAS["trips"]
    )
    warehouse = warehouse or Warehouse(spark)
    warehouse.table("quarantined_trips", partition_by="reject_reason").replace(
        trip_rules.rejected_trips(trips)
    )
    compact = compact_monthly(trip_rules.accepted_trips(trips), TRIP_FARES, "drop")
    return (
        warehouse.table("fact_vendor_fares_validated", TRIPS.keys)
        .replace(compact)
        .read()
    )


def compact_telemetry(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``fact_device_activity`` with daily reading counts and energy sums per device-month."""
    readings = deduplicate_events(
        read_source(spark, data_dir, "device_readings"), "reading_id", READINGS.sources
    )
    table = FactTables.of(warehouse or Warehouse(spark), READINGS).compact
    return table.replace(compact_monthly(readings, READINGS, "drop")).read()


def compact_web_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``fact_site_activity`` with daily event and session counts per site-month."""
    hits = deduplicate_events(
        read_source(spark, data_dir, "web_hits"),
        "hit_id",
        [*SITE_HITS.sources, "visitor_id"],
    )
    table = FactTables.of(warehouse or Warehouse(spark), SITE_HITS).compact
    return table.replace(compact_sessions(hits, SITE_HITS, user="visitor_id")).read()
