"""Input tables for lookups, audits and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthfold.functions.sql import all_not_null
from monthfold.operators.lookup import filter_days
from monthfold.operators.pack import compact_monthly
from monthfold.operators.rebuild import FactTables, Period, ingest, read_raw, rebuild
from monthfold.plans.load import (
    SOURCE_TRIPS,
    build_compact_fact,
    build_daily_fact,
    ingest_trips,
)
from monthfold.presets import TRIPS
from monthfold.sources.files import read_source
from monthfold.sources.folders import materialize
from monthfold.sources.tables import Table, Warehouse
from monthfold.spec import FactSpec


def stored_raw(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Table:
    """Return the warehouse's raw table, ingesting the source files if it does not exist."""
    table = FactTables.of(warehouse or Warehouse(spark), TRIPS).raw
    if warehouse is None:
        ingest(table, read_source(spark, data_dir, "trips"), TRIPS)
    elif not table.exists():
        ingest_trips(spark, data_dir, warehouse)
    return table


def default_raw_table(warehouse: Warehouse | None) -> str:
    """Return the name of the warehouse's ``trips`` table if it exists, otherwise ``SOURCE_TRIPS``."""
    raw = warehouse and FactTables.of(warehouse, TRIPS).raw
    return raw.name if raw and raw.exists() else SOURCE_TRIPS


def read_raw_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    raw_table: str | None,
    period: Period | None = None,
) -> DataFrame:
    """Read trips from the given or default raw table, optionally filtered to an inclusive date range."""
    table_name = raw_table or default_raw_table(warehouse)
    if table_name != SOURCE_TRIPS:
        return read_raw(warehouse or Warehouse(spark), TRIPS, table_name, period)
    trips = read_source(spark, data_dir, "trips")
    return filter_days(trips, TRIPS, *period) if period else trips


def stored_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    raw_table: str | None = None,
) -> Table:
    """Return the warehouse's daily fact table, building it if it does not exist."""
    table = FactTables.of(warehouse or Warehouse(spark), TRIPS).daily
    if not table.exists():
        build_daily_fact(
            spark, data_dir, table.warehouse, raw_table or default_raw_table(warehouse)
        )
    return table


def stored_compact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    raw_table: str | None = None,
) -> Table:
    """Return the warehouse's compact fact table, building it if it does not exist."""
    table = FactTables.of(warehouse or Warehouse(spark), TRIPS).compact
    if warehouse is None:
        table.replace(
            compact_monthly(read_raw_trips(spark, data_dir, None, raw_table), TRIPS)
        )
    elif not table.exists():
        build_compact_fact(
            spark, data_dir, warehouse, raw_table or default_raw_table(warehouse)
        )
    return table


def get_or_build_fact_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> FactTables:
    """Return the warehouse's raw, daily and compact tables, building any that are missing."""
    if warehouse is None:
        return rebuild(Warehouse(spark), read_source(spark, data_dir, "trips"), TRIPS)
    return FactTables(
        *(
            getter(spark, data_dir, warehouse)
            for getter in (stored_raw, stored_daily, stored_compact)
        )
    )


def read_compact_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    spec: FactSpec,
    *,
    blank_rows: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Read the compact vendor fact, selecting only the metrics in ``spec``.

    With a warehouse, this reads the stored table without scanning the trips. Without one, the fact is computed
    from the trip files as part of the caller's query plan.

    Args:
        blank_rows: Keep the zero-filled placeholder rows for trips with a null vendor or pickup time.
        reread: Materialize computed rows to temporary storage because the caller scans them more than once.
    """
    if warehouse:
        stored = stored_compact(spark, data_dir, warehouse).read().select(spec.columns)
        return stored if blank_rows else stored.filter(all_not_null(*spec.row_keys))
    compact = compact_monthly(
        read_source(spark, data_dir, "trips"), spec, "blank" if blank_rows else "drop"
    )
    return materialize(compact) if reread else compact
