"""Streaming jobs. Each processes the files that have arrived since its last run and returns its table.

Checkpoints are stored in the warehouse, so rerunning a job on the same warehouse resumes it. Set ``every`` to a
trigger interval, such as ``"5 minutes"``, to keep the job running. ``files_per_batch`` splits a backlog into
micro-batches.

A job's first run initializes its table from the entire source directory. It fails if the table already exists
unless ``replace`` is set, in which case the directory must contain the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators.rebuild import FactTables
from monthfold.presets import READINGS, SITE_VISITOR_HITS, SURCHARGE_METRIC, TRIPS
from monthfold.sources.files import scan_table, stream_source
from monthfold.sources.tables import Warehouse
from monthfold.spec import YEAR
from monthfold.streaming import facts
from monthfold.streaming.outages import maintain_outages
from monthfold.streaming.sessions import maintain_sessions, sessions_table


def stream_ingest_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new trip files to ``streamed_trips`` and return its control totals per year and delivery date.

    Pass this table as ``raw_table`` to use it in builds, audits and repairs.
    """
    table = (warehouse or Warehouse(spark)).table("streamed_trips", partition_by=YEAR)
    facts.append_raw(
        stream_source(spark, data_dir, "trips", files_per_batch), TRIPS, table, every
    ).awaitTermination()
    spark.catalog.refreshTable(table.sql_name)
    trips_by_delivery = scan_table(spark, table.sql_name).groupBy(YEAR, "delivered_on")
    return trips_by_delivery.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("vendor_id").alias("vendor_count"),
        F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("fare_amount"),
    )


def stream_daily_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Keep ``fact_vendor_daily_activity`` current, correcting earlier days as late trips arrive."""
    table = FactTables.of(warehouse or Warehouse(spark), TRIPS).daily
    trips = stream_source(spark, data_dir, "trips", files_per_batch)
    facts.maintain_daily(trips, TRIPS, table, every, replace).awaitTermination()
    return table.read()


def stream_compact_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Keep ``fact_vendor_activity`` current, updating the slots of open and past months."""
    table = FactTables.of(warehouse or Warehouse(spark), TRIPS).compact
    trips = stream_source(spark, data_dir, "trips", files_per_batch)
    facts.maintain_compact(
        trips, TRIPS, table, every=every, replace=replace, optional=[SURCHARGE_METRIC]
    ).awaitTermination()
    return table.read()


def stream_compact_telemetry(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Incrementally update ``streamed_device_activity``, deduplicating redelivered readings."""
    table = (warehouse or Warehouse(spark)).table(
        "streamed_device_activity", READINGS.keys
    )
    readings = stream_source(spark, data_dir, "device_readings", files_per_batch)
    spec = READINGS.without_flags()
    facts.maintain_deduplicated(
        readings, spec, table, "reading_id", every, replace
    ).awaitTermination()
    return table.read()


def stream_web_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Incrementally update ``web_sessions``, sessionizing hits per site and visitor with a 30-minute idle timeout."""
    table = sessions_table(
        warehouse or Warehouse(spark), "web_sessions", SITE_VISITOR_HITS
    )
    hits = stream_source(spark, data_dir, "web_hits", files_per_batch)
    maintain_sessions(
        hits, SITE_VISITOR_HITS, table, "hit_id", every=every, replace=replace
    ).awaitTermination()
    return table.read()


def stream_device_outages(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Incrementally update ``device_outages``: three or more consecutive days without readings from a device."""
    table = (warehouse or Warehouse(spark)).table(
        "device_outages", READINGS.keys, by_month_of="first_silent_date"
    )
    readings = stream_source(spark, data_dir, "device_readings", files_per_batch)
    maintain_outages(
        readings, READINGS, table, every=every, replace=replace
    ).awaitTermination()
    return table.read()
