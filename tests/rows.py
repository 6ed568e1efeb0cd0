"""Test helpers for building small source tables and compact DataFrames."""

from __future__ import annotations

import calendar
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from monthfold.sources.schemas import FEED_SCHEMAS

SCHEMAS = {
    **FEED_SCHEMAS,
    "dim_vendor": "vendor_id bigint, vendor_name string, fleet_class string, parent_vendor_id bigint, licensed_on date",
    "dim_zone": "zone_id bigint, zone_name string, district string",
    "dim_device": "device_id bigint, vendor_id bigint, device_model string",
    "vendor_tiers": "change_id bigint, vendor_id bigint, valid_from date, tier string",
    "device_faults": "fault_id bigint, device_id bigint, failed_on date",
    "archive_months": "line_id bigint, vendor_id bigint, activity_month date, counts_text string, fares_text string",
    "day_restatements": """
        restatement_id bigint, vendor_id bigint, trip_date date, change_kind string, stated_trips bigint,
        stated_fare double, issued_at timestamp_ntz
    """,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a source table name. Omitted columns are null."""
    types = {
        name: ARROW_TYPES[dtype]
        for name, dtype in map(str.split, SCHEMAS.get(schema, schema).split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_source(data_dir: Path, name: str, rows: Iterable[Mapping | Sequence]) -> str:
    """Write a source table as a single Parquet file and return the data directory."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_feed_file(
    data_dir: Path,
    feed: str,
    rows: Iterable[Mapping | Sequence],
    mtime: int | None = None,
) -> str:
    """Add a part file to a feed, optionally setting its modification time, and return the data directory."""
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file = feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(feed, rows), file)
    if mtime is not None:
        os.utime(file, (mtime, mtime))
    return str(data_dir)


def make_trip(
    vendor_id: int | None, pickup: str | None, fare: float | None = 10.0, **overrides
) -> dict:
    """Build a trip record. ``delivered_on`` defaults to the pickup date unless set in ``overrides``."""
    ts = datetime.fromisoformat(pickup) if pickup else None
    delivered = ts.date() if ts else date(2020, 1, 1)
    return {
        "vendor_id": vendor_id,
        "pickup_datetime": ts,
        "fare_amount": fare,
        "delivered_on": delivered,
        **overrides,
    }


def month_length(month: date) -> int:
    return calendar.monthrange(month.year, month.month)[1]


def compact_counts(
    spark: SparkSession, daily_counts: Mapping[tuple[int, date], Sequence[int]]
) -> DataFrame:
    """Build compact vendor-month rows from daily counts in calendar order, zero-filling missing trailing days."""
    rows = []
    for (vendor_id, month), counts in daily_counts.items():
        padded_counts = [*counts, *[0] * 31][: month_length(month)]
        rows.append((vendor_id, month, [*reversed(padded_counts), 0, 0, 0][:31]))
    return create_df(
        spark,
        "vendor_id bigint, activity_month date, daily_trip_counts_array array<bigint>",
        rows,
    )


def filled_slots(values: Sequence) -> dict:
    return {slot: value for slot, value in enumerate(values) if value}


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
