"""Declared schemas of the event feeds, used for streaming reads and for schema validation on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FEED_SCHEMAS = {
    "trips": """
        vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        passenger_count int, trip_distance double, pickup_zone_id bigint, dropoff_zone_id bigint,
        rate_code int, store_and_fwd_flag string, payment_type string, fare_amount double, extra double,
        mta_tax double, improvement_surcharge double, tip_amount double, tolls_amount double,
        total_amount double, trip_note string, delivered_on date
    """,
    "device_readings": """
        reading_id bigint, device_id bigint, read_at timestamp_ntz, energy_wh double,
        temperature_c double, battery_pct int, received_at timestamp_ntz
    """,
    "web_hits": """
        hit_id bigint, site string, visitor_id bigint, hit_at timestamp_ntz, event_type string,
        page_path string, received_at timestamp_ntz
    """,
}


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Validate ``df`` against the column names and types in the DDL ``schema`` and return it. Allow extra columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name}: expected {field.dataType.simpleString()}, found {actual_types.get(field.name, 'no such column')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            "the input does not match its schema: " + "; ".join(mismatches)
        )
    return df
