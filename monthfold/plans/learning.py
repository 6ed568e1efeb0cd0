"""Machine learning jobs that train on historical compact data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthfold.models.device_health import compact_health
from monthfold.models.faults import predict_faults
from monthfold.models.forecast import forecast_month
from monthfold.models.segments import segment_by_weekday
from monthfold.models.unusual import rank_anomalous_months
from monthfold.plans.inputs import read_compact_fact
from monthfold.presets import TRIP_COUNTS
from monthfold.sources.files import read_source
from monthfold.sources.tables import Warehouse


def forecast_daily_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    month: date = date(2020, 3, 1),
) -> DataFrame:
    """Forecast each active vendor's daily trips for a month, alongside actuals and a naive baseline.

    The model is trained on earlier months only. The baseline repeats the last week before the month.
    """
    spec = TRIP_COUNTS.without_flags()
    return forecast_month(
        read_compact_fact(spark, data_dir, warehouse, spec, reread=True), spec, month
    )


def cluster_vendor_weeks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    segments: int = 4,
    min_trips: int = 50,
) -> DataFrame:
    """Cluster vendors into segments by their day-of-week trip distribution."""
    compact = read_compact_fact(spark, data_dir, warehouse, TRIP_COUNTS)
    return segment_by_weekday(compact, TRIP_COUNTS, segments, min_trips)


def predict_device_faults(
    spark: SparkSession, data_dir: str, month: date = date(2020, 4, 1)
) -> DataFrame:
    """Predict each device's fault risk for a month from earlier readings and tickets, alongside the actual outcome."""
    health = compact_health(read_source(spark, data_dir, "device_readings"))
    return predict_faults(health, read_source(spark, data_dir, "device_faults"), month)


def score_unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all device-months by anomaly score, based on daily readings, temperature, battery and energy.

    A normal month scores about 1. ``main_trait`` names the most anomalous feature, as a starting point for
    inspecting the device.
    """
    return rank_anomalous_months(
        compact_health(read_source(spark, data_dir, "device_readings"))
    )
