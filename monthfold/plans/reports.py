"""Per-vendor reports built from the compact fact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthfold.operators import anomalies, shifts, summaries, trends
from monthfold.operators.joins import join_dimension
from monthfold.plans.inputs import read_compact_fact
from monthfold.presets import TRIP_COUNTS, TRIP_FARES, TRIPS
from monthfold.sources.files import read_source
from monthfold.sources.tables import Warehouse
from monthfold.spec import MONTH


def join_vendor_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich every compact row with its vendor's name, fleet class and licence date, without exploding arrays."""
    compact = read_compact_fact(spark, data_dir, warehouse, TRIPS, blank_rows=True)
    vendors = read_source(spark, data_dir, "dim_vendor")
    return join_dimension(
        compact,
        TRIPS,
        vendors.select("vendor_id", "vendor_name", "fleet_class", "licensed_on"),
    )


def monthly_overview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each vendor's monthly totals, active days and trips per calendar day."""
    return summaries.monthly_overview(
        read_compact_fact(spark, data_dir, warehouse, TRIPS), TRIPS
    )


def date_range_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date = date(2019, 2, 10),
    last: date = date(2019, 9, 20),
) -> DataFrame:
    """Compute each vendor's totals over an inclusive date range, which may include partial months."""
    return summaries.range_totals(
        read_compact_fact(spark, data_dir, warehouse, TRIPS), TRIPS, first, last
    )


def month_to_date_arrays(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each vendor's cumulative month-to-date trips and fares as daily arrays."""
    return summaries.month_to_date(
        read_compact_fact(spark, data_dir, warehouse, TRIP_FARES), TRIP_FARES
    )


def weekday_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each vendor's mean trips and fares by day of week.

    Means include every occurrence of that weekday in the vendor's active months.
    """
    return summaries.weekday_profile(
        read_compact_fact(spark, data_dir, warehouse, TRIP_FARES), TRIP_FARES
    )


def peak_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    metric: str = "trip_count",
) -> DataFrame:
    """Find each vendor-month's highest, lowest and median day for a metric.

    Inactive days are included, and ties are broken by earliest date.
    """
    spec = TRIPS.only(metric)
    return summaries.peak_days(
        read_compact_fact(spark, data_dir, warehouse, spec), spec, metric
    )


def top_vendors_per_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    top: int = 10,
) -> DataFrame:
    """Return each month's top vendors by trip count, with their rank and name."""
    top_vendors = summaries.top_per_month(
        read_compact_fact(spark, data_dir, warehouse, TRIP_FARES), TRIP_FARES, top
    )
    enriched = join_dimension(
        top_vendors, TRIPS, read_source(spark, data_dir, "dim_vendor")
    )
    return enriched.select(
        MONTH, "vendor_rank", "vendor_id", "vendor_name", "trip_count", "fare_amount"
    )


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    metric: str = "trip_count",
    days: int = 7,
) -> DataFrame:
    """Return each vendor's daily metric with a trailing mean and day-over-day change, across month boundaries.

    There is one row per calendar day of a vendor's active months; days in other months count as 0.
    """
    spec = TRIPS.only(metric)
    return trends.daily_trend(
        read_compact_fact(spark, data_dir, warehouse, spec), spec, metric, days
    )


def monthly_growth(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    metric: str = "trip_count",
) -> DataFrame:
    """Compute each vendor's month-over-month and year-over-year growth for a metric.

    A month without trips counts as 0, and growth from 0 is null.
    """
    spec = TRIPS.only(metric)
    return trends.monthly_growth(
        read_compact_fact(spark, data_dir, warehouse, spec), spec, metric
    )


def vendor_churn(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count new, retained, returned and lost vendors per month.

    A vendor is new in its first month with trips, retained if it also had trips the month before, and otherwise
    returned. It is lost in a month without trips that follows one with trips.
    """
    return trends.monthly_churn(
        read_compact_fact(spark, data_dir, warehouse, TRIP_COUNTS), TRIP_COUNTS
    )


def vendor_activity_streaks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find each vendor's streaks of consecutive active days and the gaps between them."""
    return trends.activity_streaks(
        read_compact_fact(spark, data_dir, warehouse, TRIP_COUNTS), TRIP_COUNTS
    )


def daily_anomalies(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    metric: str = "trip_count",
    z: float = 3.0,
) -> DataFrame:
    """Return days more than ``z`` standard deviations from the vendor's mean for that month.

    Inactive days are included and can be flagged as outliers. A day exactly at the threshold is not flagged.
    """
    spec = TRIPS.only(metric)
    return anomalies.daily_anomalies(
        read_compact_fact(spark, data_dir, warehouse, spec), spec, metric, z
    )


def clipped_baselines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    metric: str = "trip_count",
    z: float = 3.0,
) -> DataFrame:
    """Compute each vendor-month's daily baseline by iterative sigma clipping, and list the outlier days.

    A large spike inflates the standard deviation and masks smaller ones, so days beyond ``z`` standard deviations
    are removed until none remain.
    """
    spec = TRIPS.only(metric)
    return anomalies.clipped_baselines(
        read_compact_fact(spark, data_dir, warehouse, spec), spec, metric, z
    )


def level_shifts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_days: int = 28,
    min_gain: float = 0.1,
) -> DataFrame:
    """Detect change points where a vendor's daily trip count shifts to a sustained new level.

    Each segment spans at least ``min_days`` days, and the fraction of the surrounding variance explained by
    a shift must exceed ``min_gain``.
    """
    compact = read_compact_fact(spark, data_dir, warehouse, TRIP_COUNTS)
    return shifts.level_shifts(compact, TRIP_COUNTS, min_days, min_gain)
