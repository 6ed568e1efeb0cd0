"""Data quality rules for late, out-of-range, invalid and duplicate trips, and validation of restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import day_of, month_of
from monthfold.functions.sql import identifier, all_not_null
from monthfold.operators.joins import bloom_filter
from monthfold.presets import TRIPS

FIRST_PLAUSIBLE_DAY = date(2009, 1, 1)
DELIVERY_DATE = "delivered_on"


def is_late() -> Column:
    """Return true if the row was delivered more than one day after the pickup date. Null if the pickup time is null."""
    return F.datediff(DELIVERY_DATE, day_of(TRIPS.time)) > 1


def is_pickup_out_of_range() -> Column:
    """Return true if the pickup is before ``FIRST_PLAUSIBLE_DAY`` or after the delivery date. Null if the pickup time is null."""
    return ~day_of(TRIPS.time).between(FIRST_PLAUSIBLE_DAY, F.col(DELIVERY_DATE))


def _reject_reason() -> Column:
    return (
        F.when(F.col(TRIPS.key).isNull(), "null_vendor")
        .when(F.col(TRIPS.time).isNull(), "null_pickup")
        .when(is_pickup_out_of_range(), "stray_pickup")
    )


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a null vendor or a null or out-of-range pickup time, adding a ``reject_reason`` column."""
    return trips.withColumn("reject_reason", _reject_reason()).filter(
        F.col("reject_reason").isNotNull()
    )


def accepted_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips, deduplicated within and across delivery dates."""
    return trips.filter(_reject_reason().isNull()).drop(DELIVERY_DATE).distinct()


def quality_report(trips: DataFrame) -> DataFrame:
    """Count rows that would be dropped from or distort the fact tables, per vendor and delivery month.

    The first pass shuffles only row hashes. The second compares candidate duplicates on all columns and counts
    the remaining rows map-side. Hash collisions are therefore never reported as duplicates.
    """
    quality_checks = {
        "null_pickups": F.col(TRIPS.time).isNull(),
        "stray_pickups": is_pickup_out_of_range(),
        "late_rows": is_late(),
        "negative_totals": F.col("total_amount") < 0,
        "null_measures": ~all_not_null(*(measure.source for measure in TRIPS.measures)),
    }
    columns = [identifier(name) for name in trips.columns]
    hashed = trips.withColumn("_hash", F.xxhash64(*columns))
    bloom, maybe_duplicate = bloom_filter(
        hashed.groupBy("_hash").count().filter("count > 1"), ["_hash"]
    )
    month = month_of(DELIVERY_DATE).alias("delivery_month")
    candidate_row = F.when(maybe_duplicate, F.struct(*columns))
    counts = (
        hashed.join(bloom, maybe_duplicate, "left")
        .groupBy(TRIPS.key, month, candidate_row.alias("_suspect"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    return counts.groupBy(TRIPS.key, "delivery_month").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *quality_checks)),
        F.sum(
            F.when(F.isnotnull("_suspect"), F.col("row_count") - 1).otherwise(0)
        ).alias("repeated_rows"),
    )


def payment_key() -> Column:
    """Normalize the payment type: trimmed and lowercased, or ``unknown`` if null or blank."""
    normalized = F.lower(F.trim("payment_type"))
    return F.when(F.trim("payment_type") != "", normalized).otherwise("unknown")


def _is_valid_restatement() -> Column:
    change_kind = F.col("change_kind")
    is_valid_change = (change_kind == "void") | (
        (change_kind == "set") & (F.col("stated_trips") > 0)
    )
    return (all_not_null(TRIPS.key, TRIPS.date) & is_valid_change).eqNullSafe(True)


def invalid_restatements(restatements: DataFrame) -> DataFrame:
    """Return restatements with a null vendor or date, an unknown change kind, or a ``set`` without a positive count."""
    return restatements.filter(~_is_valid_restatement())


def restated_days(restatements: DataFrame) -> DataFrame:
    """Convert valid restatements to daily rows of trip counts and fares. Voided days are set to zero."""
    is_set = F.col("change_kind") == "set"
    return restatements.filter(_is_valid_restatement()).withColumns(
        {
            TRIPS.count.daily: F.when(is_set, F.col("stated_trips")).otherwise(0),
            TRIPS.metric("fare_amount")
            .daily: F.when(is_set, F.col("stated_fare"))
            .otherwise(0.0),
        }
    )
