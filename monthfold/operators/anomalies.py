"""Detect daily outliers within each month. Each compact row is self-contained, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_mean, array_stddev, to_date_order
from monthfold.functions.dates import dates_of_month
from monthfold.functions.outliers import remove_outliers, outlier_flags
from monthfold.spec import MONTH, FactSpec


def daily_anomalies(
    compact: DataFrame, spec: FactSpec, metric_name: str | None = None, z: float = 3.0
) -> DataFrame:
    """Return the days, including inactive ones, more than ``z`` standard deviations from their monthly mean."""
    metric = spec.metric(metric_name)
    values = F.col("_days")
    flagged = compact.withColumn("_days", to_date_order(metric.array)).select(
        *spec.row_keys,
        values,
        F.posexplode(outlier_flags(values, z, metric.is_integral)).alias(
            "_offset", "_outlying"
        ),
    )
    anomalies = flagged.filter("_outlying").select(
        *spec.keys,
        F.date_add(MONTH, "_offset").alias(spec.date),
        values[F.col("_offset")].alias(metric.name),
        array_mean(values).alias("month_mean"),
        array_stddev(values).alias("month_stddev"),
    )
    return anomalies.withColumn(
        "z_score",
        F.try_divide(F.col(metric.name) - F.col("month_mean"), "month_stddev"),
    )


def clipped_baselines(
    compact: DataFrame, spec: FactSpec, metric_name: str | None = None, z: float = 3.0
) -> DataFrame:
    """Compute monthly baselines with iterative sigma clipping, so that one outlier cannot mask another."""
    metric = spec.metric(metric_name)
    values = F.col("_days")
    inliers = F.col("_clipped.kept")
    dates = dates_of_month(MONTH)
    return (
        compact.withColumn("_days", to_date_order(metric.array))
        .withColumn("_clipped", remove_outliers(values, z, metric.is_integral))
        .select(
            *spec.row_keys,
            F.col("_clipped.rounds").alias("rounds"),
            # Equal values are removed together, so a day is an outlier exactly when its value is not an inlier.
            F.filter(
                dates, lambda _, offset: ~F.array_contains(inliers, values[offset])
            ).alias("outlier_dates"),
            array_mean(inliers).alias("baseline_mean"),
            array_stddev(inliers).alias("baseline_stddev"),
        )
    )
