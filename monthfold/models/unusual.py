"""Rank device-months by multivariate anomaly score.

Each month is described by features derived from its daily arrays. The model is their mean and covariance, and
the score is the Mahalanobis distance from that mean. This also detects unusual combinations of individually
normal features, such as a warm device with a full battery.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.arrays import (
    array_mean,
    array_stddev,
    count_active_days,
    trim_padding,
)
from monthfold.functions.dates import days_in_month
from monthfold.models.device_health import HEALTH, SIGNALS, daily_means
from monthfold.operators.joins import join_skewed
from monthfold.sources.folders import materialize
from monthfold.spec import MONTH

SCORE_COLUMN = "unusual_score"
# A normal month scores about 1. Months above this threshold are excluded when the model is refitted.
NORMAL_SCORE_LIMIT = 2.0
# Added to the diagonal of the correlation matrix to keep it invertible when features are collinear.
RIDGE = 0.01


@dataclass(frozen=True)
class MonthlyBaseline:
    """Feature means and standard deviations, with a whitening matrix that decorrelates the features."""

    traits: list[str]
    means: np.ndarray
    spreads: np.ndarray
    whitening: np.ndarray

    def score(self, features: DataFrame) -> DataFrame:
        """Add the anomaly score and the feature with the largest absolute z-score."""
        z_scores = {
            f"{feature}_z": F.expr(
                f"coalesce(({feature} - {mean:.17e}) * {1 / stddev:.17e}, 0)"
            )
            for feature, mean, stddev in zip(self.traits, self.means, self.spreads)
        }
        whitened = [
            " + ".join(f"{w:.17e} * {z}" for w, z in zip(row, z_scores) if w)
            for row in self.whitening
        ]
        distance = F.expr(
            f"sqrt(({' + '.join(f'pow({component}, 2)' for component in whitened)}) / {len(whitened)})"
        )
        abs_z_scores = F.array(*map(F.abs, z_scores))
        top_index = (
            F.array_position(abs_z_scores, F.array_max(abs_z_scores)).cast("int") - 1
        )
        return features.withColumns(z_scores).withColumns(
            {
                SCORE_COLUMN: distance,
                "main_trait": F.lit(self.traits)[top_index],
                "main_trait_z": F.round(F.array(*z_scores)[top_index], 3),
            }
        )


def rank_anomalous_months(health: DataFrame) -> DataFrame:
    """Return each device-month's anomaly score, rank (1 is the most anomalous) and most extreme feature."""
    features = materialize(build_monthly_features(health))
    columns = [
        name
        for name in features.columns
        if name not in (*HEALTH.row_keys, "active_days")
    ]
    # Outliers inflate the initial variance estimates, which would mask them, so refit without them.
    initial = fit(features, columns)
    model = fit(
        initial.score(features).filter(F.col(SCORE_COLUMN) <= NORMAL_SCORE_LIMIT),
        columns,
        initial.spreads / 10,
    )
    scored = model.score(features).select(
        *HEALTH.row_keys, "active_days", SCORE_COLUMN, "main_trait", "main_trait_z"
    )
    return with_rank(scored).select("unusual_rank", *scored.columns)


def build_monthly_features(health: DataFrame) -> DataFrame:
    """Compute the share of active days and each daily series' mean, standard deviation and trend per device-month."""
    series = {
        "readings": F.transform(
            trim_padding(HEALTH.count.array), lambda count: F.log1p(count)
        )
    }
    series |= {signal: daily_means(signal) for signal in SIGNALS}
    active_days = count_active_days(HEALTH.count.array)
    features = [(active_days / days_in_month(MONTH)).alias("active_share")]
    for name in series:
        half = F.shiftright(F.size(name), 1)
        trend = array_mean(F.slice(name, 1, half)) - array_mean(
            F.slice(F.reverse(name), 1, half)
        )
        features += [
            array_mean(name).alias(f"{name}_level"),
            F.when(half > 0, array_stddev(name)).alias(f"{name}_spread"),
            trend.alias(f"{name}_trend"),
        ]
    return health.withColumns(series).select(
        *HEALTH.row_keys, active_days.alias("active_days"), *features
    )


def fit(
    df: DataFrame, columns: list[str], min_stddevs: np.ndarray | float = 1e-6
) -> MonthlyBaseline:
    """Fit the baseline from the feature means and covariance. Null features are imputed with the mean."""
    means = np.array([mean or 0.0 for mean in df.agg(*map(F.avg, columns)).first()])
    centred = df.selectExpr(
        *(
            f"coalesce({name} - {mean:.17e}, 0) AS {name}"
            for name, mean in zip(columns, means)
        )
    )
    products = centred.selectExpr(
        *(f"avg({a} * {b})" for a, b in combinations_with_replacement(columns, 2))
    ).first()

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = [value or 0.0 for value in products]
    covariance += np.triu(covariance, 1).T
    stddevs = np.maximum(np.sqrt(covariance.diagonal()), min_stddevs)
    correlation = covariance / np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 1 + RIDGE)
    return MonthlyBaseline(
        columns, means, stddevs, np.tril(np.linalg.inv(np.linalg.cholesky(correlation)))
    )


def with_rank(scored: DataFrame) -> DataFrame:
    """Rank by exact score, using cumulative row counts per score to avoid a global sort.

    Counts are accumulated within log-scale score buckets about 0.1% wide, so only the bucket totals go through
    a single partition.
    """

    def count_above(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("count").over(window), F.lit(0))

    scored = materialize(scored)
    counts = (
        scored.groupBy(SCORE_COLUMN)
        .count()
        .withColumn("_band", F.round(F.log1p(SCORE_COLUMN), 3))
    )
    bucket_totals = counts.groupBy("_band").agg(F.sum("count").alias("count"))
    bucket_offsets = bucket_totals.select(
        "_band", count_above("_band").alias("_in_higher_bands")
    )
    rank = F.col("_in_higher_bands") + count_above(SCORE_COLUMN, "_band") + 1
    ranks = materialize(
        counts.join(bucket_offsets, "_band").select(
            SCORE_COLUMN, rank.alias("unusual_rank")
        )
    )
    return join_skewed(
        scored,
        ranks,
        SCORE_COLUMN,
        spread_by=HEALTH.row_keys,
        lookup_rows=ranks.count(),
    )
