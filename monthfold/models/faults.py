"""Predict which devices will fail next month.

Most devices run warmer, draw more energy and hold less charge in the weeks before they fail, and return to
normal after a repair. A logistic regression learns this from month-end features and the next month's tickets.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import count_active_days
from monthfold.functions.dates import month_of, date_to_slot
from monthfold.functions.sql import all_not_null
from monthfold.models.device_health import HEALTH, SIGNALS, signal_mean
from monthfold.sources.folders import materialize
from monthfold.spec import MONTH, SLOTS

RECENT_DAYS = 10
REGULARIZATION = 0.05


def predict_faults(health: DataFrame, tickets: DataFrame, month: date) -> DataFrame:
    """Predict the probability of a fault in ``month`` for each device that reported in the previous month.

    No data from ``month`` or later leaks into the model. ``failed`` is the ground-truth label.
    """
    month = month.replace(day=1)
    examples = materialize(
        _build_labelled_examples(health.filter(F.col(MONTH) < month), tickets, month)
    )
    is_holdout = F.add_months(MONTH, 1) == month
    training = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)

    feature_names = list(_feature_columns())
    fault_rate, *means = training.agg(*map(F.avg, ["failed", *feature_names])).first()
    if fault_rate in (None, 0, 1):
        return holdout.select(
            HEALTH.key, F.lit(float(fault_rate or 0)).alias("fault_risk"), "failed"
        )

    vector = array_to_vector(
        F.array(
            *(
                F.coalesce(name, F.lit(mean or 0.0))
                for name, mean in zip(feature_names, means)
            )
        )
    )
    estimator = LogisticRegression(labelCol="failed", regParam=REGULARIZATION)
    model = estimator.fit(training.withColumn("features", vector))
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(holdout.withColumn("features", vector)).select(
        HEALTH.key, risk.alias("fault_risk"), "failed"
    )


def _feature_columns() -> dict[str, Column]:
    """Build month-end device features. Signal readings up to the latest repair are stale and are excluded."""
    post_repair_slots = F.coalesce("repair_slot", F.lit(SLOTS))
    features = {
        "repaired": F.col("repair_slot").isNotNull().cast("double"),
        "recent_activity": count_active_days(
            F.slice(HEALTH.count.array, 1, RECENT_DAYS)
        )
        / RECENT_DAYS,
    }
    for signal in SIGNALS:
        recent_mean = signal_mean(
            signal, lambda slot: (slot < RECENT_DAYS) & (slot < post_repair_slots)
        )
        baseline_mean = signal_mean(
            signal, lambda slot: (slot >= RECENT_DAYS) & (slot < post_repair_slots)
        )
        features |= {
            f"{signal}_level": recent_mean,
            f"{signal}_drift": recent_mean - baseline_mean,
        }
    return features


def _build_labelled_examples(
    health: DataFrame, tickets: DataFrame, holdout_month: date
) -> DataFrame:
    """Build features for each device and month, labelled with the following month's tickets."""
    faults = (
        tickets.filter(all_not_null(HEALTH.key, "failed_on"))
        .groupBy(HEALTH.key, month_of("failed_on").alias(MONTH))
        .agg(F.min(date_to_slot("failed_on")).alias("repair_slot"))
    )
    labels = faults.select(
        HEALTH.key, F.add_months(MONTH, -1).alias(MONTH), F.lit(1).alias("failed")
    )
    # Exclude months that predate the ticket history (e.g. from a reset clock), as all would be labelled healthy.
    (first_ticket_month,) = faults.agg(
        F.least(F.min(MONTH), F.lit(holdout_month)).cast("string")
    ).first()
    return (
        health.filter(
            F.col(MONTH) >= F.add_months(F.lit(first_ticket_month).cast("date"), -1)
        )
        .join(faults, HEALTH.row_keys, "left")
        .join(labels, HEALTH.row_keys, "left")
        .select(
            *HEALTH.row_keys,
            F.coalesce("failed", F.lit(0)).alias("failed"),
            *(feature.alias(name) for name, feature in _feature_columns().items()),
        )
    )
