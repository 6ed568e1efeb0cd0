"""Forecast next month's daily counts from an entity's recent level and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import coalesce_to_zeros
from monthfold.functions.dates import dates_of_month, date_to_slot
from monthfold.operators.expand import expand
from monthfold.spec import MONTH, FactSpec

DAYS_PER_WEEK = 7
LOOKBACK_DAYS = (28, 14, 56, 7, 112)
PRIOR_EVENTS = (10, 2, 50)


class ForecastParams(NamedTuple):
    """``lookback`` is the number of days used to estimate the level. ``prior_events`` is added to each weekday's
    total (additive smoothing), which shrinks seasonality towards uniform for entities with little history.
    """

    lookback: int
    prior_events: int


def forecast_month(compact: DataFrame, spec: FactSpec, month: date) -> DataFrame:
    """Forecast each day of ``month`` for entities active in the previous month, using only earlier data.

    For evaluation, the result includes the actual count and a seasonal naive baseline: the count on the same
    weekday of the last observed week. Scans ``compact`` several times.
    """
    month = month.replace(day=1)
    params = fit(compact, spec, _previous_month(month))
    label = spec.count.label
    return _build_forecast_features(compact, spec, month).select(
        *spec.keys,
        spec.date,
        _forecast_count(params).alias(f"forecast_{label}"),
        F.col("actual").alias(f"actual_{label}"),
        F.col("baseline").alias(f"baseline_{label}"),
    )


def fit(compact: DataFrame, spec: FactSpec, validation_month: date) -> ForecastParams:
    """Return the parameters with the lowest absolute error on ``validation_month``, using a one-pass grid search."""
    candidates = [
        ForecastParams(*values) for values in product(LOOKBACK_DAYS, PRIOR_EVENTS)
    ]
    features = _build_forecast_features(compact, spec, validation_month)
    errors = features.agg(
        *(
            F.sum(F.abs(_forecast_count(params) - F.col("actual")))
            for params in candidates
        )
    ).first()
    return min(zip(candidates, errors), key=lambda scored: scored[1] or 0)[0]


def _previous_month(month: date) -> date:
    return (month - timedelta(days=1)).replace(day=1)


def _forecast_count(params: ForecastParams) -> Column:
    """Return the Poisson median at the expected rate, since the median minimizes absolute error."""
    level = f"last_{params.lookback} / least(age, {params.lookback})"
    seasonality = (
        f"(on_weekday + {params.prior_events}) / (if_flat + {params.prior_events})"
    )
    return F.expr(f"double(floor({level} * {seasonality} + 1 / 3))")


def _build_forecast_features(
    compact: DataFrame, spec: FactSpec, month: date
) -> DataFrame:
    """Return historical aggregates and the actual count for each entity and day of ``month``.

    ``on_weekday`` is the historical total for that weekday, and ``if_flat`` is its expected value without seasonality.
    """
    count = F.col(spec.count.name)
    days_ago = F.col("days_ago")
    history = expand(compact.filter(F.col(MONTH) < month), spec.only()).withColumns(
        {
            "days_ago": F.datediff(F.lit(month), spec.date),
            "weekday": F.weekday(spec.date),
        }
    )

    def sum_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    entity_stats = history.groupBy(*spec.keys).agg(
        F.max(MONTH).alias("latest_month"),
        F.max(days_ago).alias("age"),
        F.sum(count).alias("total"),
        F.array(
            *(
                sum_events_if(F.col("weekday") == weekday)
                for weekday in range(DAYS_PER_WEEK)
            )
        ).alias("by_weekday"),
        F.array(
            *(
                sum_events_if(days_ago == DAYS_PER_WEEK - day)
                for day in range(DAYS_PER_WEEK)
            )
        ).alias("last_week"),
        *(
            sum_events_if(days_ago <= days).alias(f"last_{days}")
            for days in LOOKBACK_DAYS
        ),
    )
    actuals = compact.filter(F.col(MONTH) == month).select(*spec.keys, spec.count.array)
    day_of_week = (F.dayofmonth(spec.date) - 1) % DAYS_PER_WEEK
    return (
        entity_stats.filter(F.col("latest_month") == _previous_month(month))
        .join(actuals, list(spec.keys), "left")
        .withColumn(spec.date, F.explode(dates_of_month(F.lit(month))))
        .withColumns(
            {
                "on_weekday": F.col("by_weekday")[F.weekday(spec.date)],
                "if_flat": F.col("total")
                * F.floor((F.col("age") + day_of_week) / DAYS_PER_WEEK)
                / F.col("age"),
                "baseline": F.col("last_week")[day_of_week],
                "actual": coalesce_to_zeros(spec.count.array, spec.count.dtype)[
                    date_to_slot(spec.date)
                ],
            }
        )
    )
