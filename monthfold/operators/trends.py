"""Per-entity trends across compact rows: moving averages, growth, churn, streaks and inactivity gaps.

Every window covers one entity's months or days, so partition size is bounded by the date range, not event volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthfold.functions.arrays import trim_padding, zero_array
from monthfold.functions.dates import slot_to_date, days_in_month, month_number
from monthfold.operators.expand import expand
from monthfold.operators.summaries import monthly_totals
from monthfold.spec import MONTH, SLOT, FactSpec

SHORTEST_MONTH = 28
FIRST_SILENT = "first_silent_date"
LAST_SILENT = "last_silent_date"


def _month_window(spec: FactSpec) -> WindowSpec:
    return Window.partitionBy(*spec.keys).orderBy("_month_number")


def _add_month_number(compact: DataFrame) -> DataFrame:
    return compact.withColumn("_month_number", month_number(MONTH))


def daily_trend(
    compact: DataFrame,
    spec: FactSpec,
    metric_name: str | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Return each calendar day's value, trailing mean over ``window_days`` days and day-over-day change.

    Missing months are zero-filled. Slots are in reverse date order, so concatenating a month with the preceding
    months gives a contiguous series. The window therefore sorts compact rows, which are exploded to days only at the end.
    """
    if window_days < 1:
        raise ValueError("days must be at least 1")
    metric = spec.metric(metric_name)

    def lagged_month_values(lag: int) -> Column:
        values = F.first("_days").over(_month_window(spec).rangeBetween(-lag, -lag))
        return F.coalesce(
            values, zero_array(metric.dtype, days_in_month(F.add_months(MONTH, -lag)))
        )

    history = [
        lagged_month_values(offset + 1)
        for offset in range(math.ceil(window_days / SHORTEST_MONTH))
    ]
    series, slot = F.col("_series"), F.col(SLOT)
    trailing_sum = F.expr(
        " + ".join(f"_series[{SLOT} + {offset}]" for offset in range(window_days))
    )
    return (
        _add_month_number(
            compact.select(*spec.row_keys, trim_padding(metric.array).alias("_days"))
        )
        .select(*spec.row_keys, F.concat("_days", *history).alias("_series"))
        .withColumn(SLOT, F.explode(F.sequence(F.lit(0), days_in_month(MONTH) - 1)))
        .select(
            *spec.keys,
            slot_to_date(MONTH, slot).alias(spec.date),
            series[slot].alias(metric.name),
            (trailing_sum / window_days).alias("trailing_mean"),
            (series[slot] - series[slot + 1]).alias("day_change"),
        )
    )


def monthly_growth(
    compact: DataFrame, spec: FactSpec, metric_name: str | None = None
) -> DataFrame:
    """Compute month-over-month and year-over-year growth of each row's total.

    A missing month counts as 0, and growth from a baseline of 0 is null.
    """
    metric = spec.metric(metric_name)
    total = F.col(metric.name)
    baselines = {
        period: F.coalesce(
            F.max(total).over(_month_window(spec).rangeBetween(-lag, -lag)), F.lit(0)
        )
        for period, lag in (("month", 1), ("year", 12))
    }
    return _add_month_number(monthly_totals(compact, spec)).select(
        *spec.row_keys,
        total,
        *(
            baseline.alias(f"previous_{period}_{metric.label}")
            for period, baseline in baselines.items()
        ),
        *(
            F.try_divide(total - baseline, baseline).alias(f"{period}_growth")
            for period, baseline in baselines.items()
        ),
    )


def monthly_churn(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Count each month's active entities (new, retained or returned) and those lost since the previous month."""
    entity_window = Window.partitionBy(*spec.keys).orderBy(MONTH)
    previous_active_month = F.lag(MONTH).over(entity_window)
    next_month = F.add_months(MONTH, 1)
    transitions = compact.select(
        MONTH,
        F.when(previous_active_month.isNull(), "new")
        .when(F.add_months(previous_active_month, 1) == F.col(MONTH), "retained")
        .otherwise("returned")
        .alias("state"),
        F.when(~F.lead(MONTH).over(entity_window).eqNullSafe(next_month), "lost").alias(
            "next_state"
        ),
    )
    next_month_state = F.struct(
        next_month.alias(MONTH), F.col("next_state").alias("state")
    )
    states = transitions.select(
        F.inline(F.array(F.struct(MONTH, "state"), next_month_state))
    ).filter(F.col("state").isNotNull())
    return states.groupBy(MONTH).agg(
        F.count_if(F.col("state") != "lost").alias(f"active_{spec.entity}s"),
        *(
            F.count_if(F.col("state") == state).alias(f"{state}_{spec.entity}s")
            for state in ("new", "retained", "returned", "lost")
        ),
    )


def _idle_days_before(spec: FactSpec) -> Column:
    """Count inactive days since the entity's previous active day (null for its first). Expects one row per active day."""
    return (
        F.datediff(
            spec.date,
            F.lag(spec.date).over(Window.partitionBy(*spec.keys).orderBy(spec.date)),
        )
        - 1
    )


def activity_streaks(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Return each entity's streaks of consecutive active days, with their totals and the length of the preceding gap."""
    idle_days = F.col("idle_days_before")
    streak_id = F.count_if(idle_days > 0).over(
        Window.partitionBy(*spec.keys).orderBy(spec.date)
    )
    active_days = expand(compact.repartition(*spec.keys), spec).withColumn(
        "idle_days_before", _idle_days_before(spec)
    )
    streaks = (
        active_days.withColumn("_streak", streak_id)
        .groupBy(*spec.keys, "_streak")
        .agg(
            F.min(spec.date).alias("start_date"),
            F.max(spec.date).alias("end_date"),
            F.count("*").cast("int").alias("streak_days"),
            *(F.sum(metric.name).alias(metric.name) for metric in spec.metrics),
            F.max(F.when(idle_days > 0, idle_days)).alias("idle_days_before"),
        )
    )
    return streaks.drop("_streak")


def silences(
    active_days: DataFrame,
    spec: FactSpec,
    min_days: int = 3,
    only_before: Column | None = None,
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive inactive days between an entity's active days.

    ``only_before`` is an optional filter on the active day that follows each gap.
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    gaps = active_days.withColumn("silent_days", _idle_days_before(spec)).filter(
        F.col("silent_days") >= min_days
    )
    return (gaps if only_before is None else gaps.filter(only_before)).select(
        *spec.keys,
        F.date_sub(spec.date, "silent_days").alias(FIRST_SILENT),
        F.date_sub(spec.date, 1).alias(LAST_SILENT),
        "silent_days",
    )
