"""Totals, profiles and rankings computed directly from the compact arrays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.arrays import (
    count_active_days,
    to_date_order,
    month_total,
    running_totals,
)
from monthfold.functions.dates import days_in_month
from monthfold.functions.sql import identifier, aliased_expr
from monthfold.operators.expand import expand
from monthfold.spec import ACTIVITY_YEAR, MONTH, FactSpec


def _sum_metrics(spec: FactSpec) -> list[Column]:
    return [
        aliased_expr(f"sum({identifier(metric.name)})", metric.name)
        for metric in spec.metrics
    ]


def monthly_totals(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Return each row's keys and the monthly total of each metric."""
    return compact.select(*spec.row_keys, *map(month_total, spec.metrics))


def monthly_overview(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Return each row's totals, active day count and mean events per calendar day."""
    overview = compact.select(
        *spec.row_keys,
        days_in_month(MONTH).alias("days_in_month"),
        count_active_days(spec.count.array).alias("active_days"),
        *map(month_total, spec.metrics),
    )
    return overview.withColumn(
        f"{spec.count.label}_per_day", F.col(spec.count.name) / F.col("days_in_month")
    )


def range_totals(
    compact: DataFrame, spec: FactSpec, start_date: date, end_date: date
) -> DataFrame:
    """Return the active day count and totals for each entity with events from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the range ends on {end_date}, before it begins on {start_date}"
        )
    slot_bounds = {
        "_newest": F.greatest(F.datediff(F.last_day(MONTH), F.lit(end_date)), F.lit(0)),
        "_oldest": F.datediff(F.last_day(MONTH), F.lit(start_date)),
    }
    months_in_range = compact.filter(
        F.col(MONTH).between(start_date.replace(day=1), end_date)
    )
    sliced = months_in_range.withColumns(slot_bounds).withColumns(
        {
            array: F.expr(
                f"slice({identifier(array)}, _newest + 1, _oldest - _newest + 1)"
            )
            for array in spec.arrays
        }
    )
    return (
        monthly_overview(sliced, spec)
        .groupBy(*spec.keys)
        .agg(F.sum("active_days").cast("int").alias("active_days"), *_sum_metrics(spec))
        .filter(F.col("active_days") > 0)
    )


def month_to_date(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Return arrays of month-to-date running totals. Slot 0 holds the total for the whole month."""
    return compact.select(
        *spec.row_keys,
        *(
            running_totals(m.array, m.dtype).alias(
                "running_" + m.array.removeprefix("daily_")
            )
            for m in spec.metrics
        ),
    )


def weekday_profile(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Average each metric by entity and ISO weekday, over all calendar days in the entity's active months."""
    by_weekday = expand(compact, spec, "calendar").groupBy(
        *spec.keys, (F.weekday(spec.date) + 1).alias("iso_weekday")
    )
    return by_weekday.agg(
        F.count("*").cast("int").alias("calendar_days"),
        F.count_if(F.col(spec.count.name) > 0).cast("int").alias("active_days"),
        F.sum(spec.count.name).alias(spec.count.name),
        *(F.avg(metric.name).alias(f"mean_{metric.label}") for metric in spec.metrics),
    )


def peak_days(
    compact: DataFrame, spec: FactSpec, metric_name: str | None = None
) -> DataFrame:
    """Return each row's maximum and minimum daily values with their dates, and the median. Ties go to the earliest date."""
    metric = spec.metric(metric_name)
    sorted_values = F.col("_ranked")
    length = F.size("_ranked")

    def extremum_columns(prefix: str, value: Column) -> list[Column]:
        first_date = F.date_add(MONTH, F.array_position("_days", value).cast("int") - 1)
        return [
            first_date.alias(f"{prefix}_date"),
            value.alias(f"{prefix}_{metric.label}"),
        ]

    median = (
        sorted_values[F.shiftright(length - 1, 1)]
        + sorted_values[F.shiftright(length, 1)]
    ) / 2
    return (
        compact.withColumn("_days", to_date_order(metric.array))
        .withColumn("_ranked", F.sort_array("_days"))
        .select(
            *spec.row_keys,
            *extremum_columns("peak", sorted_values[length - 1]),
            *extremum_columns("low", sorted_values[0]),
            median.alias(f"median_{metric.label}"),
        )
    )


def top_per_month(
    compact: DataFrame, spec: FactSpec, top_n: int = 10, metric_name: str | None = None
) -> DataFrame:
    """Return the ``top_n`` entities per month with their totals. Ties are broken by the lowest key.

    Spark pushes the rank limit below the shuffle, so each task shuffles only its local top rows.
    """
    rank_col = f"{spec.entity}_rank"
    rank_window = Window.partitionBy(MONTH).orderBy(
        F.desc(spec.metric(metric_name).name), *spec.keys
    )
    ranked = monthly_totals(compact, spec).withColumn(
        rank_col, F.row_number().over(rank_window)
    )
    return ranked.filter(F.col(rank_col) <= top_n).select(
        MONTH, rank_col, *spec.keys, *(m.name for m in spec.metrics)
    )


def subtotals(
    totals: DataFrame, spec: FactSpec, attribute: str, attribute_grain: str
) -> DataFrame:
    """Roll up entity counts and totals by attribute and month, by attribute and year, by attribute, and overall.

    ``totals`` is the output of :func:`monthly_totals` joined with the attribute. The ``grain`` column names the
    aggregation level, which distinguishes subtotal nulls from null attribute values.
    """
    grain = F.lit(["month", "year", attribute_grain, "all"])[
        F.bit_count(F.grouping_id())
    ]
    rolled_up = (
        totals.withColumn(ACTIVITY_YEAR, F.year(MONTH))
        .rollup(attribute, ACTIVITY_YEAR, MONTH)
        .agg(
            grain.alias("grain"),
            F.count_distinct(*spec.keys).alias(f"{spec.entity}_count"),
            *_sum_metrics(spec),
        )
    )
    return rolled_up.select(
        "grain", *(name for name in rolled_up.columns if name != "grain")
    )
