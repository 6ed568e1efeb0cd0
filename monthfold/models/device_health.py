"""Compact monthly device rows used to train the device models.

Gauges are not additive, but their sums and reading counts are. Storing both in the daily arrays lets the mean
over any subset of days be computed from a single row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_total, mask_slots
from monthfold.operators.pack import compact_monthly
from monthfold.operators.rollup import deduplicate_events
from monthfold.presets import READINGS
from monthfold.spec import Metric

# Source column and valid range of each signal. Out-of-range values, including NaN, are sensor errors.
SIGNALS = {
    "temperature": ("temperature_c", -60, 150),
    "battery": ("battery_pct", 0, 100),
    "energy": ("energy_wh", 0, 1e9),
}

HEALTH = replace(
    READINGS,
    measures=tuple(
        Metric.sum(f"{signal}_{stat}", f"daily_{signal}_{stat}_array")
        for signal in SIGNALS
        for stat in ("sums", "counts")
    ),
    flags=False,
)


def compact_health(readings: DataFrame) -> DataFrame:
    """Compact each signal's valid values into monthly rows. Energy is log-transformed to dampen spikes."""
    measure_cols = {}
    for signal, (column, min_value, max_value) in SIGNALS.items():
        is_valid = F.col(column).between(min_value, max_value)
        measure_cols[f"{signal}_sums"] = F.when(
            is_valid, F.log1p(column) if signal == "energy" else F.col(column)
        )
        measure_cols[f"{signal}_counts"] = is_valid.cast("int")
    signal_cols = [column for column, *_ in SIGNALS.values()]
    deduplicated = deduplicate_events(
        readings, "reading_id", [*HEALTH.keys, HEALTH.time, *signal_cols]
    )
    return compact_monthly(deduplicated.withColumns(measure_cols), HEALTH, "drop")


def signal_mean(signal: str, slot_filter: Callable[[Column], Column]) -> Column:
    """Return the signal's mean over the slots matching ``slot_filter``, or null if they have no readings."""
    total, count = (
        array_total(mask_slots(f"daily_{signal}_{stat}_array", slot_filter), "double")
        for stat in ("sums", "counts")
    )
    return F.try_divide(total, count)


def daily_means(signal: str) -> Column:
    """Return the signal's daily means, latest first, skipping days without readings."""
    return F.array_compact(
        F.zip_with(
            f"daily_{signal}_sums_array", f"daily_{signal}_counts_array", F.try_divide
        )
    )
