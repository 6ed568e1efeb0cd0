"""Expand compact rows back to daily values. None of these transformations requires a shuffle."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import slot_to_date, days_in_month
from monthfold.functions.sql import identifier, aliased_expr
from monthfold.spec import MONTH, SLOT, SLOTS, FactSpec

DaySelection = Literal["active", "calendar", "slots"]


def explode_slots(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Return one row per slot, with its index and each metric's value."""
    slots = compact.select(
        *spec.row_keys, F.posexplode(F.arrays_zip(*spec.arrays)).alias(SLOT, "_day")
    )
    return slots.select(
        *spec.row_keys,
        SLOT,
        *(aliased_expr(f"_day.{identifier(m.array)}", m.name) for m in spec.metrics),
    )


def restore_date(slots: DataFrame, spec: FactSpec) -> DataFrame:
    """Add a date column derived from each row's month and slot."""
    return slots.withColumn(spec.date, slot_to_date(MONTH, SLOT))


def expand(
    compact: DataFrame, spec: FactSpec, days: DaySelection = "active"
) -> DataFrame:
    """Expand each compact row into one dated row per day.

    Args:
        days: ``"active"`` returns days with events and ``"calendar"`` returns every calendar day of the month.
            ``"slots"`` also returns padding slots, whose dates overlap the previous month, and adds the
            slot index to distinguish them. Use ``"calendar"`` for averages and window functions.
    """
    day_filters = {
        "active": F.col(spec.count.name) > 0,
        "calendar": F.col(SLOT) < days_in_month(MONTH),
        "slots": F.lit(True),
    }
    if days not in day_filters:
        raise ValueError(f"days must be one of {list(day_filters)}, not {days!r}")
    return restore_date(
        explode_slots(compact, spec).filter(day_filters[days]), spec
    ).select(
        *spec.row_keys,
        *([SLOT] if days == "slots" else []),
        spec.date,
        *(metric.name for metric in spec.metrics),
    )


def pivot_day_columns(
    compact: DataFrame, spec: FactSpec, metric_name: str | None = None
) -> DataFrame:
    """Pivot one metric into the columns ``day_0`` to ``day_30``, in slot order."""
    array = identifier(spec.metric(metric_name).array)
    return compact.select(
        *spec.row_keys,
        *(aliased_expr(f"{array}[{slot}]", f"day_{slot}") for slot in range(SLOTS)),
    )
