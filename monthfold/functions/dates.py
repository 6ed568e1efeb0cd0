"""Date helpers for the compact layout.

Slots are indexed backwards from the end of the month: slot 0 is always the last day. In short months, the
slots beyond the 1st are padding.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthfold.functions.sql import ColumnLike, as_column, identifier


def day_of(time: ColumnLike) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnLike) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(day_of(time), "month")


def days_in_month(day: ColumnLike) -> Column:
    return F.dayofmonth(F.last_day(day))


def dates_of_month(month: ColumnLike) -> Column:
    """Return all dates of the month starting on ``month``, in ascending order."""
    offsets = F.sequence(F.lit(0), days_in_month(month) - 1)
    return F.transform(offsets, lambda offset: F.date_add(month, offset))


def date_to_slot(time: ColumnLike) -> Column:
    """Return the slot index: the number of days remaining in the month, 0 to 30."""
    day = day_of(time)
    return F.datediff(F.last_day(day), day)


def slot_to_date(month: ColumnLike, slot: ColumnLike) -> Column:
    """Convert a slot index to its date. Padding slots map to the previous month."""
    return F.date_sub(F.last_day(month), as_column(slot))


def month_number(day: ColumnLike) -> Column:
    """Return a consecutive calendar month index for use in window range frames."""
    return F.year(day) * 12 + F.month(day)


def overlaps_months(
    start_col: str, end_col: str, months: Iterable[str], margin_days: int = 0
) -> Column:
    """Return true if the range between two date columns comes within ``margin_days`` of any of ``months``.

    Compares the raw columns with constants, so predicate pushdown can skip row groups using their statistics.
    """
    predicates = [
        f"{identifier(end_col)} >= date_sub(DATE '{month}', {margin_days}) "
        f"AND {identifier(start_col)} < date_add(last_day(DATE '{month}'), {margin_days + 1})"
        for month in months
    ]
    return F.expr(" OR ".join(predicates) or "false")


def month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the month containing ``day``."""
    return day.replace(day=1), day.replace(
        day=calendar.monthrange(day.year, day.month)[1]
    )
