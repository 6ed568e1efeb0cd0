"""Serialization, parsing and validation of slot arrays as comma-separated strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthfold.functions.dates import days_in_month
from monthfold.functions.sql import ColumnLike, as_column
from monthfold.spec import SLOTS

# Patterns for a single valid field, excluding surrounding spaces.
COUNT_FIELD = r"[0-9]{1,9}"
AMOUNT_FIELD = r"-?[0-9]{1,9}(?:\.[0-9]{1,2})?"


def format_amount(amount: Column) -> Column:
    """Format to two decimal places, with no exponent or negative zero. Non-finite amounts become empty strings."""
    return F.coalesce(
        amount.try_cast("decimal(38,2)").cast("string"),
        F.when(
            F.abs(amount) < float("inf"), F.format_string("%.2f", amount.cast("double"))
        ),
        F.lit(""),
    )


def join_fields(values: ColumnLike, integral: bool) -> Column:
    fields = (
        as_column(values).cast("array<string>")
        if integral
        else F.transform(values, format_amount)
    )
    return F.array_join(fields, ",")


def parse_fields(text: ColumnLike, dtype: str) -> Column:
    return F.split(text, ",").try_cast(f"array<{dtype}>")


def has_all_fields(text: ColumnLike) -> Column:
    """Return true if there is exactly one field per slot, counting empty fields."""
    return F.size(F.split(text, ",", SLOTS + 1)).eqNullSafe(SLOTS)


def has_plain_numbers(text: ColumnLike, integral: bool) -> Column:
    """Return true if there is exactly one field per slot and each matches the count or amount pattern."""
    field_pattern = f" *+{COUNT_FIELD if integral else AMOUNT_FIELD} *+"
    return as_column(text).rlike(
        rf"\A{field_pattern}(?:,{field_pattern}){{{SLOTS - 1}}}\z"
    )


def has_zero_padding(text: ColumnLike, month: ColumnLike) -> Column:
    """Return true if all padding fields are zero. Assumes the text passes :func:`has_plain_numbers`."""
    padding = F.call_function(
        "substring_index", as_column(text), F.lit(","), days_in_month(month) - SLOTS
    )
    return ~padding.rlike("[1-9]")
