"""Helpers for combining column names, Column objects and SQL strings.

Every Column method costs a dozen round trips to the JVM. Expressions that repeat for each metric or slot are
therefore written as SQL strings, which makes query plans for wide tables several times faster to build.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: ColumnLike) -> Column:
    """Return true if every column is non-null. Unlike ``dropna``, this accepts NaN and supports predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def aliased_expr(expression: str, name: str) -> Column:
    """Parse a SQL expression into a column aliased as ``name``."""
    return F.expr(f"{expression} AS {identifier(name)}")


def string_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
