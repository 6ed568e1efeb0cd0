"""Convert compact arrays to and from comma-separated strings, for tools that have no array type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from monthfold.functions import text
from monthfold.functions.sql import all_of, all_not_null
from monthfold.operators.pack import with_activity_flags
from monthfold.spec import MONTH, FactSpec

VALIDATION_ERROR = "flaw"


def encode_day_strings(
    compact: DataFrame, spec: FactSpec, string_cols: Mapping[str, str]
) -> DataFrame:
    """Serialize arrays to strings in slot order. ``string_cols`` maps each array to export to its string column name."""

    def is_integral(array: str) -> bool:
        return isinstance(compact.schema[array].dataType.elementType, IntegralType)

    return compact.select(
        *spec.row_keys,
        *(
            text.join_fields(array, is_integral(array)).alias(name)
            for array, name in string_cols.items()
        ),
    )


def validate_lines(
    lines: DataFrame, spec: FactSpec, string_cols: Mapping[str, str]
) -> DataFrame:
    """Add a ``flaw`` column with the first validation rule each line fails, or null if the line is valid."""
    fields = [
        (string_cols[metric.array], metric.is_integral) for metric in spec.metrics
    ]
    padding_error = F.when(
        ~all_of(text.has_zero_padding(name, MONTH) for name, _ in fields), "bad_padding"
    )
    return lines.withColumn(
        VALIDATION_ERROR,
        F.when(~all_not_null(*spec.row_keys) | (F.dayofmonth(MONTH) != 1), "bad_key")
        .when(
            all_of(
                text.has_plain_numbers(name, is_integral)
                for name, is_integral in fields
            ),
            padding_error,
        )
        .when(all_of(text.has_all_fields(name) for name, _ in fields), "bad_number")
        .otherwise("bad_length"),
    )


def add_line_status(
    validated: DataFrame, spec: FactSpec, line_id_col: str
) -> DataFrame:
    """Assign each line from :func:`validate_lines` a ``verdict``: its validation error, ``superseded`` or ``ok``.

    The latest valid lines are joined back on their unique ID, so a repeatedly exported month does not become a hot key.
    Both sides of the join share one shuffle exchange, which Spark reuses, so validation runs only once.
    """
    lines = validated.select(line_id_col, *spec.row_keys, VALIDATION_ERROR).repartition(
        line_id_col
    )
    latest_valid = lines.groupBy(spec.row_keys).agg(
        F.max(F.when(F.col(VALIDATION_ERROR).isNull(), F.col(line_id_col))).alias(
            line_id_col
        )
    )
    return lines.join(
        latest_valid.select(line_id_col, F.lit("ok").alias("_won")), line_id_col, "left"
    ).select(
        line_id_col,
        *spec.row_keys,
        F.coalesce(VALIDATION_ERROR, "_won", F.lit("superseded")).alias("verdict"),
    )


def decode_day_strings(
    validated: DataFrame,
    spec: FactSpec,
    string_cols: Mapping[str, str],
    line_id_col: str,
) -> DataFrame:
    """Parse the latest valid line per entity-month from :func:`validate_lines` into a typed compact row."""
    valid_lines = validated.filter(F.col(VALIDATION_ERROR).isNull())
    line_struct = F.struct(line_id_col, *(string_cols[array] for array in spec.arrays))
    latest = (
        valid_lines.groupBy(spec.row_keys)
        .agg(F.max_by(line_struct, line_id_col).alias("_line"))
        .select(*spec.row_keys, "_line.*")
    )
    arrays = (
        text.parse_fields(string_cols[metric.array], metric.dtype).alias(metric.array)
        for metric in spec.metrics
    )
    decoded = with_activity_flags(
        latest.select(*spec.row_keys, line_id_col, *arrays), spec
    )
    return decoded.select(
        *spec.row_keys, line_id_col, *spec.columns[len(spec.row_keys) :]
    )
