"""Tests for encoding, validating and decoding day strings. All malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from monthfold import compact_monthly, plans
from monthfold.functions.text import format_amount
from monthfold.operators import strings
from monthfold.plans.exchange import TEXT_COLUMNS
from monthfold.presets import TRIP_FARES
from tests.compare import assert_same_rows
from tests.rows import create_df, make_trip, write_source


def test_amounts_have_two_decimals_and_no_exponent(spark):
    cases = [
        (-0.0, "0.00"),
        (-0.004, "0.00"),
        (-12.5, "-12.50"),
        (0.1 + 0.2, "0.30"),
        (1e-9, "0.00"),
        (12345678.5, "12345678.50"),
        (1e20, "1" + "0" * 20 + ".00"),
        (-1e40, "-1" + "0" * 40 + ".00"),
        (float("nan"), ""),
        (float("-inf"), ""),
    ]
    df = create_df(spark, "amount double, text string", cases)
    assert [row[0] for row in df.select(format_amount(F.col("amount"))).collect()] == [
        text for _, text in cases
    ]


def test_encode_decode_round_trip(spark):
    trips = [
        make_trip(1, "2019-02-01", -12.5),
        make_trip(1, "2019-02-28", 123456789.25),
        make_trip(2, "2020-01-01", None),
    ]
    compact_df = compact_monthly(create_df(spark, "trips", trips), TRIP_FARES)
    text_cols = {array: TEXT_COLUMNS[array] for array in TRIP_FARES.arrays}
    encoded_df = strings.encode_day_strings(
        compact_df, TRIP_FARES, text_cols
    ).withColumn("line_id", F.col("vendor_id"))
    decoded_df = strings.decode_day_strings(
        strings.validate_lines(encoded_df, TRIP_FARES, text_cols),
        TRIP_FARES,
        text_cols,
        "line_id",
    )
    assert_same_rows(decoded_df.drop("line_id"), compact_df)


def test_invalid_lines_are_quarantined_unchanged_and_do_not_supersede_valid_lines(
    spark, warehouse, tmp_path
):
    april = date(2012, 4, 1)
    zeros = ",".join("0" * 31)
    lines = [
        (1, 5, april, "1" + zeros[1:], zeros),
        (2, 5, april, " 02 " + zeros[1:], zeros[:-1] + "-0.00"),
        (3, 5, april, zeros + "\n", zeros),
        (4, 5, april, zeros, zeros + ".01"),
        (5, 5, april, zeros * 1000, zeros),
        (6, None, april, zeros, zeros),
    ]
    data_dir = write_source(tmp_path, "archive_months", lines)
    statuses = [
        row.verdict
        for row in sorted(plans.validate_day_strings(spark, data_dir).collect())
    ]
    assert statuses == [
        "superseded",
        "ok",
        "bad_number",
        "bad_padding",
        "bad_length",
        "bad_key",
    ]

    (decoded_row,) = plans.decode_day_strings(spark, data_dir, warehouse).collect()
    assert (decoded_row.line_id, decoded_row.daily_trip_counts_array[0]) == (2, 2)
    quarantined_df = spark.table(warehouse.name_of("quarantined_archive_lines")).drop(
        "flaw"
    )
    assert sorted(quarantined_df.collect()) == lines[2:]
