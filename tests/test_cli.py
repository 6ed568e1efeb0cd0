"""Test the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from monthfold import plans
from monthfold.cli import main
from monthfold.presets import CAMEL_CASE_TRIPS, TRIPS
from tests.rows import create_df, make_trip, write_source


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(plans.__all__) <= set(capsys.readouterr().out.split())


def test_retention_date_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["expire_old_days"])
    assert "required: --keep-from" in capsys.readouterr().err


def test_report_reads_table_built_by_previous_command(spark, tmp_path, capsys):
    data_dir = write_source(
        tmp_path / "data",
        "trips",
        [make_trip(7, "2021-05-31"), make_trip(7, "2021-06-01")],
    )
    warehouse = ["--warehouse", str(tmp_path / "tables")]
    output = str(tmp_path / "result")
    main(["build_compact_fact", "--data", data_dir, *warehouse])
    assert "daily_trip_counts_array" in capsys.readouterr().out

    main(
        [
            "drill_down_month",
            *warehouse,
            "--vendor-id=7",
            "--month=2021-05-01",
            "--output",
            output,
        ]
    )
    assert [row.trip_date for row in spark.read.parquet(output).collect()] == [
        date(2021, 5, 31)
    ]

    main(
        [
            "drill_down_month",
            *warehouse,
            "--vendor-id=7",
            "--month=2021-06-01",
            "--days=slots",
            f"--output={output}2",
        ]
    )
    assert sorted(row.trip_date for row in spark.read.parquet(f"{output}2").collect())[
        ::30
    ] == [
        date(2021, 5, 31),
        date(2021, 6, 30),
    ]


def test_single_command_loads_and_validates_published_files(spark, tmp_path):
    input_dir = tmp_path / "yellow cabs"
    output = str(tmp_path / "totals")
    df = (
        create_df(spark, "trips", [make_trip(7, "2021-05-31")])
        .select(TRIPS.sources)
        .toDF(*CAMEL_CASE_TRIPS.sources)
    )
    legacy_df = df.withColumnRenamed("tpepPickupDateTime", "lpepPickup")
    legacy_df.write.parquet(str(input_dir / "older"))
    legacy_df.selectExpr(
        "*", "0.5D AS improvementSurcharge", "'x' AS remark"
    ).write.parquet(str(input_dir / "recent"))

    command = [
        "load_published_files",
        f"--data={input_dir}",
        "--options",
        "recursiveFileLookup=true",
    ]
    command += [f"--warehouse={tmp_path / 'tables'}", "--database=published"]
    with pytest.raises(ValueError, match="no column.*tpepPickupDateTime"):
        main(command)
    main([*command, "--columns", "pickup_datetime=lpepPickup", "--output", output])
    assert spark.read.parquet(output).first()[:9] == (
        "7",
        date(2021, 5, 1),
        2,
        0.5,
        1,
        2,
        0,
        0.0,
        20.0,
    )
    assert spark.sql("SELECT count(*), count(remark) FROM published.trips").first() == (
        2,
        1,
    )
    assert spark.sql(
        "SELECT total_fareAmount FROM published.fact_vendor_daily_activity"
    ).collect() == [(20.0,)]
