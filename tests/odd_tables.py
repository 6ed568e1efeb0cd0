"""A small dataset of edge-case rows. All of it, including the corrupted archive text, is synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.rows import write_source

NAN, INF = float("nan"), float("inf")
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
IDS = [None, LOWEST_ID, HIGHEST_ID, HIGHEST_ID - 1, 0, 1, 2, 2, 2, 2, 3, 4, 5, 6]

# Month ends for every month length, cutoff dates, DST transitions, the Gregorian cutover, and the far past and future.
EDGE_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "0002-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:45:00",
        "1970-01-01 00:15:00",
        "2008-12-31 23:59:59.999999",
        "2009-01-01 00:00:00",
        "2009-01-31 23:59:59.999999",
        "2019-02-09 23:59:59",
        "2019-02-10 00:00:00",
        "2019-02-14 23:59:59",
        "2019-02-15 00:00:00",
        "2019-02-28 23:50:00",
        "2019-03-01 00:20:00",
        "2019-03-10 01:45:00",
        "2019-03-10 02:15:00",
        "2019-03-10 03:10:00",
        "2019-08-31 23:59:59",
        "2019-09-01 00:00:00",
        "2019-09-20 23:59:59",
        "2019-09-21 00:00:00",
        "2019-09-30 23:59:59.999999",
        "2019-10-01 00:00:00",
        "2019-11-03 01:30:00",
        "2019-12-31 23:30:00",
        "2020-01-01 00:00:00.000001",
        "2020-02-29 12:00:00",
        "2020-03-31 00:00:00",
        "2020-04-02 23:59:59",
        "2020-04-03 00:00:00",
        "9998-12-31 23:59:59",
    )
]


def _random_time(rng: random.Random) -> datetime | None:
    typical_time = datetime(2020, 1, 1) + timedelta(
        days=rng.randrange(95), minutes=15 * rng.randrange(12)
    )
    return rng.choices([None, rng.choice(EDGE_TIMES), typical_time], [1, 8, 11])[0]


def _random_amount(rng: random.Random) -> float | None:
    return rng.choices(
        [rng.choice([NAN, INF, -INF, 1e9]), None, -0.0, rng.randrange(-20, 200) / 4],
        [1, 9, 3, 50],
    )[0]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def edge_case_trips(rng: random.Random, count: int = 900) -> list[dict]:
    rows = []
    for _ in range(count):
        pickup_time = _random_time(rng)
        delivery_delay = timedelta(days=rng.choice([-1, 0, 1, 1, 1, 2, 90]))
        amount_columns = "trip_distance fare_amount extra mta_tax improvement_surcharge tip_amount tolls_amount total_amount"
        rows.append(
            {
                "vendor_id": rng.choice(IDS),
                "pickup_datetime": pickup_time,
                "dropoff_datetime": _random_time(rng),
                "passenger_count": rng.choice([None, 0, 1, 3, -1, 2**31 - 1]),
                "pickup_zone_id": rng.choice(IDS),
                "dropoff_zone_id": rng.choice(IDS),
                "payment_type": rng.choice(
                    [None, "", "  ", " Card", "card ", "\tcard", "CHÈQUE", "Unknown"]
                ),
                "trip_note": rng.choice([None, None, "", 'a,"b"\n🚕' * 500]),
                "delivered_on": (pickup_time or datetime(2020, 1, 1)).date()
                + delivery_delay,
                **{column: _random_amount(rng) for column in amount_columns.split()},
            }
        )
    redelivered_rows = [
        {**row, "delivered_on": row["delivered_on"] + timedelta(days=40)}
        for row in rows[:30]
    ]
    return _with_duplicates(rng, rows + redelivered_rows)


def edge_case_readings(rng: random.Random, count: int = 600) -> list[tuple]:
    received_at = datetime(2020, 5, 1)
    rows = [
        (
            n,
            rng.choice(IDS),
            _random_time(rng),
            _random_amount(rng),
            _random_amount(rng),
            rng.choice([None, -5, 0, 60, 90]),
            received_at,
        )
        for n in rng.sample(range(-count, count), count)
    ]
    return _with_duplicates(rng, rows)


def edge_case_hits(rng: random.Random, count: int = 900) -> list[tuple]:
    sites = [None, "", "a.example", "a.example", "a.example", "A.example", "a.example "]
    rows = [
        (
            n,
            rng.choice(sites),
            rng.choice(IDS),
            _random_time(rng),
            None,
            "/",
            datetime(2020, 5, 1),
        )
        for n in range(count)
    ]
    return _with_duplicates(rng, rows)


def _random_date(rng: random.Random) -> date | None:
    timestamp = _random_time(rng)
    return timestamp and timestamp.date()


def _random_archive_text(rng: random.Random, valid_fields: list[str]) -> str | None:
    fields = rng.choices(valid_fields, k=28) + rng.choices(
        ["0", " 00", "1"], [10, 10, 1], k=3
    )
    if rng.random() < 0.2:
        invalid_fields = [
            "",
            " ",
            "n/a",
            "1e3",
            "+1",
            "1.",
            ".5",
            "1.234",
            "1234567890",
            "٣",
            "0\n",
            "\t0",
            "1 2",
            "-0",
        ]
        fields[rng.choice([0, 7, 30])] = rng.choice(invalid_fields)
    return rng.choices(
        [",".join(fields), None, "", ",".join(fields[1:]), ",".join(fields) + ","],
        [30, 1, 1, 1, 1],
    )[0]


def edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    months = [
        None,
        date(2012, 2, 1),
        date(2013, 2, 1),
        date(2013, 4, 1),
        date(2013, 4, 2),
        date(2020, 1, 1),
    ]
    parent_by_vendor = {
        LOWEST_ID: LOWEST_ID,
        HIGHEST_ID: 1,
        1: 2,
        2: 3,
        3: 1,
        4: 99,
        5: 7,
        7: 4,
        8: None,
    }
    restatements = [
        (
            n,
            rng.choice(IDS),
            _random_date(rng),
            rng.choice(["set", "set", "void", "void", "SET", "hold", None]),
            rng.choice([None, -1, 0, 3, 8, HIGHEST_ID]),
            _random_amount(rng),
            datetime(2020, rng.choice([5, 6]), 1),
        )
        for n in range(400)
    ]
    return {
        "trips": edge_case_trips(rng),
        "device_readings": edge_case_readings(rng),
        "web_hits": edge_case_hits(rng),
        "dim_vendor": [
            (
                vendor_id,
                rng.choice([None, "Same Name"]),
                rng.choice([None, "van", "Van", "van "]),
                parent_id,
                _random_date(rng),
            )
            for vendor_id, parent_id in parent_by_vendor.items()
        ],
        "dim_zone": [
            (zone_id, "Zone", rng.choice([None, "North", "north"]))
            for zone_id in (LOWEST_ID, 1, 2, 3, 4, 50)
        ],
        "dim_device": [
            (device_id, vendor_id, rng.choice([None, "K1", "k1"]))
            for device_id, vendor_id in {
                HIGHEST_ID: 2,
                1: 99,
                2: 2,
                3: None,
                50: 1,
            }.items()
        ],
        "vendor_tiers": [
            (
                n,
                rng.choice(IDS),
                _random_date(rng),
                rng.choice([None, "gold", "Gold", ""]),
            )
            for n in range(120)
        ],
        "device_faults": [(n, rng.choice(IDS), _random_date(rng)) for n in range(30)],
        "day_restatements": _with_duplicates(rng, restatements),
        "archive_months": [
            (
                n,
                rng.choice(IDS),
                rng.choice(months),
                _random_archive_text(rng, ["0", "7", " 007 ", "999999999"]),
                _random_archive_text(
                    rng, ["0", "-0.00", "-12.5", " 3.25", "999999999.99"]
                ),
            )
            for n in range(300)
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    for table_name, rows in edge_case_tables(seed).items():
        write_source(data_dir, table_name, rows)
    return str(data_dir)
