"""Test ownership hierarchy rollups against a naive traversal of each vendor's ancestors."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pytest

from monthfold.operators import hierarchy, joins
from monthfold.presets import TRIP_COUNTS
from tests.rows import compact_counts, create_df

MONTH = date(2020, 1, 1)


def check_groups(spark, parents: dict[int, int | None]) -> None:
    trip_counts = {
        vendor_id: vendor_id % 7 + 1
        for vendor_id in [*parents, 99_999]
        if vendor_id % 5
    }
    members = defaultdict(set)
    for vendor_id in trip_counts:
        owner = vendor_id
        while owner in parents and vendor_id not in members[owner]:
            members[owner].add(vendor_id)
            owner = parents[owner]

    compact_df = compact_counts(
        spark, {(vendor_id, MONTH): [count] for vendor_id, count in trip_counts.items()}
    )
    vendors_df = create_df(spark, "vendor_id bigint, parent bigint", parents.items())
    rows = hierarchy.rollup_hierarchy(
        compact_df, TRIP_COUNTS, vendors_df, "parent"
    ).collect()
    assert sorted(
        (row.owner_id, row.active_members, row.daily_trip_counts_array[30])
        for row in rows
    ) == sorted(
        (owner, len(group), sum(trip_counts[member] for member in group))
        for owner, group in members.items()
    )


def test_rollup_handles_long_chains_and_large_cycles(spark):
    chain = {vendor_id: vendor_id + 1 for vendor_id in range(200)}
    cycle = {1000 + i: 1000 + (i + 1) % 75 for i in range(75)}
    low_id_tail = {vendor_id: vendor_id + 1 for vendor_id in range(900, 1000)}
    check_groups(
        spark,
        chain
        | cycle
        | low_id_tail
        | {2001: 2001, 2002: 2001, 2003: None, 2004: 99_999},
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_random_hierarchy_with_low_doubling_limit_and_no_broadcast(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(hierarchy, "DOUBLINGS_PER_LADDER", 2)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(seed)
    check_groups(
        spark,
        {
            v: rng.choice([7, v - 1, v + 1, v + 2, rng.randrange(130)])
            for v in range(120)
        },
    )
