"""Tests comparing entity similarity search with a brute-force correlation matrix."""

from __future__ import annotations

import random
import statistics
from datetime import date

import pytest

from monthfold.operators.similarity import find_similar_entities
from monthfold.presets import TRIP_COUNTS
from tests.rows import compact_counts, month_length

MONTHS = [date(2019, 2, 1), date(2019, 4, 1), date(2020, 1, 1)]


@pytest.mark.parametrize("block_size", [5, 1024])
def test_top_matches_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    counts = {
        (vendor_id, month): [rng.randrange(4) for _ in range(31)]
        for vendor_id in range(30)
        for month in rng.sample(MONTHS, rng.randint(1, 3))
    }
    counts |= {
        (correlated_id, MONTHS[0]): [0, 0, correlated_id]
        for correlated_id in range(100, 106)
    }
    counts |= {
        (constant_id, month): [10**9 + 7] * 31
        for constant_id in (200, 201)
        for month in MONTHS
    }

    series = {
        vendor_id: [
            count
            for month in MONTHS
            for count in [*counts.get((vendor_id, month), []), *[0] * 31][
                : month_length(month)
            ]
        ]
        for vendor_id, _ in counts
        if vendor_id < 200
    }
    expected = []
    for vendor_id, values in series.items():
        other_ids = series.keys() - {vendor_id}
        scores = [
            (-round(statistics.correlation(values, series[other_id]), 6), other_id)
            for other_id in other_ids
        ]
        top_matches = enumerate(sorted(scores)[:3], start=1)
        expected += [
            (vendor_id, rank, other_id, -score)
            for rank, (score, other_id) in top_matches
            if score < 0
        ]

    actual_df = find_similar_entities(
        compact_counts(spark, counts), TRIP_COUNTS, block_size=block_size
    )
    assert sorted(actual_df.collect()) == sorted(expected)
