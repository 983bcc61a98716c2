"""Tests that compare the pair-finding operators with brute-force results."""

import random
from datetime import date, timedelta
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from curbstop.operators.intervals import contains_day, find_overlaps
from tests.support import to_multiset, evaluate_expression, create_df

INTERVAL_SCHEMA = "place int, who int, since date, till date"


def test_interval_includes_start_and_excludes_end(spark):
    day = date(2024, 1, 15)
    cases = [
        (day, None),
        (None, day),
        (None, None),
        (day + timedelta(1), None),
        (None, day + timedelta(1)),
    ]
    actual = evaluate_expression(
        spark,
        contains_day(col("since"), col("till"), day),
        "since date, till date",
        cases,
    )
    assert actual == [True, False, True, False, True]


@pytest.mark.parametrize(
    "few", [0, 15, 1000], ids=["by blocks", "mixed", "by comparison"]
)
def test_find_overlaps_matches_brute_force(spark, few):
    rng = random.Random(1)

    def sample_date():
        typical_date = date(2020, 1, 1) + timedelta(
            rng.randrange(rng.choice([4, 70, 5000]))
        )
        return rng.choices([typical_date, None, date.min, date.max], [20, 2, 1, 1])[0]

    rows = [
        (rng.randrange(12), rng.randrange(4), sample_date(), sample_date())
        for _ in range(300)
    ]
    rows += rows[:30]
    expected = set()
    for a, b in combinations(rows, 2):
        start = max(filter(None, [a[2], b[2]]), default=None)
        end = min(filter(None, [a[3], b[3]]), default=None)
        if (
            a[0] == b[0]
            and a[1] != b[1]
            and (start is None or end is None or start < end)
        ):
            expected.add((a[0], min(a[1], b[1]), max(a[1], b[1]), start, end))
    assert to_multiset(
        find_overlaps(
            create_df(spark, INTERVAL_SCHEMA, rows),
            ["place"],
            "who",
            "since",
            "till",
            few,
        )
    ) == to_multiset(expected)


def test_find_overlaps_scales_to_many_intervals_per_key(spark):
    start_date = date(1900, 1, 1)
    intervals = [
        (
            1,
            index,
            start_date + timedelta(3 * index),
            start_date + timedelta(3 * index + 4),
        )
        for index in range(30_000)
    ]
    assert (
        find_overlaps(
            create_df(spark, INTERVAL_SCHEMA, intervals),
            ["place"],
            "who",
            "since",
            "till",
        ).count()
        == 29_999
    )


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
    )
