"""Test that block-wise operators match a single window per key, regardless of block size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.intervals import interval_join
from footfall.operators.ordered import (
    as_of_join,
    rank_by_count,
    running_aggregate,
    with_neighbours,
)
from footfall.sources.literals import create_literal_df
from tests.comparing import assert_same_result, to_sorted_rows

_rng = random.Random(3)
EVENTS = [
    (_rng.choice("aaabc"), _rng.randrange(-150, 150), number) for number in range(300)
]


@pytest.fixture
def events(spark):
    df = create_literal_df(spark, EVENTS, "key string, second long, number long")
    return df.withColumn("time", F.timestamp_seconds("second"))


@pytest.mark.parametrize("block_width", [1, 7, 1000])
@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregate_matches_window_aggregate(events, block_width, aggregate):
    df = events.withColumn("value", F.expr("if(number % 5 = 0, number - 99, NULL)"))
    expected_col = aggregate("value").over(Window.partitionBy("key").orderBy("second"))
    actual_df = running_aggregate(
        df, ["key"], "second", block_width, aggregate, ["value"]
    )
    assert_same_result(actual_df, df.withColumn("value", expected_col))


@pytest.mark.parametrize("block_seconds", [1, 7, 1000])
def test_with_neighbours_matches_lag_and_lead(events, block_seconds):
    window = Window.partitionBy("key").orderBy("time", "number")
    expected_cols = {
        "previous": F.lag("number").over(window),
        "next": F.lead("number").over(window),
    }
    actual_df = with_neighbours(
        events, "key", "time", "number", "number", block_seconds
    )
    assert_same_result(actual_df, events.withColumns(expected_cols))


@pytest.mark.parametrize("block_seconds", [3, 10, 1000])
@pytest.mark.parametrize("least_gap", [0, 1])
def test_as_of_join(events, block_seconds, least_gap):
    right_df = events.filter("number % 4 = 0")
    joined_df = as_of_join(
        events, right_df, ["key"], ("time", "time"), (least_gap, 10), block_seconds
    )
    expected = []
    for key, second, number in EVENTS:
        candidates = [
            row
            for row in EVENTS[::4]
            if row[0] == key and least_gap <= second - row[1] <= 10
        ]
        expected.append((number, max(candidates)[2] if candidates else None))
    assert (
        to_sorted_rows(joined_df.selectExpr("number", "match.number AS matched"))
        == expected
    )


def test_rank_by_count_assigns_consecutive_ranks_per_key(events):
    counts_df = events.withColumn("count", F.col("number") % 3)
    rows = to_sorted_rows(
        rank_by_count(counts_df, "key", "count", "number").select(
            "key", "rank", "count"
        )
    )
    for key in "abc":
        _, ranks, counts = zip(*(row for row in rows if row[0] == key))
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert list(counts) == sorted(counts, reverse=True)
    assert len(rows) == len(EVENTS)


def test_interval_join_includes_both_bounds_and_skips_reversed_intervals(spark, events):
    bounds = [(-40, 25), (20, 20), (30, 10), (-999, -140)]
    intervals_df = create_literal_df(spark, bounds, "low long, high long")
    intervals_df = intervals_df.selectExpr(
        "low", "timestamp(low) AS start", "timestamp(high) AS end"
    )
    joined_df = interval_join(
        events, "time", intervals_df, "start", "end", slot_widths=[1, 10]
    )
    expected = [
        (n, low)
        for _, second, n in EVENTS
        for low, high in bounds
        if low <= second <= high
    ]
    assert to_sorted_rows(joined_df.select("number", "low")) == sorted(expected)
