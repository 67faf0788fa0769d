"""Tests for exact order statistics, running aggregates, and the time split built on them."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators import ordering
from reelrank.operators.history import (
    historical_features,
    movie_snapshot,
    user_snapshot,
)
from reelrank.operators.ordering import (
    SLICE,
    SortPosition,
    OrderStatistics,
    in_slices,
    with_running_aggregates,
)
from reelrank.operators.split import SplitFractions, TimeSplit, request_times
from tests.support import create_df, collect_sorted_rows

TEN_RATINGS = [
    (1, 10, 5, 100),
    (2, 10, 2, 100),
    (1, 20, 3, 200),
    (2, 30, 4, 300),
    (1, 30, 1, 400),
    (3, 10, 4, 500),
    (2, 20, 5, 600),
    (1, 40, 4, 700),
    (3, 20, 3, 700),
    (4, 10, 5, 900),
]


@pytest.mark.parametrize("fetched_rows", [2, 10_000])
def test_order_statistics_match_full_sort_for_any_fetch_limit(
    spark, monkeypatch, fetched_rows
):
    monkeypatch.setattr(ordering, "MAX_FETCHED_ROWS", fetched_rows)
    rng = random.Random(1)
    leading_keys = [-(2**63), -5, -5, 0, 7, 7, 7, 2**40, 2**63 - 1]
    keys = sorted(
        (rng.choice(leading_keys), rng.choice([-(2**63), 3, 3, 2**62]))
        for _ in range(90)
    )
    order_stats = OrderStatistics(
        create_df(spark, "a bigint, b bigint", rng.sample(keys, 90)), ["a", "b"]
    )
    positions = [0, 20, 45, 46, 89]
    assert order_stats.count == 90
    assert order_stats.at(positions) == [
        SortPosition(keys[pos], pos - keys.index(keys[pos]), keys.count(keys[pos]))
        for pos in positions
    ]


def test_running_aggregates_accumulate_across_slices(spark):
    rows = [("hot" if n % 5 else f"cold{n % 2}", n, (n * 7) % 11) for n in range(60)]
    sliced_df = in_slices(create_df(spark, "key string, n int, x int", rows), ["n"])
    running_df = with_running_aggregates(
        sliced_df, ["key"], ["n"], {"total": ("sum", "x"), "low": ("min", "x")}
    )

    def get_preceding_values(key, n):
        return [x for row_key, m, x in rows if row_key == key and m < n]

    assert sliced_df.filter("key = 'hot'").select(SLICE).distinct().count() == 8
    assert collect_sorted_rows(running_df, "n", "total", "low") == [
        (
            n,
            sum(get_preceding_values(key, n)),
            min(get_preceding_values(key, n), default=None),
        )
        for key, n, _ in rows
    ]


def test_split_boundary_can_fall_between_tied_timestamps(spark):
    time_split = TimeSplit(create_df(spark, "ratings", TEN_RATINGS[::-1]))
    assert collect_sorted_rows(time_split.target("val")) == [(3, 20, 3, 700, "val")]
    assert collect_sorted_rows(time_split.target("test")) == [(4, 10, 5, 900, "test")]
    assert [
        time_split.history(split).count() for split in ("train", "val", "test")
    ] == [8, 8, 9]
    assert collect_sorted_rows(request_times(time_split, ["val", "test"])) == [
        ("test", 4, 900, False),
        ("val", 3, 500, True),
    ]


def test_both_split_boundaries_can_fall_within_duplicate_rows(spark):
    ratings_df = create_df(
        spark, "ratings", [(1, 1, 5, 1)] + [(1, 1, 5, 2)] * 18 + [(1, 1, 5, 3)]
    )
    time_split = TimeSplit(ratings_df, SplitFractions(0.5, 0.25))
    assert Counter(collect_sorted_rows(time_split.rows, "split", "rated_at")) == {
        ("train", 1): 1,
        ("train", 2): 9,
        ("val", 2): 5,
        ("test", 2): 4,
        ("test", 3): 1,
    }


def test_single_rating_is_assigned_to_test_split(spark):
    assert list(TimeSplit(create_df(spark, "ratings", TEN_RATINGS[:1])).verify()) == [
        "test"
    ]


@pytest.mark.parametrize(
    "shares", [(0, 0.1), (0.8, 0), (0.7, 0.3), (0.9, 0.2), (math.nan, 0.1)]
)
def test_all_split_fractions_must_be_positive(shares):
    with pytest.raises(ValueError, match="share above 0"):
        SplitFractions(*shares)


def test_rejects_overlapping_and_unknown_splits(spark):
    time_split = TimeSplit(create_df(spark, "ratings", TEN_RATINGS))
    with pytest.raises(ValueError, match="Unknown split"):
        time_split.target("eval")
    time_split.rows = time_split.rows.withColumn("rated_at", -F.col("rated_at"))
    with pytest.raises(ValueError, match="overlaps"):
        time_split.verify()


def test_snapshots_exclude_latest_row_and_use_two_like_rate_priors(spark):
    history_df = create_df(spark, "ratings", TEN_RATINGS[:8])
    users_df = user_snapshot(history_df, create_df(spark, "user_id bigint", [(4,)]))
    movies_df = movie_snapshot(history_df, create_df(spark, "movie_id bigint", []))
    expected = [
        (1, 3.0, 3, 1 / 3, 5.70711),
        (2, 3.0, 2, 0.5, 5.70711),
        (3, 3.5, 0, 5 / 8, 0),
        (4, 3.5, 0, 5 / 7, 0),
        (10, 3.5, 2, 0.5, 1.098612),
        (20, 3.0, 1, 0.0, 0.693147),
        (30, 4.0, 1, 1.0, 0.693147),
        (40, 3.5, 0, 5 / 8, 0),
    ]
    assert collect_sorted_rows(users_df.union(movies_df)) == [
        pytest.approx(row) for row in expected
    ]


def test_duplicates_across_partitions_get_consecutive_running_counts(spark):
    features_df = historical_features(create_df(spark, "ratings", [(1, 2, 5, 9)] * 50))
    counts = collect_sorted_rows(
        features_df, "user_rating_count_before", "movie_rating_count_before"
    )
    assert counts == [(n, n) for n in range(50)]
