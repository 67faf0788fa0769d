"""Query plans for large tables: the same results without broadcasts or single-task bottlenecks."""

import re
import time
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank import runtime
from reelrank.models.loading import load_towers
from reelrank.operators.enrich import build_examples
from reelrank.operators.evaluation import (
    build_graded_rows,
    ranker_quality,
    rerank_lift,
    build_scoring_rows,
)
from reelrank.operators.history import historical_features
from reelrank.operators.labelling import join_pair_facts
from reelrank.operators.ordering import in_slices
from reelrank.operators.skew import find_hot_keys, join_lookup
from reelrank.operators.split import TimeSplit, filter_complete_ratings
from reelrank.queries import (
    history,
    ranking,
)
from reelrank.sources.dataset import Dataset
from reelrank.sources.example_files import read_split_files, write_split_files
from reelrank.streaming.examples import read_streamed_examples, stream_examples
from reelrank.streaming.ratings import TriggerSettings
from tests.support import assert_same_rows, create_df, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_split_read_uses_range_scan_without_shuffle(spark, small_sample_dir, plan_of):
    time_split = TimeSplit(
        filter_complete_ratings(Dataset(spark, small_sample_dir).ratings)
    )
    start, end = (cutoff.key[0] for cutoff in time_split.cuts)
    plan = plan_of(time_split.target("val"))
    assert "Exchange" not in plan
    assert f"GreaterThanOrEqual(rated_at,{start})" in plan
    assert f"LessThanOrEqual(rated_at,{end})" in plan


def test_latest_rows_per_user_are_selected_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 2, Partial" in plan_of(history.user_snapshot(spark, odd_dir))


@pytest.fixture
def log_with_a_guest(spark):
    """Return skewed ratings: guest user 0 has a third of the rows, half of them identical."""
    return spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 499 + 1) as user_id",
        "if(id % 6 = 0, -1, id % 97) as movie_id",
        "5 as rating",
        "if(id % 6 = 0, 3000, id) as rated_at",
    )


@pytest.fixture
def plain(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def examples_of_a_guest(plain, log_with_a_guest):
    """Return skewed examples in which the guest user's profile columns are null."""
    examples_df = log_with_a_guest.selectExpr(
        "*",
        "int(nullif(user_id, 0) % 70) as age",
        "if(user_id > 0, 'F', null) as gender",
        "if(user_id > 0, 'writer', null) as occupation",
        "'Drama|War' as genres",
    )
    return plain.createDataFrame(examples_df.toArrow()).repartition(24)


def most_guest_rows_in_a_task(rows) -> int:
    pdf = rows.withColumn("task", F.spark_partition_id()).toPandas()
    return pdf[pdf.user_id == 0].task.value_counts().max()


def test_hot_key_is_spread_across_tasks_without_adaptive_execution(
    plain, log_with_a_guest
):
    ratings_df = plain.createDataFrame(log_with_a_guest.toArrow()).repartition(24)
    joined_df = join_lookup(
        ratings_df, plain.range(400).selectExpr("id user_id", "id age"), "user_id"
    )
    assert find_hot_keys(ratings_df, "user_id") == [0]
    assert collect_sorted_rows(joined_df, "user_id", "age") == collect_sorted_rows(
        ratings_df, "user_id", "if(user_id < 400, user_id, null)"
    )
    assert most_guest_rows_in_a_task(joined_df) < 2000 / 3


def test_tower_scoring_spreads_hot_key_in_both_joins(
    plain, examples_of_a_guest, odd_dir, monkeypatch, plan_of
):
    def spy_join_lookup(*args, **kwargs):
        joined_dfs.append(join_lookup(*args, **kwargs))
        return joined_dfs[-1]

    towers = load_towers(plain, odd_dir)
    joined_dfs = []
    broadcast_df = towers.score(examples_of_a_guest)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr("reelrank.models.towers.join_lookup", spy_join_lookup)
    salted_df = towers.score(examples_of_a_guest)
    assert_same_rows(salted_df, broadcast_df)
    assert "Broadcast" not in plan_of(salted_df) and len(joined_dfs) == 2
    assert max(map(most_guest_rows_in_a_task, joined_dfs)) < 2000 / 2


def test_stream_spreads_hot_key_arriving_after_startup(
    plain, log_with_a_guest, odd_dir, tmp_path, monkeypatch
):
    def spy_build_examples(*args):
        examples_df = build_examples(*args)
        max_task_loads.append(most_guest_rows_in_a_task(examples_df))
        return examples_df

    max_task_loads = []
    source_dir = tmp_path / "arriving"
    output_dir = tmp_path / "out"
    monkeypatch.setattr(
        "reelrank.streaming.examples.build_examples", spy_build_examples
    )
    source_dir.mkdir()
    stream = stream_examples(
        plain, source_dir, odd_dir, output_dir, TriggerSettings(interval_seconds=1)
    )
    try:
        pq.write_table(
            log_with_a_guest.where("movie_id >= 0").toArrow(), tmp_path / "draft"
        )
        (source_dir / "late.parquet").hardlink_to(tmp_path / "draft")
        # The first call may return after a directory listing that began before the file existed.
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert len(max_task_loads) == 1 and max_task_loads[0] < 1000 / 2
    assert read_streamed_examples(plain, output_dir).count() == 5000


def test_only_hot_key_rows_are_sliced(log_with_a_guest, monkeypatch):
    sliced_rows = []

    def spy_in_slices(df, order):
        sliced_rows.extend(collect_sorted_rows(df, "user_id"))
        return in_slices(df, order)

    monkeypatch.setattr("reelrank.operators.history.in_slices", spy_in_slices)
    guest_df = historical_features(log_with_a_guest).where("user_id = 0")
    assert collect_sorted_rows(guest_df, "user_rating_count_before") == [
        (n,) for n in range(2000)
    ]
    assert sliced_rows == [(0,)] * 2000


def get_plan_after_explode(df, capsys) -> str:
    """Return the part of the physical plan downstream of the `movie_ids` posexplode."""
    df.explain()
    return capsys.readouterr().out.split("Generate posexplode(movie_ids")[0]


def test_join_pair_facts_handles_unordered_candidates_and_rank_gaps(spark):
    rows = [
        (1, 7, 0.9, 1),
        (1, 8, 0.8, 2),
        (2, 8, 0.7, 3),
        (1, 5, 0.5, 5),
        (1, 6, 0.6, 4),
    ]
    candidates_df = create_df(spark, "candidates", [*rows, (3, 7, None, 1)]).coalesce(1)
    fact_rows = [
        (1, None, 9),
        (1, 6, 2),
        (1, 9, 3),
        (1, 8, None),
        (2, 8, 4),
        (4, 7, 5),
        (None, 7, 1),
    ]
    facts_df = create_df(
        spark, "user_id bigint, movie_id bigint, rating int", fact_rows
    )
    expected = [(*row, rating) for row, rating in zip(rows, [None, None, 4, None, 2])]
    assert collect_sorted_rows(join_pair_facts(candidates_df, facts_df)) == [
        *sorted(expected),
        (3, 7, None, 1, None),
    ]


def test_bucketed_scores_are_ranked_without_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(ranking.rerank_from_index(spark, odd_dir))
    assert "Bucketed: true" in plan and "Exchange" not in plan


@pytest.fixture
def scored_lists(spark):
    """Return four lists of five movies. The last one retrieved is positive and scores highest."""
    return spark.range(20).selectExpr(
        "id div 5 as user_id",
        "id % 5 as movie_id",
        "int(id % 5 + 1) as retrieval_rank",
        "double(id % 5 = 4) as label",
        "double(id % 5) as ranker_score",
    )


def test_ranker_quality_is_computed_from_columnar_data(scored_lists, plan_of):
    quality_df = ranker_quality(scored_lists, [1])
    assert "ExistingRDD" not in plan_of(quality_df)
    assert collect_sorted_rows(quality_df) == [(1, 1.0, 1.0, 1.0)]


def test_rerank_lift_is_computed_from_columnar_data(spark, scored_lists, plan_of):
    users_df = spark.range(4).selectExpr("id as user_id", "1L as positive_count")
    lift_df = rerank_lift(SimpleNamespace(users=users_df), scored_lists, [1])
    assert "ExistingRDD" not in plan_of(lift_df)
    assert collect_sorted_rows(lift_df) == [(1, 0.0, 1.0, 0.0, 1.0, 4, 0, 0)]


def test_examples_are_written_without_blocking_sort(plain, tmp_path):
    def wait_for_output_files(batches):
        yield from batches
        # A sort would consume every input row before any output file is opened.
        deadline = time.monotonic() + 20
        while len(list(tmp_path.rglob("*.csv"))) < 3:
            assert time.monotonic() < deadline, "the rows are being held back"
            time.sleep(0.05)

    examples_df = plain.range(30_000, numPartitions=1).selectExpr(
        "get(array('train', 'val', 'test'), int(id % 3)) as split",
        *(
            f"id as {name}"
            for name in ("user_id", "movie_id", "age", "rated_at", "label")
        ),
        *(f"'text' as {name}" for name in ("gender", "occupation", "genres")),
    )
    write_split_files(
        examples_df.mapInArrow(wait_for_output_files, examples_df.schema), tmp_path
    )
    counts_df = read_split_files(plain, tmp_path).groupBy("split").count()
    assert collect_sorted_rows(counts_df) == [
        ("test", 10_000),
        ("train", 10_000),
        ("val", 10_000),
    ]
