"""Check that streams match batch results across arrival orders, batching, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest

from reelrank.functions.labels import LabelRules
from reelrank.plans import updates
from reelrank.queries import streams_sql
from reelrank.streaming import examples, user_state
from reelrank.streaming.ratings import TriggerSettings
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    run_duckdb_query,
)


def stream_user_snapshot(spark, source, _, output_dir, **settings):
    return user_state.stream_user_snapshot(spark, source, output_dir, **settings)


STREAMS = {
    "examples": (
        examples.stream_examples,
        examples.read_streamed_examples,
        streams_sql.STREAM_LABELLED_EXAMPLES,
    ),
    "quality": (
        examples.stream_daily_quality,
        examples.read_daily_quality,
        streams_sql.STREAM_DAILY_MODEL_QUALITY,
    ),
    "snapshot": (
        stream_user_snapshot,
        user_state.read_user_snapshot,
        streams_sql.STREAM_USER_SNAPSHOT,
    ),
    "genres": (
        user_state.stream_genre_preferences,
        user_state.read_genre_preferences,
        streams_sql.STREAM_GENRE_PREFERENCES,
    ),
    "candidates": (
        user_state.stream_unseen_candidates,
        user_state.read_unseen_candidates,
        streams_sql.STREAM_UNSEEN_CANDIDATES,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_processes_rows_exactly_once(spark, odd_dir, tmp_path, name):
    start_stream, read_output, reference_sql = STREAMS[name]
    ratings = odd_tables.build()["ratings"]
    source = tmp_path / "arriving"
    output_dir = tmp_path / "out"
    source.mkdir()

    def write_and_process_batches(*batch_slices: slice) -> None:
        for batch_slice in batch_slices:
            file = source / f"{batch_slice.start}.parquet"
            pq.write_table(odd_tables.table("ratings", ratings[batch_slice]), file)
            # Backdate later files to simulate copies that preserve their modification times.
            os.utime(file, (0, file.stat().st_mtime - batch_slice.start * 86_400))
        start_stream(
            spark, source, odd_dir, output_dir, pace=TriggerSettings(files_per_batch=1)
        ).awaitTermination()

    write_and_process_batches(slice(0, 3), slice(3, 400))
    # Delete the last batch's commit file so Spark treats the batch as interrupted and replays it.
    for commit_file in (output_dir / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    write_and_process_batches(slice(400, None))
    assert_same_rows(
        read_output(spark, output_dir), run_duckdb_query(odd_dir, reference_sql)
    )


def write_ratings_batch(source, batch_name: str, ratings: list[tuple]) -> None:
    source.mkdir(exist_ok=True)
    pq.write_table(
        odd_tables.table("ratings", ratings), source / f"{batch_name}.parquet"
    )


def test_uncommitted_example_batch_is_hidden_and_rewritten_on_restart(
    spark, odd_dir, tmp_path
):
    source = tmp_path / "arriving"
    output_dir = tmp_path / "out"
    write_ratings_batch(source, "first", [(1, 1, 5, 10), (1, 2, 1, 20)])
    examples.stream_examples(spark, source, odd_dir, output_dir).awaitTermination()
    for commit_file in (
        *output_dir.glob("progress/commits/*"),
        *output_dir.rglob(examples.COMPLETE),
    ):
        commit_file.unlink()
    assert collect_sorted_rows(examples.read_streamed_examples(spark, output_dir)) == []
    examples.stream_examples(spark, source, odd_dir, output_dir).awaitTermination()
    output_df = examples.read_streamed_examples(spark, output_dir)
    assert collect_sorted_rows(output_df, "movie_id", "label") == [(1, 1), (2, 0)]


# Only a rating of 5 counts as a like; 4 is neutral and 3 is a dislike.
STRICT_LABEL_RULES = LabelRules(like_threshold=5, neutral_rating=4)
SUCCESSIVE_RATINGS = [
    (9, 127, rating, rated_at) for rated_at, rating in enumerate([5, 4, 4, 3, 4])
]
EXPECTED_WITH_STRICT_RULES = {
    "examples": (("rated_at", "label"), [(0, 1), (3, 0)]),
    "quality": (("example_count", "mean_label"), [(2, 0.5)]),
    "snapshot": (("user_like_rate_before",), [(0.25,)]),
    "genres": (("like_count",), [(1,)]),
}


@pytest.mark.parametrize("name", EXPECTED_WITH_STRICT_RULES)
def test_stream_applies_label_rules_and_rejects_changed_rules_on_restart(
    spark, odd_dir, tmp_path, name
):
    (start_stream, read_output, _), (columns, expected) = (
        STREAMS[name],
        EXPECTED_WITH_STRICT_RULES[name],
    )
    source = tmp_path / "arriving"
    output_dir = tmp_path / "out"
    write_ratings_batch(source, "first", SUCCESSIVE_RATINGS)
    start_stream(
        spark, source, odd_dir, output_dir, rules=STRICT_LABEL_RULES
    ).awaitTermination()
    with pytest.raises(ValueError, match="use a new folder"):
        start_stream(spark, source, odd_dir, output_dir)
    assert collect_sorted_rows(read_output(spark, output_dir), *columns) == expected


def test_rating_merge_uses_label_rules_stored_in_movie_state(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    delivery_file = tmp_path / "delivery.txt"
    state_dir = tmp_path / "state"
    input_dir = odd_tables.write(
        tables_dir, odd_tables.build() | {"ratings": SUCCESSIVE_RATINGS[:2]}
    )
    delivery_file.write_text(
        "".join("\t".join(map(str, row)) + "\n" for row in SUCCESSIVE_RATINGS[2:])
    )
    updates.start_movie_state(spark, input_dir, state_dir, STRICT_LABEL_RULES)
    merged_df = updates.merge_rating_delivery(spark, str(delivery_file), state_dir)
    assert collect_sorted_rows(
        merged_df, "delivered_rows", "movie_like_rate_before"
    ) == [(3, 0.25)]


def test_micro_batch_writes_shortlists_instead_of_full_candidate_lists(
    spark, small_sample_dir, tmp_path
):
    source = tmp_path / "arriving"
    output_dir = tmp_path / "out"

    def run_stream() -> tuple[list[tuple], int]:
        query = user_state.stream_unseen_candidates(
            spark, source, small_sample_dir, output_dir
        )
        query.awaitTermination()
        top_ranked_df = user_state.read_unseen_candidates(spark, output_dir).filter(
            "list_rank = 1"
        )
        new_files = {
            file for file in get_file_mtimes(output_dir) if file.suffix == ".parquet"
        } - known_files
        known_files.update(new_files)
        size_bytes = sum(pq.ParquetFile(file).read().nbytes for file in new_files)
        return (
            collect_sorted_rows(top_ranked_df, "user_id", "movie_id", "retrieval_rank"),
            size_bytes,
        )

    known_files = set()
    source.mkdir()
    top_before, initial_bytes = run_stream()
    write_ratings_batch(
        source,
        "all",
        [(user_id, movie_id, 5, 10) for user_id, movie_id, _ in top_before],
    )
    top_after, batch_bytes = run_stream()
    assert [(user_id, rank) for user_id, _, rank in top_after] == [
        (user_id, 2) for user_id, _, _ in top_before
    ]
    assert 0 < batch_bytes < initial_bytes / 10
