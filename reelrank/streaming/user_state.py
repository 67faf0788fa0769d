"""Streaming jobs that update per-user features and candidate lists from ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.labels import LabelRules
from reelrank.models.loading import load_embeddings
from reelrank.operators.history import Priors, merge_summaries, snapshot, user_summaries
from reelrank.operators.retrieval import candidate_partition_count, top_candidates
from reelrank.operators.split import filter_complete_ratings
from reelrank.operators.taste import liked_genres, merge_liked_genres, preferences
from reelrank.runtime import task_count
from reelrank.schema import CANDIDATE_DEPTH, PAIR_KEYS, USER_HISTORY_FEATURES
from reelrank.sources.buckets import Buckets, read_buckets, saved_buckets, write_buckets
from reelrank.sources.dataset import Dataset
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.state_rules import save_or_validate_rules, load_saved_rules
from reelrank.streaming.ratings import TriggerSettings, read_rating_stream, start

RETRIEVED_LISTS_TABLE = "retrieved_lists"
# Batches with at most this many users filter candidate lists by user ID to enable bucket pruning.
MAX_FILTER_USER_IDS = 1000


def _open_state_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/{name}", "user_id")


def stream_user_snapshot(
    spark: SparkSession,
    source: str,
    output_dir: str,
    pace: TriggerSettings = TriggerSettings(),
    rules: LabelRules = LabelRules(),
) -> StreamingQuery:
    """Maintain one history summary per user, regardless of the order in which ratings arrive.

    Each micro-batch is pre-aggregated before any shuffle, so very active users do not cause skew.
    The batch ID is committed with the data, so replayed batches are skipped.
    """
    save_or_validate_rules(spark, output_dir, rules)
    table = _open_state_table(spark, output_dir, "user_summaries")
    merge_fn = partial(merge_summaries, key="user_id")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold(user_summaries(batch_df, rules), merge_fn, ("batch", batch_id))

    rating_stream = filter_complete_ratings(read_rating_stream(spark, source, pace))
    return start(rating_stream.writeStream.foreachBatch(merge_batch), output_dir, pace)


def read_user_snapshot(
    spark: SparkSession, output_dir: str, priors: Priors = Priors()
) -> DataFrame:
    """Read the `stream_user_snapshot` history features. Users with one rating get the `priors`."""
    summaries_df = _open_state_table(spark, output_dir, "user_summaries").read()
    return snapshot(
        summaries_df, "user", priors, load_saved_rules(spark, output_dir)
    ).selectExpr(
        "user_id",
        "last.rated_at as last_rated_at",
        "last.movie_id as last_movie_id",
        *USER_HISTORY_FEATURES,
    )


def stream_genre_preferences(
    spark: SparkSession,
    source: str,
    input_dir: str,
    output_dir: str,
    pace: TriggerSettings = TriggerSettings(),
    rules: LabelRules = LabelRules(),
) -> StreamingQuery:
    """Maintain each user's like counts per genre, using the movie catalog in `input_dir`.

    Hot movies are detected per micro-batch, so skew that appears later is also handled. The batch
    ID is committed with the data, so replayed batches are skipped.
    """
    save_or_validate_rules(spark, output_dir, rules)
    movies_df = Dataset(spark, input_dir).movies
    table = _open_state_table(spark, output_dir, "liked_genres")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold(
            liked_genres(batch_df, movies_df, rules),
            merge_liked_genres,
            ("batch", batch_id),
        )

    rating_stream = filter_complete_ratings(read_rating_stream(spark, source, pace))
    return start(rating_stream.writeStream.foreachBatch(merge_batch), output_dir, pace)


def read_genre_preferences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `stream_genre_preferences` counts and derive the `preferences` column."""
    counts_df = _open_state_table(spark, output_dir, "liked_genres").read()
    return counts_df.withColumn("preferences", preferences()).drop("genre_total")


def _to_state_rows(candidates_df: DataFrame, length: int) -> DataFrame:
    """Build each user's `shortlist` from packed candidates, excluding the rated movies in `gone`."""
    remaining = f"slice(array_except(movie_ids, gone), 1, {length})"
    ranks = f"transform({remaining}, movie -> int(array_position(movie_ids, movie)))"
    entry = """named_struct('retrieval_rank', place, 'movie_id', element_at(movie_ids, place),
                            'candidate_score', element_at(scores, place))"""
    shortlist = f"transform({ranks}, place -> {entry}) as shortlist"
    return candidates_df.selectExpr("user_id", shortlist, "gone")


def _exclude_rated_and_refill(
    stored_df: DataFrame,
    candidates_df: DataFrame,
    buckets: Buckets,
    rated_df: DataFrame,
    length: int,
) -> DataFrame:
    """Add the movies in `rated_df` to `gone` and refill the shortlists from `candidates_df`.

    Ratings and state are repartitioned to match the candidate buckets, so the candidates are not
    shuffled. Only rated movies in a user's candidate list are collected, which bounds the set size.
    """
    users = rated_df.select("user_id").distinct().take(MAX_FILTER_USER_IDS + 1)
    if len(users) <= MAX_FILTER_USER_IDS:
        candidates_df = candidates_df.filter(
            F.col("user_id").isin([row.user_id for row in users])
        )
    # Force shuffle hash joins: Spark underestimates array sizes and would broadcast too much data.
    hits_df = (
        rated_df.repartition(buckets.count, "user_id")
        .join(
            candidates_df.select("user_id", "movie_ids").hint("shuffle_hash"), "user_id"
        )
        .filter("array_contains(movie_ids, movie_id)")
        .groupBy("user_id")
        .agg(F.expr("collect_set(movie_id) as hits"))
    )
    updated_df = (
        stored_df.select("user_id", "gone")
        .repartition(buckets.count, "user_id")
        .join(candidates_df.hint("shuffle_hash"), "user_id")
        .join(hits_df.hint("shuffle_hash"), "user_id", "left")
        .withColumn("gone", F.expr("array_union(gone, coalesce(hits, array()))"))
    )
    return _to_state_rows(updated_df, length)


def stream_unseen_candidates(
    spark: SparkSession,
    source: str,
    vectors_dir: str,
    output_dir: str,
    length: int = 10,
    depth: int = CANDIDATE_DEPTH,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Maintain each user's top `length` unrated candidates, out of `depth` retrieved on first run.

    The candidate lists are written once. Each micro-batch updates only its users' shortlists,
    atomically with their excluded movies, so a restart cannot reintroduce a rated movie.
    """
    table = _open_state_table(spark, output_dir, "unseen_candidates")
    if not table.exists:
        embeddings = load_embeddings(spark, vectors_dir)
        retrieved_df = top_candidates(
            embeddings, depth, packed=True
        ).sortWithinPartitions("user_id")
        bucket_spec = Buckets(candidate_partition_count(embeddings, depth), "user_id")
        bucketed_df = write_buckets(
            retrieved_df,
            output_dir,
            RETRIEVED_LISTS_TABLE,
            bucket_spec,
            ["scores.list.element"],
        )
        empty_array = F.array().cast("array<bigint>")
        table.overwrite(
            _to_state_rows(bucketed_df.withColumn("gone", empty_array), length)
        )
    candidates_df = read_buckets(spark, output_dir, RETRIEVED_LISTS_TABLE)
    buckets = saved_buckets(spark, output_dir, RETRIEVED_LISTS_TABLE) or Buckets(
        task_count(spark), "user_id"
    )

    def remove_rated(batch_df: DataFrame, _: int) -> None:
        rated_df = batch_df.distinct()
        table.update(
            rated_df,
            lambda stored_df: _exclude_rated_and_refill(
                stored_df, candidates_df, buckets, rated_df, length
            ),
        )

    rating_stream = filter_complete_ratings(
        read_rating_stream(spark, source, pace)
    ).select(*PAIR_KEYS)
    return start(rating_stream.writeStream.foreachBatch(remove_rated), output_dir, pace)


def read_unseen_candidates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `stream_unseen_candidates` shortlists, exploded to one row per candidate."""
    shortlists_df = _open_state_table(spark, output_dir, "unseen_candidates").read()
    return shortlists_df.selectExpr(
        "user_id", "posexplode(shortlist) as (place, entry)"
    ).selectExpr(
        "user_id",
        "place + 1 as list_rank",
        "entry.movie_id",
        "entry.retrieval_rank",
        "entry.candidate_score",
    )
