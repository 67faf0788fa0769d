"""Incremental updates to stored features, at a cost independent of the rating log's size."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.labels import LabelRules
from reelrank.models.loading import load_towers
from reelrank.operators.history import (
    Priors,
    merge_summaries,
    movie_summaries,
    snapshot,
)
from reelrank.operators.split import filter_complete_ratings
from reelrank.runtime import checkpoint
from reelrank.schema import MOVIE_HISTORY_FEATURES, PROFILE_COLUMNS
from reelrank.sources.dataset import Dataset
from reelrank.sources.feeds import ParsedLines, keep_latest_per_id, read_delivery
from reelrank.sources.files import content_digest
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.state_rules import save_or_validate_rules, load_saved_rules


def start_movie_state(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    rules: LabelRules = LabelRules(),
) -> None:
    """Initialize the state for incremental merges by aggregating the rating log per movie.

    The `rules` are saved with the state and applied to every subsequent delivery.
    """
    save_or_validate_rules(spark, state_dir, rules)
    summaries = movie_summaries(
        filter_complete_ratings(Dataset(spark, input_dir).ratings), rules
    )
    state = summaries.selectExpr("*", "0L as delivered_rows")
    KeyedTable(spark, state_dir, "movie_id").overwrite(state)


def merge_rating_delivery(
    spark: SparkSession, source: str, state_dir: str, delivery_id: str | None = None
) -> DataFrame:
    """Merge raw rating lines into the movie state and return the movie history features.

    Late-arriving ratings are accepted. The merge is idempotent: a delivery is identified by
    `delivery_id`, or by its content hash if omitted. An interrupted merge leaves the previous
    state intact.
    """
    lines = read_delivery(spark, source, "ratings")
    rules = load_saved_rules(spark, state_dir)
    new_summaries = movie_summaries(
        filter_complete_ratings(ParsedLines.of(lines, "ratings").accepted), rules
    )
    new_summaries = new_summaries.selectExpr("*", "row_count as delivered_rows")
    table = KeyedTable(spark, state_dir, "movie_id")
    idempotency_key = (delivery_id or content_digest(lines.select("raw_line")), 0)
    table.update(
        new_summaries,
        partial(merge_summaries, other=new_summaries, key="movie_id"),
        idempotency_key,
    )

    state = table.read()
    prior_exprs = (
        f"sum({column}) / sum(row_count)" for column in ("rating_sum", "like_count")
    )
    return snapshot(
        state, "movie", Priors(*state.selectExpr(*prior_exprs).first()), rules
    ).selectExpr(
        "movie_id",
        "delivered_rows",
        "last.rated_at as last_rated_at",
        *MOVIE_HISTORY_FEATURES,
    )


def start_user_embeddings(
    spark: SparkSession, input_dir: str, model_dir: str, table_dir: str
) -> None:
    """Initialize the table with each user's embedding and the profile it was computed from."""
    profiles = Dataset(spark, input_dir).users.select("user_id", *PROFILE_COLUMNS)
    embeddings = load_towers(spark, model_dir, ["user"]).embed_users(profiles)
    KeyedTable(spark, table_dir, "user_id").overwrite(embeddings)


def upsert_user_embeddings(
    spark: SparkSession, source: str, model_dir: str, table_dir: str
) -> DataFrame:
    """Upsert embeddings from raw profile lines, computing them only for new and changed users.

    The latest line for each user replaces their entire profile. Returns all embeddings, with a
    `change_kind` of `inserted`, `updated` or `unchanged` for this delivery.
    """
    table = KeyedTable(spark, table_dir, "user_id")
    profile_expr = f"struct({', '.join(PROFILE_COLUMNS)})"
    accepted = ParsedLines.of(read_delivery(spark, source, "users"), "users").accepted
    incoming = checkpoint(
        keep_latest_per_id(accepted, "users").selectExpr(
            "user_id", f"{profile_expr} as new"
        )
    )
    existing = table.lookup(incoming).selectExpr("user_id", f"{profile_expr} as old")
    changes = checkpoint(
        incoming.join(existing, "user_id", "left")
        .filter("not new <=> old")
        .selectExpr(
            "user_id", "new.*", "if(old is null, 'inserted', 'updated') as change_kind"
        )
    )
    embeddings = load_towers(spark, model_dir, ["user"]).embed_users(
        changes.drop("change_kind")
    )
    table.upsert(embeddings, keys=changes.select("user_id"))
    return (
        table.read()
        .join(changes.select("user_id", "change_kind"), "user_id", "left")
        .selectExpr(
            "user_id", "coalesce(change_kind, 'unchanged') as change_kind", "embedding"
        )
    )
