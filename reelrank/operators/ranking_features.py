"""Build the ranker's 162 features for user-movie pairs.

Intermediate rows use a *compact* format: the 15 scalar features, a `genre_mask`, a `user_vector`
and a `movie_vector`. It is a quarter of the full size and stays within Spark's codegen limits. Only
the last step expands it, with `flatten_features` for storage or into a single `feature_array`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.batches import to_bytes, to_transposed_matrix
from reelrank.functions.clock import day_of_week, hour_of_day
from reelrank.functions.genres import GENRE_BITS, genre_mask, genre_text
from reelrank.functions.labels import LabelRules
from reelrank.functions.numeric import finite_or_zero
from reelrank.functions.vectors import interaction_exprs, elements
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.enrich import with_release_year
from reelrank.operators.history import (
    Priors,
    like_totals,
    movie_summaries,
    snapshot,
    user_summaries,
)
from reelrank.operators.taste import genre_affinity_column, genre_totals, liked_genres
from reelrank.runtime import (
    broadcast_if_small,
    run_concurrently,
    fits_broadcast,
    checkpoint,
)
from reelrank.schema import (
    GENRES,
    MOVIE_HISTORY_FEATURES,
    RANKING_FEATURES,
    SCALAR_FEATURES,
    USER_HISTORY_FEATURES,
    EMBEDDING_DIM,
)

COMPACT_FEATURES = (*SCALAR_FEATURES, "genre_mask", "user_vector", "movie_vector")
# Spark serializes arrays to Python element by element, but binary values in bulk. Each vector
# therefore has a binary copy, which is computed only if a model reads it.
VECTOR_BYTES_COLUMNS = {
    "user_vector": "user_vector_bytes",
    "movie_vector": "movie_vector_bytes",
}

USER_ROW_BYTES = 400
MOVIE_ROW_BYTES = 240


@dataclass(frozen=True)
class HistoryTotals:
    """Checkpointed aggregates of a rating history, computed in shared passes for all `rule_sets`.

    `users` and `movies` cover entities with an embedding; `rated_movies` covers every movie in the
    history. Like-based aggregates have one column per rule set, suffixed with its list index.
    """

    rule_sets: Sequence[LabelRules]
    users: DataFrame
    movies: DataFrame
    rated_movies: DataFrame

    @classmethod
    def of(
        cls,
        history: DataFrame,
        movies: DataFrame,
        embeddings: Embeddings,
        rule_sets: Sequence[LabelRules],
    ) -> "HistoryTotals":
        """Aggregate `history` to one row per entity."""
        if embeddings.width != EMBEDDING_DIM:
            raise ValueError(f"Ranking needs vectors of width {EMBEDDING_DIM}.")
        loosest_rules = min(
            rule_sets, key=lambda rules: rules.like_threshold, default=LabelRules()
        )

        def build_rule_set_aggs(
            agg_builder: Callable[[LabelRules], dict[str, str]],
        ) -> list[Column]:
            return [
                F.expr(f"{agg_sql} as {name}_{index}")
                for index, rules in enumerate(rule_sets)
                for name, agg_sql in agg_builder(rules).items()
            ]

        def aggregate_users() -> DataFrame:
            like_aggs = build_rule_set_aggs(
                lambda rules: {"like_count": like_totals(rules)["like_count"]}
            )
            summaries = user_summaries(history, loosest_rules, like_aggs)
            genre_likes = liked_genres(
                history, movies, loosest_rules, build_rule_set_aggs(genre_totals)
            )
            with_summaries = embeddings.users.join(summaries, "user_id", "left")
            df = with_summaries.join(genre_likes, "user_id", "left")
            return checkpoint(df.drop("like_count", *genre_totals()))

        def aggregate_movies() -> tuple[DataFrame, DataFrame]:
            catalog = with_release_year(movies).select(
                "movie_id", "release_year", genre_mask().alias("genre_mask")
            )
            summaries = movie_summaries(
                history, loosest_rules, build_rule_set_aggs(like_totals)
            )
            rated_movies = checkpoint(summaries.drop("like_count"))
            with_summaries = embeddings.movies.join(rated_movies, "movie_id", "left")
            # These are null for movies not in the catalog; other features are finite by construction.
            df = sanitize_features(
                with_summaries.join(catalog, "movie_id", "left"), catalog.columns[1:]
            )
            return checkpoint(df), rated_movies

        users_df, movie_tables = run_concurrently(
            history.sparkSession, aggregate_users, aggregate_movies
        )
        return cls(rule_sets, users_df, *movie_tables)

    def repeats_ids(self) -> bool:
        """Return whether any user or movie ID is duplicated, as when a source table has duplicates."""
        users = self.users.selectExpr("'user' as entity", "user_id as id")
        ids = users.union(self.movies.selectExpr("'movie'", "movie_id"))
        return not ids.groupBy("entity", "id").count().filter("count > 1").isEmpty()

    def under(self, rules: LabelRules) -> list[DataFrame]:
        """Return the three tables with the index suffix removed from the columns for `rules`."""
        index = self.rule_sets.index(rules)
        renames = {
            f"{name}_{index}": name for name in (*like_totals(rules), *genre_totals())
        }
        tables = (self.users, self.movies, self.rated_movies)
        return [table.withColumnsRenamed(renames) for table in tables]


@dataclass(frozen=True)
class FeatureTables:
    """Features derived from a rating history for each user and movie with an embedding."""

    users: DataFrame
    movies: DataFrame
    user_bytes: int
    movie_bytes: int

    @classmethod
    def of(
        cls,
        history: DataFrame,
        movies: DataFrame,
        embeddings: Embeddings,
        rules: LabelRules = LabelRules(),
        totals: HistoryTotals | None = None,
    ) -> "FeatureTables":
        """Aggregate `history` to one checkpointed row per entity, with likes defined by `rules`.

        Pass precomputed `totals` that include these rules to avoid rescanning `history`.
        """
        totals = totals or HistoryTotals.of(history, movies, embeddings, [rules])
        users_df, movies_df, rated_movies = totals.under(rules)
        priors = Priors.of(rated_movies, rules)
        # Cast once per user here rather than once per candidate.
        genre_counts = "cast(genre_counts as array<double>) as genre_counts"
        return cls(
            snapshot(users_df, "user", priors, rules).selectExpr(
                "user_id",
                *USER_HISTORY_FEATURES,
                genre_counts,
                "genre_total",
                "user_vector",
            ),
            snapshot(movies_df, "movie", priors, rules).selectExpr(
                "movie_id",
                *MOVIE_HISTORY_FEATURES,
                "release_year",
                "genre_mask",
                "movie_vector",
            ),
            embeddings.census.users * USER_ROW_BYTES,
            embeddings.census.movies * MOVIE_ROW_BYTES,
        )

    def with_user_columns(self, user_attributes: DataFrame) -> "FeatureTables":
        """Add columns to the user table, avoiding an extra join on the candidates."""
        return replace(self, users=self.users.join(user_attributes, "user_id", "left"))

    def described(self, users: DataFrame, movies: DataFrame) -> "FeatureTables":
        """Add user profiles, movie titles and genres; these are null for unknown IDs."""

        def count_text_bytes(df: DataFrame) -> int:
            return (
                df.select(F.sum(F.octet_length(F.concat_ws("", "*")))).first()[0] or 0
            )

        titles = movies.select("movie_id", "title", genre_text().alias("genres"))
        return FeatureTables(
            self.users.join(users, "user_id", "left"),
            self.movies.join(titles, "movie_id", "left"),
            self.user_bytes + count_text_bytes(users),
            self.movie_bytes + count_text_bytes(titles),
        )

    def attach(self, candidates: DataFrame, time_sql: str) -> DataFrame:
        """Join the compact features to `candidates`, deriving hour and weekday from `time_sql`."""
        # A partition has few users but many candidates, which a sort-merge join would have to sort.
        users = _with_vector_bytes(self.users, "user_vector").hint(
            "broadcast" if fits_broadcast(1, self.user_bytes) else "shuffle_hash"
        )
        movies = broadcast_if_small(
            _with_vector_bytes(self.movies, "movie_vector"), 1, self.movie_bytes
        )
        pair_features = {
            "hour_of_day": F.zeroifnull(hour_of_day(time_sql)),
            "day_of_week": F.zeroifnull(day_of_week(time_sql)),
            "user_avg_minus_movie_avg": F.expr(
                "user_avg_rating_before - movie_avg_rating_before"
            ),
            "user_genre_affinity": genre_affinity_column(),
        }
        df = candidates.join(users, "user_id", "left").join(movies, "movie_id", "left")
        columns = (
            *_non_feature_columns(df.drop("genre_counts", "genre_total")),
            *COMPACT_FEATURES,
        )
        return df.withColumns(pair_features).selectExpr(
            *columns, *VECTOR_BYTES_COLUMNS.values()
        )


def _with_vector_bytes(df: DataFrame, vector_col: str) -> DataFrame:
    @F.arrow_udf("binary")
    def vector_bytes(vectors: pa.Array) -> pa.Array:
        return to_bytes(vectors, EMBEDDING_DIM)

    return df.withColumn(VECTOR_BYTES_COLUMNS[vector_col], vector_bytes(vector_col))


def _non_feature_columns(df: DataFrame) -> list[str]:
    features = {*COMPACT_FEATURES, *VECTOR_BYTES_COLUMNS.values(), *RANKING_FEATURES}
    return [name for name in df.columns if name not in features]


def sanitize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values in `features` with 0, and add missing columns as 0."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: finite_or_zero(name) if name in existing_columns else F.lit(0.0)
            for name in features
        }
    )


def _feature_sql() -> list[str]:
    vector_exprs = interaction_exprs(elements("user_vector"), elements("movie_vector"))
    return [*SCALAR_FEATURES, *GENRE_BITS, *chain(*vector_exprs)]


def flatten_features(df: DataFrame) -> DataFrame:
    """Expand compact rows to one column per feature, in order, after the non-feature columns."""
    named_exprs = zip(_feature_sql(), RANKING_FEATURES, strict=True)
    return df.selectExpr(
        *_non_feature_columns(df), *(f"{expr} as {name}" for expr, name in named_exprs)
    )


def feature_array() -> Column:
    """Return all features of a compact row as a single array of doubles, in order."""
    first, *rest = _feature_sql()
    # The lambda excludes this step from whole-stage codegen, which would generate a single method
    # too large for the JVM to compile. Outside it, Spark splits the code into smaller methods.
    return F.expr(
        f"array(transform(array({first}), value -> value)[0], {', '.join(rest)})"
    )


def source_columns(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return SQL expressions that select the `feature_values` inputs from a flat or compact `df`."""
    # Spark transfers one array to Python in half the time of the equivalent separate columns.
    if "genre_mask" not in df.columns:
        return [f"array({', '.join(features)}) as feature_row"]
    columns = df.columns
    vector_exprs = (
        f"{bytes_col} as {name}" if bytes_col in columns else name
        for name, bytes_col in VECTOR_BYTES_COLUMNS.items()
    )
    return [
        f"array({', '.join(SCALAR_FEATURES)}, double(genre_mask)) as scalar_row",
        *vector_exprs,
    ]


def feature_values(
    batch: pa.RecordBatch | pa.Table, features: Sequence[str]
) -> list[np.ndarray]:
    """Extract one array of doubles per feature from a `source_columns` batch. Runs on executors."""
    if "feature_row" in batch.column_names:
        return list(to_transposed_matrix(batch["feature_row"], len(features)))
    *scalars, mask = to_transposed_matrix(batch["scalar_row"], len(SCALAR_FEATURES) + 1)
    mask = mask.astype(np.int32)
    user_matrix, movie_matrix = (
        to_transposed_matrix(batch[name], EMBEDDING_DIM)
        for name in ("user_vector", "movie_vector")
    )
    values = (
        *scalars,
        *(((mask >> bit) & 1).astype(np.float64) for bit in range(len(GENRES))),
        *user_matrix,
        *movie_matrix,
        *(user_matrix * movie_matrix),
        *np.abs(user_matrix - movie_matrix),
    )
    values_by_name = dict(zip(RANKING_FEATURES, values, strict=True))
    return [values_by_name[name] for name in features]
