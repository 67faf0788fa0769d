"""User and movie embeddings of a retrieval model, and scoring of user-movie pairs."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import (
    validate_vector_width,
    interaction_exprs,
    dot,
    match_score,
    vector_element_exprs,
)
from reelrank.operators.skew import join_lookup
from reelrank.schema import PAIR_KEYS, EMBEDDING_DIM, numbered_columns
from reelrank.sources.files import checksum_sql


class EmbeddingStats(NamedTuple):
    """Vector counts, used to size tasks and broadcasts, and a digest of the vector values."""

    users: int
    movies: int
    digest: str


class Embeddings:
    """User and movie tables of id and `embedding`. Using a vector of the wrong width fails the job."""

    def __init__(self, users: DataFrame, movies: DataFrame, width: int = EMBEDDING_DIM):
        self.width = width
        vector = validate_vector_width("embedding", width)
        self.users = users.select("user_id", vector.alias("user_vector"))
        self.movies = movies.select("movie_id", vector.alias("movie_vector"))

    @cached_property
    def census(self) -> EmbeddingStats:
        """Row counts and a checksum of both tables, computed in one pass."""
        users = self.users.selectExpr("true as is_user", "*")
        combined = users.union(self.movies.selectExpr("false", "*"))
        totals = combined.selectExpr(
            "count_if(is_user)", "count_if(not is_user)", checksum_sql("*")
        )
        return EmbeddingStats(*totals.first())

    def digest(self) -> str:
        """Return a digest that changes when any vector changes."""
        return self.census.digest

    def _join(self, pairs: DataFrame, how: str) -> DataFrame:
        users = self.users.selectExpr(
            "user_id", *vector_element_exprs("user_vector", self.width)
        )
        movies = self.movies.selectExpr(
            "movie_id", *vector_element_exprs("movie_vector", self.width)
        )
        joined = join_lookup(pairs, users, "user_id", how)
        joined = join_lookup(joined, movies, "movie_id", how, like=pairs)
        return joined.withColumn("dot", dot("user_vector", "movie_vector", self.width))

    def with_dot(self, pairs: DataFrame) -> DataFrame:
        """Add the `dot` product, dropping pairs that are missing either vector."""
        return self._join(pairs, "inner").selectExpr(*pairs.columns, "dot")

    def score(
        self, pairs: DataFrame, output_col: str = "score", how: str = "inner"
    ) -> DataFrame:
        """Add each pair's score. Pairs missing a vector are dropped, or get null if `how` is `left`."""
        return self._join(pairs, how).select(
            *pairs.columns, match_score("dot").alias(output_col)
        )

    def score_with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, `user_vector` and `movie_vector`, dropping pairs missing either vector."""
        vector_cols = (
            F.array(*numbered_columns(name, self.width))
            .cast("array<double>")
            .alias(name)
            for name in ("user_vector", "movie_vector")
        )
        score = match_score("dot").alias("score")
        return self._join(pairs, "inner").select(*pairs.columns, score, *vector_cols)

    def cross_features(self, pairs: DataFrame) -> DataFrame:
        """Return each pair's score, vectors, element-wise product and absolute difference."""
        feature_names = (
            "user_vector",
            "movie_vector",
            "vector_product",
            "vector_abs_diff",
        )
        element_cols = (
            numbered_columns(vector, self.width) for vector in feature_names[:2]
        )
        feature_exprs = interaction_exprs(
            *([f"double({column})" for column in columns] for columns in element_cols)
        )
        array_exprs = (
            f"array({', '.join(values)}) as {name}"
            for name, values in zip(feature_names, feature_exprs)
        )
        scored = self._join(pairs, "inner").withColumn(
            "candidate_score", match_score("dot")
        )
        return scored.selectExpr(*PAIR_KEYS, "candidate_score", *array_exprs)
