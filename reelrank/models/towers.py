"""A saved two-tower model: one tower embeds users, the other movies.

A model is a folder with three tables. `user_weights` and `movie_weights` hold each known id's input
embedding. `tower_layers` holds the rest as rows of `layer`, `tokens` and a `weights` matrix whose
rows align with the tokens; a matrix row without a token is the out-of-vocabulary fallback. A layer's
tokens may be split across any number of table rows.

Weights that grow with the data (ids, genders, occupations, genres) are joined. Only the fixed-size
layers are sent to the tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.batches import to_list_array, to_matrix, normalize_rows
from reelrank.functions.genres import genre_tokens
from reelrank.functions.numeric import bucketize
from reelrank.functions.vectors import dot, match_score, vector_element_exprs
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.enrich import movie_genres
from reelrank.operators.labelling import rated_pairs
from reelrank.operators.skew import join_lookup
from reelrank.runtime import run_concurrently, checkpoint, checkpoint_with_size
from reelrank.schema import NO_GENRE, PAIR_KEYS, PROFILE_COLUMNS
from reelrank.sources.files import Folder, listing_digest
from reelrank.sources.tables import read_table, table_path

# The dense layers are sent to every task, so each tower's input width is capped.
MAX_INPUT_WIDTH = 4_096
MAX_FIXED_ROWS = 2 * MAX_INPUT_WIDTH + 64
MODEL_TABLES = ("user_weights", "movie_weights", "tower_layers")
TOWER_LAYERS = {
    "user": (
        "user_unseen",
        "age_cuts",
        "age",
        "gender",
        "occupation",
        "user_dense",
        "user_bias",
    ),
    "movie": ("movie_unseen", "genre", "movie_dense", "movie_bias"),
}


def _to_matrix_or_default(vectors: pa.Array, default: np.ndarray) -> np.ndarray:
    """Convert a list column to a matrix, filling nulls from unmatched join keys with `default`."""
    matrix = np.tile(default, (len(vectors), 1))
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    matrix[is_valid] = to_matrix(vectors.drop_null(), matrix.shape[1])
    return matrix


def _compute_tower_output(
    layers: dict, tower: str, features: list[np.ndarray]
) -> pa.ListArray:
    hidden = np.hstack(features) @ layers[f"{tower}_dense"] + layers[f"{tower}_bias"]
    return to_list_array(normalize_rows(np.maximum(hidden, 0)))


@dataclass(frozen=True)
class Towers:
    """Two-tower model weights: `lookups` map keys to `weights`; `layers` are fixed-size matrices."""

    folder: str
    lookups: dict[str, DataFrame]
    layers: dict[str, np.ndarray]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        towers: Sequence[str] = tuple(TOWER_LAYERS),
    ) -> "Towers":
        """Load the named towers (both by default), raising `ValueError` if one is incomplete."""
        layer_rows = read_table(spark, folder, "tower_layers").selectExpr(
            "layer", "posexplode(arrays_zip(tokens, weights)) as (place, row)"
        )
        layer_rows = layer_rows.selectExpr(
            "layer", "place", "row.tokens as token", "row.weights as weights"
        )
        fixed_rows = layer_rows.filter("token is null").head(MAX_FIXED_ROWS + 1)
        if len(fixed_rows) > MAX_FIXED_ROWS:
            raise ValueError(
                f"{folder} has over {MAX_FIXED_ROWS} rows without a token."
            )
        matrices = {}
        for row in sorted(fixed_rows, key=lambda row: row.place):
            matrices.setdefault(row.layer, []).append(row.weights)

        lookups = {
            name: layer_rows.filter(f"layer = '{name}'").selectExpr(
                f"token as {name}", "weights"
            )
            for name in ("gender", "occupation", "genre")
        }
        store = Folder(spark, folder)
        for tower in towers:
            missing = [layer for layer in TOWER_LAYERS[tower] if layer not in matrices]
            if not store.has(f"{tower}_weights.parquet"):
                missing.append(f"{tower}_weights")
            if missing:
                raise ValueError(
                    f"The {tower} tower in {folder} lacks {', '.join(missing)}."
                )
            lookups[f"{tower}_id"] = read_table(spark, folder, f"{tower}_weights")
        layers = {
            name: np.array(matrix, dtype=np.float64)
            for name, matrix in matrices.items()
        }
        return cls(folder, lookups, layers)

    @property
    def width(self) -> int:
        """The output embedding dimension of both towers."""
        return self.layers["user_dense"].shape[1]

    def digest(self) -> str:
        """Return a digest that changes when the model's files change."""
        paths = (table_path(self.folder, name) for name in MODEL_TABLES)
        return listing_digest(self.lookups["user_id"].sparkSession, *paths)

    def _with_weights(self, df: DataFrame, *join_keys: str) -> DataFrame:
        for key in join_keys:
            df = df.join(
                self.lookups[key].selectExpr(key, f"weights as _{key}"), key, "left"
            )
        return df

    def embed_users(self, users: DataFrame) -> DataFrame:
        """Add `embedding` to rows of `user_id`, `age`, `gender` and `occupation`."""
        layers = self.layers
        passthrough_cols = users.columns

        def embed_batches(batches):
            for batch in batches:
                features = [
                    _to_matrix_or_default(batch["_user_id"], layers["user_unseen"]),
                    layers["age"][batch["_age"].fill_null(-1).to_numpy()],
                    _to_matrix_or_default(batch["_gender"], layers["gender"]),
                    _to_matrix_or_default(batch["_occupation"], layers["occupation"]),
                ]
                yield batch.select(passthrough_cols).append_column(
                    "embedding", _compute_tower_output(layers, "user", features)
                )

        inputs = self._with_weights(users, "user_id", "gender", "occupation")
        inputs = inputs.withColumn("_age", bucketize("age", layers["age_cuts"][0]))
        return inputs.mapInArrow(embed_batches, _schema_with_arrays(users, "embedding"))

    def embed_movies(self, movies: DataFrame) -> DataFrame:
        """Add `pooled_genres` and `embedding` to distinct rows of `movie_id` and `genres`."""
        layers = self.layers
        passthrough_cols = [*movies.columns, "pooled_genres"]

        def embed_batches(batches):
            for batch in batches:
                pooled = to_matrix(batch["pooled_genres"], layers["genre"].shape[1])
                features = [
                    _to_matrix_or_default(batch["_movie_id"], layers["movie_unseen"]),
                    pooled,
                ]
                vectors = _compute_tower_output(layers, "movie", features)
                yield batch.select(passthrough_cols).append_column("embedding", vectors)

        default_weights = enumerate(layers["genre"][0])
        means_sql = ", ".join(
            f"avg(nvl(double(_genre[{i}]), {value}d))" for i, value in default_weights
        )
        pooled = (
            self._with_weights(
                movies.withColumn("genre", F.explode_outer(genre_tokens())), "genre"
            )
            .groupBy(*movies.columns)
            .agg(F.expr(f"array({means_sql}) as pooled_genres"))
        )
        inputs = self._with_weights(pooled, "movie_id")
        return inputs.mapInArrow(
            embed_batches, _schema_with_arrays(movies, "pooled_genres", "embedding")
        )

    def embeddings(self, users: DataFrame, movies: DataFrame) -> Embeddings:
        """Compute and checkpoint the embeddings of all users and movies."""
        return Embeddings(
            checkpoint(
                self.embed_users(users.select("user_id", *PROFILE_COLUMNS)).select(
                    "user_id", "embedding"
                )
            ),
            checkpoint(
                self.embed_movies(movie_genres(movies)).select("movie_id", "embedding")
            ),
            self.width,
        )

    def embeddings_for(
        self, pairs: DataFrame, users: DataFrame, movies: DataFrame
    ) -> Embeddings:
        """Embed all ids in `pairs`, including those missing from `users` or `movies`."""
        user_ids, movie_ids = (pairs.select(key).distinct() for key in PAIR_KEYS)
        profiles = user_ids.join(
            users.select("user_id", *PROFILE_COLUMNS), "user_id", "left"
        )
        genres = movie_ids.join(movie_genres(movies), "movie_id", "left").fillna(
            NO_GENRE
        )
        return Embeddings(
            self.embed_users(profiles), self.embed_movies(genres), self.width
        )

    def score_pairs(
        self,
        pairs: DataFrame,
        users: DataFrame,
        movies: DataFrame,
        with_vectors: bool = False,
    ) -> DataFrame:
        """Score each distinct pair, including unknown ids, and optionally return both vectors."""
        embeddings = self.embeddings_for(pairs, users, movies)
        return (embeddings.score_with_vectors if with_vectors else embeddings.score)(
            rated_pairs(pairs)
        )

    def score(
        self, examples: DataFrame, output_col: str = "score", how: str = "left"
    ) -> DataFrame:
        """Add a score column to rows that contain both towers' inputs. No rows are dropped.

        Inputs are deduplicated so that each is embedded once. Rows with skewed keys (very active
        users or very popular movies) are distributed across all tasks.
        """
        cols_by_tower = {
            "user": ["user_id", *PROFILE_COLUMNS],
            "movie": ["movie_id", "genres"],
        }
        # Wrap the inputs in a struct to make the join null-safe.
        join_keys = {
            tower: F.struct(*cols_by_tower[tower]).alias(f"_{tower}_inputs")
            for tower in cols_by_tower
        }

        def build_lookup(
            tower: str, embed: Callable[[DataFrame], DataFrame]
        ) -> tuple[DataFrame, int]:
            input_cols = cols_by_tower[tower]
            embedded = embed(examples.select(*input_cols).distinct()).select(
                *input_cols, "embedding"
            )
            row_bytes = f"octet_length(concat_ws('', {', '.join(input_cols)})) + {8 * self.width + 96}"
            lookup, size = checkpoint_with_size(
                embedded.toDF(*input_cols, f"_{tower}"), row_bytes
            )
            return (
                lookup.select(
                    join_keys[tower],
                    *map(F.expr, vector_element_exprs(f"_{tower}", self.width)),
                ),
                size,
            )

        lookups = run_concurrently(
            examples.sparkSession,
            lambda: build_lookup("user", self.embed_users),
            lambda: build_lookup("movie", self.embed_movies),
        )
        scored = keyed = examples.select("*", *join_keys.values())
        for lookup, size in lookups:
            scored = join_lookup(
                scored, lookup, lookup.columns[0], how, like=keyed, size=size
            )
        scored = scored.withColumn("_dot", dot("_user", "_movie", self.width))
        return scored.select(*examples.columns, match_score("_dot").alias(output_col))


def _schema_with_arrays(df: DataFrame, *array_cols: str) -> str:
    """Return the DDL schema of `df` with `array_cols` appended as `array<double>` columns."""
    columns = [*df.dtypes, *((name, "array<double>") for name in array_cols)]
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)
