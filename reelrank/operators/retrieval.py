"""Exact top-k movie retrieval per user by vector similarity.

Similarities are computed as matrix blocks inside tasks; only the top-k matches become rows. The
catalog is broadcast if it is small enough. Otherwise it is split into blocks that are co-partitioned
with equally sized blocks of users, and the per-block results are merged. In both cases, tasks prune
movies for each user using bounds on vector norm and angle.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.batches import to_matrix, normalize_rows
from reelrank.functions.vectors import match_score, match_scores
from reelrank.operators.catalog_blocks import find_top_matches, build_catalog_blocks
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.ordering import top_n_per_group
from reelrank.operators.packed_lists import PACKED_COLUMN_TYPES, pack_batch
from reelrank.runtime import fits_broadcast, checkpoint, shuffle_partitions, task_count
from reelrank.schema import CANDIDATE_DEPTH, PAIR_KEYS, to_ddl

# Rank cosines at this precision so that vectors with the same direction tie regardless of norm.
COSINE_DECIMALS = 9

SIMILARITIES_PER_BLOCK = 1 << 19
CANDIDATES_PER_TASK = 2_000_000
# Sorting this many candidates with their features takes about half a gigabyte.
JOINED_CANDIDATES_PER_TASK = 1_000_000
USERS_PER_TILE = 100_000
MOVIES_PER_TILE = 100_000

MATCHES = "user_id bigint, movie_id bigint, similarity double, retrieval_rank int"

Retriever = Callable[..., DataFrame]
"""Retrieves candidates given embeddings, depth and users: `top_candidates` or a movie index.

With `packed=True`, it returns the candidates as packed lists.
"""


class SearchMetrics:
    """Accumulators for a search's total user-movie `pairs` and those actually `compared`."""

    def __init__(self, spark: SparkSession):
        self.pairs, self.compared = (
            spark.sparkContext.accumulator(0) for _ in range(2)
        )

    def skipped_share(self) -> float | None:
        """Return the fraction of pairs pruned by the bounds, or None if there were no pairs."""
        return 1 - self.compared.value / self.pairs.value if self.pairs.value else None


class SearchConfig(NamedTuple):
    """Search settings: vector dimension, top-k depth, cosine or dot product, and rounding."""

    width: int
    depth: int
    cosine: bool
    rounded: bool
    effort: SearchMetrics | None = None


def _prepare_vectors(vectors, config: SearchConfig) -> np.ndarray:
    matrix = to_matrix(vectors, config.width)
    return normalize_rows(matrix) if config.cosine else matrix


def _build_catalog_blocks(movie_ids, vectors, config: SearchConfig) -> dict:
    return build_catalog_blocks(
        movie_ids.to_numpy(), _prepare_vectors(vectors, config), config.depth
    )


def build_match_batch(
    user_ids: np.ndarray, movie_ids: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    """Build a batch with the `MATCHES` schema from matrices holding one ranked list per user."""
    ranks = np.arange(1, movie_ids.shape[1] + 1, dtype=np.int32)
    return pa.record_batch(
        {
            "user_id": user_ids.repeat(len(ranks)),
            "movie_id": movie_ids.ravel(),
            "similarity": similarity.ravel(),
            "retrieval_rank": np.tile(ranks, len(user_ids)),
        }
    )


def _iter_top_k_batches(
    user_ids, vectors, catalog: dict, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    def sort_key(similarity: np.ndarray) -> np.ndarray:
        return similarity.round(COSINE_DECIMALS) if config.rounded else similarity

    if not catalog["blocks"]:
        return
    user_ids = user_ids.to_numpy()
    user_vectors = _prepare_vectors(vectors, config)
    chunk_size = max(
        SIMILARITIES_PER_BLOCK
        // max(len(indices) for indices, *_ in catalog["blocks"]),
        16,
    )
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(user_vectors), chunk_size)
    ):
        movie_ids, similarity, num_compared = find_top_matches(
            user_vectors[chunk], catalog, config.depth, sort_key
        )
        if config.effort:
            config.effort.pairs.add(len(movie_ids) * len(catalog["ids"]))
            config.effort.compared.add(num_compared)
        yield build_match_batch(user_ids[chunk], movie_ids, similarity)


def _search_broadcast(
    users: DataFrame,
    movies: DataFrame,
    config: SearchConfig,
    tasks: int,
    packed: bool = False,
) -> DataFrame:
    catalog = users.sparkSession.sparkContext.broadcast(
        _build_catalog_blocks(*movies.toArrow().columns, config)
    )

    def search_partition(batches):
        for batch in batches:
            yield from _iter_top_k_batches(
                batch["user_id"], batch["user_vector"], catalog.value, config
            )

    users = users.repartition(tasks, "user_id")
    if not packed:
        return users.mapInArrow(search_partition, MATCHES)
    packed_lists = users.mapInArrow(
        lambda batches: map(pack_batch, search_partition(batches)),
        to_ddl(PACKED_COLUMN_TYPES),
    )
    return packed_lists.withColumn("scores", match_scores("scores"))


def _split_batches_by_key(batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches where the `(tile, side)` key changes, yielding each key and slice."""
    for batch in batches:
        keys = np.array([batch["tile"], batch["side"]])
        boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(keys[:, start]), batch[start:end]


def search_tiles(
    users: DataFrame, movies: DataFrame, config: SearchConfig, tasks: int
) -> DataFrame:
    """Return each user's top-k movies among those that share a `tile` ID with the user.

    Both inputs have one row per assigned tile. The caller must ensure that a tile's movies fit in
    one task and that no pair shares more than one tile. Users are streamed in batches.
    """

    def search_partition(batches):
        loaded_tile = None
        for (tile, is_user), chunks in groupby(
            _split_batches_by_key(batches), lambda item: item[0]
        ):
            if not is_user:
                tile_movies = pa.Table.from_batches(chunk for _, chunk in chunks)
                loaded_tile = tile
                catalog = _build_catalog_blocks(
                    tile_movies["id"], tile_movies["vector"], config
                )
            elif tile == loaded_tile:
                for _, chunk in chunks:
                    yield from _iter_top_k_batches(
                        chunk["id"], chunk["vector"], catalog, config
                    )

    tile_matches = (
        movies.selectExpr(
            "tile", "0L as side", "movie_id as id", "movie_vector as vector"
        )
        .union(users.selectExpr("tile", "1L", "user_id", "user_vector"))
        .repartition(tasks, "tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(search_partition, MATCHES)
    )
    similarity_sql = (
        f"rint(similarity * 1e{COSINE_DECIMALS})" if config.rounded else "similarity"
    )
    return top_n_per_group(
        tile_matches.drop("retrieval_rank"),
        ["user_id"],
        f"{similarity_sql} desc, movie_id",
        config.depth,
        "retrieval_rank",
    )


def assign_tiles(users: DataFrame, movies: DataFrame, movie_count: int) -> tuple:
    """Hash users into rows and movies into columns of a grid; each pair shares exactly one tile.

    Returns both DataFrames and the tile count. Tiles are square to minimize shuffled vectors,
    unless that leaves too few tiles to keep the cluster busy.
    """
    grid_cols = max(math.ceil(movie_count / MOVIES_PER_TILE), 1)
    grid_rows = math.ceil(
        max(users.count() / USERS_PER_TILE, task_count(users.sparkSession) / grid_cols)
    )
    first_tile = f"pmod(xxhash64(user_id), {grid_rows}) * {grid_cols}"
    user_tiles = f"sequence({first_tile}, {first_tile} + {grid_cols - 1})"
    movie_tiles = f"sequence(pmod(xxhash64(movie_id), {grid_cols}), {grid_rows * grid_cols - 1}, {grid_cols})"
    return (
        users.selectExpr("*", f"explode({user_tiles}) as tile"),
        movies.selectExpr("*", f"explode({movie_tiles}) as tile"),
        grid_rows * grid_cols,
    )


def candidate_task_count(embeddings: Embeddings, depth: int = CANDIDATE_DEPTH) -> int:
    """Return the number of tasks for processing up to `depth` candidates per user."""
    row_count = embeddings.census.users * min(depth, embeddings.census.movies)
    return task_count(embeddings.users.sparkSession, row_count, CANDIDATES_PER_TASK)


def candidate_partition_count(
    embeddings: Embeddings, depth: int = CANDIDATE_DEPTH
) -> int:
    """Return the partition count for candidates used in downstream joins.

    This is at least the session's shuffle partition count, since fewer would force a reshuffle.
    """
    spark = embeddings.users.sparkSession
    row_count = embeddings.census.users * min(depth, embeddings.census.movies)
    return max(
        task_count(spark, row_count, JOINED_CANDIDATES_PER_TASK),
        shuffle_partitions(spark),
    )


def select_query_users(
    embeddings: Embeddings, depth: int, for_users: DataFrame | None
) -> DataFrame:
    """Validate `depth` and return the user vectors to query, filtered to `for_users` if given."""
    if depth < 1:
        raise ValueError(f"The list depth must be at least 1, not {depth}.")
    if for_users is None:
        return embeddings.users
    return embeddings.users.join(
        for_users.select("user_id").distinct(), "user_id", "semi"
    )


def top_candidates(
    embeddings: Embeddings,
    depth: int = CANDIDATE_DEPTH,
    for_users: DataFrame | None = None,
    cosine: bool = False,
    rounded: bool = False,
    effort: SearchMetrics | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return the top `depth` movies per user by dot product or cosine, breaking ties by lowest ID.

    `for_users` restricts the search to those users. `rounded` rounds dot products for ranking, as
    is always done for cosines, so that floating-point noise in computed vectors cannot break a tie.
    `effort` collects pruning metrics. If `packed`, each user's list is a single row, and users are
    hash-partitioned into `candidate_partition_count` partitions.
    """
    users = select_query_users(embeddings, depth, for_users)
    movies = embeddings.movies
    config = SearchConfig(embeddings.width, depth, cosine, rounded or cosine, effort)
    num_partitions = candidate_partition_count(embeddings, depth)
    if fits_broadcast(embeddings.census.movies, 8 * (config.width + 1)):
        if packed:
            return _search_broadcast(users, movies, config, num_partitions, packed)
        matches = _search_broadcast(
            users, movies, config, candidate_task_count(embeddings, depth)
        )
    else:
        *tiled_dfs, num_tiles = assign_tiles(
            checkpoint(users), movies, embeddings.census.movies
        )
        matches = search_tiles(*tiled_dfs, config, 2 * num_tiles)
    score = match_score("similarity").alias("candidate_score")
    candidates = matches.select(*PAIR_KEYS, score, "retrieval_rank")
    return (
        _collect_candidate_lists(candidates, num_partitions) if packed else candidates
    )


def _collect_candidate_lists(candidates: DataFrame, tasks: int) -> DataFrame:
    entries_sql = (
        "sort_array(collect_list(struct(retrieval_rank, movie_id, candidate_score)))"
    )
    return (
        candidates.repartition(tasks, "user_id")
        .groupBy("user_id")
        .agg(F.expr(f"{entries_sql} as entries"))
        .selectExpr("user_id", "entries.movie_id", "entries.candidate_score", "1")
        .toDF(*PACKED_COLUMN_TYPES)
    )


def prefilter_by_users(
    candidate_lists: DataFrame, embeddings: Embeddings, users: DataFrame
) -> DataFrame:
    """Filter `candidate_lists` to `users` ahead of a join, if a broadcast semi join is possible."""
    if not fits_broadcast(embeddings.census.users, 16):
        return candidate_lists
    user_ids = select_query_users(embeddings, 1, users).select("user_id")
    return candidate_lists.join(F.broadcast(user_ids), "user_id", "semi")


def truncate_candidates(candidates: DataFrame, depth: int) -> DataFrame:
    """Keep the candidates with a retrieval rank of at most `depth`."""
    return candidates.filter(f"retrieval_rank <= {depth}")


def exclude_seen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Drop user-movie pairs found in `history`, without backfilling lists or renumbering ranks."""
    return candidates.join(history.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "anti")
