"""An inverted-file (IVF) index for approximate cosine search (Jegou, Douze and Schmid, 2011).

Movies are clustered into cells around centroids. A search uses each cell's mean and variance to
estimate how many of a user's top movies it contains, then probes the most promising cells until the
expected recall reaches the target. Users with clear preferences therefore need fewer probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.batches import (
    top_k_indices,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from reelrank.functions.vectors import match_score
from reelrank.operators import retrieval
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.packed_lists import pack_lists
from reelrank.operators.retrieval import (
    COSINE_DECIMALS,
    MATCHES,
    SIMILARITIES_PER_BLOCK,
    SearchConfig,
)
from reelrank.runtime import fits_broadcast, checkpoint
from reelrank.schema import TABLE_SCHEMAS
from reelrank.sources.files import Folder, content_digest
from reelrank.sources.tables import read_table, write_table

STATE_FILE = "movie_index.json"
LLOYD_STEPS = 3
BISECTIONS = 16


def _slice_batches(batches, values_per_row: int) -> Iterator[pa.RecordBatch]:
    rows_per_slice = max(SIMILARITIES_PER_BLOCK // values_per_row, 32)
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _assign_cells(movies: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each movie's L2-normalized vector as `direction`, and its nearest `cell`."""

    def assign_batches(batches):
        for batch in _slice_batches(batches, len(centroids)):
            unit_vectors = normalize_rows(
                to_matrix(batch["movie_vector"], centroids.shape[1])
            )
            cell_ids = pa.array((unit_vectors @ centroids.T).argmax(axis=1), pa.int32())
            yield batch.append_column(
                "direction", to_list_array(unit_vectors)
            ).append_column("cell", cell_ids)

    return movies.mapInArrow(
        assign_batches, f"{movies.schema.toDDL()}, direction array<double>, cell int"
    )


def _cell_means(
    assigned: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's size and mean direction. An empty cell keeps its centroid."""
    sizes = np.zeros(len(centroids), np.int64)
    means = centroids.copy()
    mean_expr = F.array(
        *(F.avg(F.col("direction")[i]) for i in range(centroids.shape[1]))
    )
    for cell, size, mean_vector in (
        assigned.groupBy("cell").agg(F.count("*"), mean_expr).collect()
    ):
        sizes[cell], means[cell] = size, mean_vector
    return sizes, means


def _within_cell_covariance(assigned: DataFrame, means: np.ndarray) -> np.ndarray:
    """Return the pooled within-cell covariance of all movies, normalized to a trace of 1."""
    width = means.shape[1]

    def compute_scatter_matrix(batches):
        scatter = np.zeros((width, width))
        for batch in batches:
            residuals = (
                to_matrix(batch["direction"], width) - means[batch["cell"].to_numpy()]
            )
            scatter += residuals.T @ residuals
        yield pa.record_batch(
            {"entry": np.arange(scatter.size), "value": scatter.ravel()}
        )

    covariance = np.zeros((width, width))
    partial_sums = assigned.mapInArrow(
        compute_scatter_matrix, "entry long, value double"
    )
    for flat_index, value in partial_sums.groupBy("entry").sum("value").collect():
        covariance.flat[flat_index] = value
    return covariance / max(covariance.trace(), 1e-12)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.0002 (Page, 1977)."""
    return (1 + np.tanh(math.sqrt(2 / math.pi) * z * (1 + 0.044715 * z * z))) / 2


class Cells(NamedTuple):
    """Cell statistics sent to every task. An index of n movies has sqrt(n) cells."""

    sizes: np.ndarray
    means: np.ndarray
    shape: np.ndarray

    def plan(self, user_vectors: np.ndarray, depth: int, recall: float) -> np.ndarray:
        """Return a mask of the cells to probe for each of the unit-length `user_vectors`.

        A user's cosines within a cell are assumed to be normally distributed. Bisection finds the
        threshold that `depth` movies are expected to reach, and the fraction of each cell that does.
        """
        cell_variance = np.maximum(1 - (self.means**2).sum(axis=1), 0)
        variance = np.outer(
            ((user_vectors @ self.shape) * user_vectors).sum(axis=1), cell_variance
        )
        mean_cosines = user_vectors @ self.means.T
        std_devs = np.sqrt(np.maximum(variance, 1e-8))
        threshold = np.zeros((len(user_vectors), 1))
        for step in range(BISECTIONS):
            tail_probs = _normal_cdf(z_scores := (mean_cosines - threshold) / std_devs)
            threshold += (
                np.where(tail_probs @ self.sizes > depth, 1, -1)[:, None] * 0.5**step
            )

        order = np.argsort(-z_scores, axis=1, kind="stable")
        sizes = self.sizes[order]
        expected_hits = np.take_along_axis(tail_probs, order, axis=1) * sizes
        remaining_hits = expected_hits[:, ::-1].cumsum(axis=1)[:, ::-1]
        should_probe = (remaining_hits >= (1 - recall) * remaining_hits[:, :1]) | (
            sizes.cumsum(axis=1) - sizes < depth
        )
        probe_mask = np.empty_like(should_probe)
        np.put_along_axis(probe_mask, order, should_probe & (sizes > 0), axis=1)
        return probe_mask


@dataclass(frozen=True)
class MovieIndex:
    """An IVF index of `movies` by `cell`. `recall` is the per-user target against exact search."""

    movies: DataFrame
    cells: Cells
    recall: float
    vectors_digest: str

    @staticmethod
    def build(embeddings: Embeddings, folder: str, recall: float = 0.95) -> None:
        """Build and save an index of all movies using spherical k-means with hash-sampled seeds."""
        if not 0 < recall <= 1:
            raise ValueError("The recall must be above 0 and at most 1.")
        movies = embeddings.movies
        store = Folder(embeddings.movies.sparkSession, folder)
        seeds = movies.orderBy(F.xxhash64("movie_id")).limit(
            math.isqrt(embeddings.census.movies)
        )
        means = np.array(
            [vector for _, vector in seeds.collect()] or [[0.0] * embeddings.width]
        )
        for _ in range(LLOYD_STEPS + 1):
            assigned = _assign_cells(movies, normalize_rows(means))
            sizes, means = _cell_means(assigned, normalize_rows(means))
        cells = [
            field.tolist()
            for field in Cells(sizes, means, _within_cell_covariance(assigned, means))
        ]
        store.write_json(STATE_FILE, None)
        write_table(assigned.drop("direction"), folder, "movie_index")
        state = {
            "cells": cells,
            "recall": recall,
            "vectors_digest": content_digest(movies),
        }
        store.write_json(STATE_FILE, state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MovieIndex":
        """Load an index saved by `build`."""
        state = Folder(spark, folder).read_json(STATE_FILE)
        if state is None:
            raise FileNotFoundError(f"No movie index in {folder}.")
        cells = Cells(*map(np.array, state.pop("cells")))
        return cls(read_table(spark, folder, "movie_index"), cells, **state)

    def __call__(
        self, embeddings: Embeddings, depth: int, for_users=None, packed: bool = False
    ) -> DataFrame:
        """Return `search` results as candidates, so that an index can replace `top_candidates`."""
        candidates = self.search(embeddings, depth, for_users).select(
            *TABLE_SCHEMAS["candidates"]
        )
        return pack_lists(candidates) if packed else candidates

    def search(
        self,
        embeddings: Embeddings,
        depth: int = 100,
        for_users: DataFrame | None = None,
    ) -> DataFrame:
        """Return the approximate top `depth` movies per user, with exact cosine similarities.

        The index is broadcast if it fits; otherwise users are shuffled to its cells. Both strategies
        probe the same cells and rank by rounded cosine, breaking ties by the smaller id.
        """
        if content_digest(embeddings.movies) != self.vectors_digest:
            raise ValueError(
                "The index was built from other movie vectors; build it again."
            )
        num_partitions = retrieval.candidate_task_count(embeddings, depth)
        users = retrieval.select_query_users(embeddings, depth, for_users)
        users = users.repartition(num_partitions, "user_id")
        if fits_broadcast(embeddings.census.movies, 8 * (embeddings.width + 2)):
            matches = self._search_in_place(users, min(depth, embeddings.census.movies))
        else:
            config = SearchConfig(embeddings.width, depth, cosine=True, rounded=True)
            matches = retrieval.search_tiles(
                *self._tiles(checkpoint(users), depth), config, num_partitions
            )
        return matches.select(
            "user_id",
            "retrieval_rank",
            "movie_id",
            F.expr("similarity as cosine"),
            match_score("similarity").alias("candidate_score"),
        )

    def _search_in_place(self, users: DataFrame, depth: int) -> DataFrame:
        cells = self.cells
        recall = self.recall
        width = self.cells.means.shape[1]
        movies = self.movies.toArrow().sort_by("movie_id")
        inverted_lists = np.split(
            np.argsort(movies["cell"].to_numpy()), cells.sizes.cumsum()[:-1]
        )
        broadcast_movies = users.sparkSession.sparkContext.broadcast(
            (
                movies["movie_id"].to_numpy(),
                normalize_rows(to_matrix(movies["movie_vector"], width)),
            )
        )

        def search_batches(batches):
            movie_ids, movie_vectors = broadcast_movies.value
            for batch in _slice_batches(batches, len(movie_ids)) if depth else ():
                user_vectors = normalize_rows(to_matrix(batch["user_vector"], width))
                probe_mask = cells.plan(user_vectors, depth, recall)
                end_offsets = (probe_mask * cells.sizes).cumsum(axis=1)
                cosines = np.full((len(batch), end_offsets.max()), -2.0)
                candidate_idx = np.zeros(cosines.shape, np.int64)
                for cell in np.flatnonzero(probe_mask.any(axis=0)):
                    user_idx = np.flatnonzero(probe_mask[:, cell])
                    movie_idx = inverted_lists[cell]
                    columns = end_offsets[user_idx, cell, None] + np.arange(
                        -len(movie_idx), 0
                    )
                    slots = (user_idx[:, None], columns)
                    cosines[slots], candidate_idx[slots] = (
                        user_vectors[user_idx] @ movie_vectors[movie_idx].T,
                        movie_idx,
                    )
                sort_keys = (
                    np.int64(np.rint(cosines * 10**COSINE_DECIMALS)) * len(movie_ids)
                    - candidate_idx
                )
                top_idx = (
                    np.arange(len(batch))[:, None],
                    top_k_indices(sort_keys, depth),
                )
                user_ids = batch["user_id"].to_numpy()
                yield retrieval.build_match_batch(
                    user_ids, movie_ids[candidate_idx[top_idx]], cosines[top_idx]
                )

        return users.mapInArrow(search_batches, MATCHES)

    def _tiles(self, users: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
        """Key users and movies by `tile`, salting large or heavily probed cells into several."""
        cells, recall = self.cells, self.recall

        def plan_probes(batches):
            for batch in _slice_batches(batches, len(cells.sizes)):
                user_vectors = normalize_rows(
                    to_matrix(batch["user_vector"], cells.means.shape[1])
                )
                user_idx, cell_ids = np.nonzero(cells.plan(user_vectors, depth, recall))
                yield batch.take(user_idx).append_column(
                    "cell", pa.array(cell_ids, pa.int32())
                )

        num_user_blocks = max(math.ceil(users.count() / retrieval.USERS_PER_TILE), 1)
        blocks_per_cell = [
            math.ceil(size / retrieval.MOVIES_PER_TILE) for size in cells.sizes
        ]
        num_movie_blocks_sql = (
            f"get(array({', '.join(map(str, blocks_per_cell))}), cell)"
        )
        tile_sql = f"(user_block * {max(blocks_per_cell)} + movie_block) * {len(blocks_per_cell)} + cell as tile"
        probes = users.mapInArrow(
            plan_probes, f"{users.schema.toDDL()}, cell int"
        ).selectExpr(
            "*",
            f"pmod(xxhash64(user_id), {num_user_blocks}) as user_block",
            f"explode(sequence(0, {num_movie_blocks_sql} - 1)) as movie_block",
        )
        movies = self.movies.selectExpr(
            "*",
            f"explode(sequence(0, {num_user_blocks - 1})) as user_block",
            f"pmod(xxhash64(movie_id), {num_movie_blocks_sql}) as movie_block",
        )
        return (
            probes.selectExpr("user_id", "user_vector", tile_sql),
            movies.selectExpr("movie_id", "movie_vector", tile_sql),
        )
