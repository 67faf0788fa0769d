"""Exact top-k search within a task, pruning catalog blocks that cannot contain a match.

The catalog is partitioned into blocks of vectors with similar norm and direction. A block's maximum
norm and the cone around its mean direction give an upper bound on its movies' scores for a user (Ram
and Gray, 2012; Teflioudi, Gemulla and Mykytiuk, 2015). Blocks are scanned in descending order of
that bound until it falls below the user's k-th best score. Users that probe the same block are
batched into one matrix multiplication.
"""

from collections.abc import Callable

import numpy as np

from reelrank.functions.batches import top_k_indices

# A block holds at most `max(LISTS_PER_BLOCK * depth, SMALL_BLOCK)` distinct vectors.
LISTS_PER_BLOCK = 4
SMALL_BLOCK = 512
POWER_ITERATIONS = 3
# Tolerance added to the bounds, both relative to the largest possible product and as an absolute
# term. It covers arccos error near 1 and any rounding applied before ranking.
SLACK = 1e-6

Ranking = Callable[[np.ndarray], np.ndarray]
"""Maps similarities to the values used to rank them."""


def build_catalog_blocks(
    movie_ids: np.ndarray, vectors: np.ndarray, depth: int
) -> dict:
    """Return the sorted `ids`, their `blocks` for top-`depth` search, and the bounding `cones`.

    A block holds its movies' indices into `ids`, its distinct vectors, and each movie's vector index.
    Matrix kernels may sum equal columns in different orders, so deduplicate to make equal vectors tie.
    """
    order = np.argsort(movie_ids, kind="stable")
    vectors = vectors[order]
    _, first_idx, inverse_idx = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}")[:, 0], True, True
    )
    unique_vectors, blocks = vectors[first_idx], []
    points = np.column_stack(
        [unique_vectors, 2 * np.linalg.norm(unique_vectors, axis=1)]
    )
    pending = (
        [(np.arange(len(unique_vectors)), np.arange(len(inverse_idx)), inverse_idx)]
        if len(inverse_idx)
        else []
    )
    while pending:
        vector_idx, movie_idx, inverse_idx = pending.pop()
        if len(vector_idx) <= max(LISTS_PER_BLOCK * depth, SMALL_BLOCK):
            blocks.append((movie_idx, unique_vectors[vector_idx], inverse_idx))
            continue
        lower_mask = _bisect_points(
            points[vector_idx], max(depth, len(vector_idx) // 4)
        )
        for vector_mask in (lower_mask, ~lower_mask):
            movie_mask = vector_mask[inverse_idx]
            pending.append(
                (
                    vector_idx[vector_mask],
                    movie_idx[movie_mask],
                    vector_mask.cumsum()[inverse_idx[movie_mask]] - 1,
                )
            )
    cones = [
        np.array(values)
        for values in zip(
            *(_bounding_cone(block_vectors) for _, block_vectors, _ in blocks)
        )
    ]
    return {"ids": movie_ids[order], "blocks": blocks, "cones": cones}


def _bisect_points(points: np.ndarray, min_size: int) -> np.ndarray:
    """Split `points` on their principal axis and return a mask of the lower side.

    The split maximizes between-group variance, with at least `min_size` points on each side.
    """
    points -= points.mean(axis=0)
    projections = points @ points[np.einsum("ij,ij->i", points, points).argmax()]
    for _ in range(POWER_ITERATIONS):
        projections = points @ _normalize_vectors(projections @ points)[0]
    order = np.argsort(projections)
    sizes = np.arange(min_size, len(points) - min_size + 1)
    between_variance = (
        projections[order].cumsum()[sizes - 1] ** 2 / sizes / (len(points) - sizes)
    )
    lower_mask = np.zeros(len(points), bool)
    lower_mask[order[: sizes[between_variance.argmax()]]] = True
    return lower_mask


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1), norms


def _bounding_cone(vectors: np.ndarray) -> tuple:
    """Return the mean direction, the maximum angle from it, and the minimum and maximum norms."""
    directions, norms = _normalize_vectors(vectors)
    axis, _ = _normalize_vectors(directions.sum(axis=0))
    min_cosine = (directions @ axis).min(initial=1, where=norms[:, 0] > 0)
    return axis, np.arccos(max(min_cosine, -1)), norms.min(), norms.max()


def score_upper_bounds(users: np.ndarray, catalog: dict) -> np.ndarray:
    """Return an upper bound, per user and block, on the dot product with any movie in the block."""
    (axes, half_angles, min_norms, max_norms), (directions, user_norms) = catalog[
        "cones"
    ], _normalize_vectors(users)
    cosines = np.cos(
        np.maximum(np.arccos(np.clip(directions @ axes.T, -1, 1)) - half_angles, 0)
    )
    return (
        user_norms
        * (cosines * np.where(cosines > 0, max_norms, min_norms) + SLACK * max_norms)
        + SLACK
    )


def find_top_matches(
    users: np.ndarray, catalog: dict, depth: int, rank_fn: Ranking
) -> tuple:
    """Return each user's top movie ids and similarities, and the number of pairs compared.

    Ties are broken by the smaller id. `catalog` must have been built for at least this `depth`.
    """
    blocks = catalog["blocks"]
    bounds = score_upper_bounds(users, catalog)
    block_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
    extra_capacity = (
        max(len(movie_idx) for movie_idx, _, _ in blocks) if len(blocks) > 1 else 0
    )
    top_k = _TopKBuffer(
        len(users), min(depth, len(catalog["ids"])), extra_capacity, rank_fn
    )
    num_compared = 0
    for round_no in range((len(blocks) - 1).bit_length() + 1):
        probe_mask = (
            (2**round_no // 2 <= block_ranks)
            & (block_ranks < 2**round_no)
            & (bounds >= top_k.bars())
        )
        for block in np.flatnonzero(probe_mask.any(axis=0)):
            (movie_idx, unique_vectors, inverse_idx), user_idx = blocks[
                block
            ], np.flatnonzero(probe_mask[:, block])
            similarity = (users[user_idx] @ unique_vectors.T).take(inverse_idx, axis=1)
            (top_k.offer if round_no else top_k.start)(user_idx, movie_idx, similarity)
            num_compared += similarity.size
    movie_idx, similarity = top_k.finished()
    return catalog["ids"][movie_idx], similarity, num_compared


class _TopKBuffer:
    """Holds each user's top `depth` entries, followed by those appended since the last compaction.

    Sort keys are complex numbers because NumPy orders them by real part (the negated ranking value)
    and then by imaginary part (the movie index).
    """

    def __init__(self, users: int, depth: int, extra_capacity: int, rank_fn: Ranking):
        self._depth = depth
        self._ranked = rank_fn
        self._filled = np.full(users, depth)
        self._keys = np.full(
            (users, 2 * depth + extra_capacity if extra_capacity else depth),
            np.inf,
            complex,
        )
        self._similarity = np.empty(self._keys.shape)

    def start(
        self, users: np.ndarray, movie_idx: np.ndarray, similarity: np.ndarray
    ) -> None:
        """Initialize the top-k entries of `users` from their first block."""
        top_idx = top_k_indices(self._ranked(similarity), self._depth)
        top_similarity = np.take_along_axis(similarity, top_idx, axis=1)
        self._keys[users, : self._depth] = 1j * movie_idx[top_idx] - self._ranked(
            top_similarity
        )
        self._similarity[users, : self._depth] = top_similarity

    def offer(
        self, users: np.ndarray, movie_idx: np.ndarray, similarity: np.ndarray
    ) -> None:
        """Append the candidates that outrank each user's k-th entry as of the last compaction."""
        values = self._ranked(similarity)
        cutoff_keys = self._keys[users, self._depth - 1]
        flat_idx = np.flatnonzero(values >= -cutoff_keys.real[:, None])
        rows, columns = np.divmod(flat_idx, len(movie_idx))
        keys = 1j * movie_idx[columns] - values.take(flat_idx)
        is_better = keys < cutoff_keys[rows]
        counts = np.bincount(rows := rows[is_better], minlength=len(users))
        self._filled[users] += counts
        slots = np.arange(len(rows)) + (self._filled[users] - counts.cumsum())[rows]
        self._keys[users[rows], slots] = keys[is_better]
        self._similarity[users[rows], slots] = similarity.take(flat_idx[is_better])
        self._pick(np.flatnonzero(self._filled > 2 * self._depth))

    def bars(self) -> np.ndarray:
        """Return each user's pruning threshold (the k-th best value) as a column vector."""
        self._pick(np.flatnonzero(self._filled > self._depth))
        return -self._keys[:, [self._depth - 1]].real

    def finished(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each user's top-k movie indices and similarities, best first."""
        order = np.argsort(self._keys[:, : self._filled.max()], kind="stable")[
            :, : self._depth
        ]
        movie_idx = np.take_along_axis(self._keys.imag, order, axis=1).astype(np.intp)
        return movie_idx, np.take_along_axis(self._similarity, order, axis=1)

    def _pick(self, users: np.ndarray) -> None:
        depth = self._depth
        max_filled = self._filled[users].max(initial=self._depth)
        top_idx = np.argpartition(self._keys[users, :max_filled], depth - 1)[:, :depth]
        for buffer in (self._keys, self._similarity):
            buffer[users, :depth] = buffer[users[:, None], top_idx]
        self._keys[users, depth:max_filled], self._filled[users] = np.inf, depth
