"""Task-local utilities for representing texts as sets of hashed word n-grams (shingles)."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
SHINGLES_PER_STEP = 2048
MATRIX_CELLS = 1 << 22


def shingle_set(text: str | None, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's lowercased word n-grams.

    A text with fewer than `ngram_size` words, including a null or empty one, yields one shingle.
    """
    words = (text or "").lower().encode().split()
    words += [b""] * (ngram_size - len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = len(words) - ngram_size + 1
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, ngram_size):
        shingles *= np.uint64(HASH_MULTIPLIER)
        shingles += hashes[offset : offset + num_shingles]
    shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the minimum hash under each permutation defined by the odd `multipliers`.

    Two sets share a minimum with probability equal to their Jaccard similarity.
    """
    batch_starts = range(0, len(shingles), SHINGLES_PER_STEP)
    batch_minima = [
        np.multiply.outer(multipliers, shingles[start : start + SHINGLES_PER_STEP]).min(
            axis=1
        )
        for start in batch_starts
    ]
    return np.minimum.reduce(batch_minima).view(np.int64)


def jaccard_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of `sets`, with the diagonal set to 0."""
    sizes = np.array([len(members) for members in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    batch_size = MATRIX_CELLS // len(sets)
    num_columns = int(columns.max(initial=-1)) + 1
    for start in range(0, num_columns, batch_size):
        entries = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, num_columns - start)), np.float32
        )
        incidence[set_ids[entries], columns[entries] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections)
