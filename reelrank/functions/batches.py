"""NumPy helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Lower bound on squared norms before dividing, so a zero vector normalizes to zero.
MIN_SQUARED_NORM = 1e-12
# Rows to transpose at a time, sized to stay in the CPU cache.
TRANSPOSE_CHUNK_ROWS = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), width)


def to_transposed_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the transpose of `to_matrix` using a single copy. Also accepts `to_bytes` output."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.type in (pa.binary(), pa.large_binary()):
        itemsize = len(vectors[0].as_py()) // width if len(vectors) else 8
        fixed_size = vectors.cast(pa.binary(itemsize * width))
        values = np.frombuffer(fixed_size.buffers()[1], f"f{itemsize}")[
            fixed_size.offset * width :
        ]
    else:
        values = np.asarray(vectors.flatten())
    matrix = values[: len(vectors) * width].reshape(len(vectors), width)
    transposed = np.empty((width, len(vectors)))
    for start in range(0, len(vectors), TRANSPOSE_CHUNK_ROWS):
        chunk = slice(start, start + TRANSPOSE_CHUNK_ROWS)
        transposed[:, chunk] = matrix[chunk].T
    return transposed


def to_bytes(vectors: pa.Array, width: int) -> pa.Array:
    """Serialize a column of equal-length float or double lists to a binary column."""
    matrix = np.asarray(vectors.flatten()).reshape(len(vectors), width)
    matrix = matrix if matrix.dtype == np.float32 else matrix.astype(np.float64)
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row as a column vector, clamped to avoid division by zero."""
    return np.sqrt(
        np.maximum((matrix * matrix).sum(axis=1, keepdims=True), MIN_SQUARED_NORM)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / row_norms(matrix)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top `k` scores, highest first; ties go to the lower index."""
    width = scores.shape[1]
    if k >= width:
        return np.argsort(-scores, axis=1, kind="stable")
    kth_score = np.partition(scores, width - k, axis=1)[:, [width - k]]
    mask = scores >= kth_score
    excess_ties = np.count_nonzero(mask, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        mask[
            row, np.flatnonzero(scores[row] == kth_score[row])[-excess_ties[row] :]
        ] = False
    flat_indices = np.flatnonzero(mask).reshape(-1, k)
    order = np.argsort(-scores.take(flat_indices), axis=1, kind="stable")
    return (
        np.take_along_axis(flat_indices, order, axis=1)
        - np.arange(len(scores))[:, None] * width
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `target_rows`, never splitting a key."""
    pending = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        pending = (
            batch_table if pending is None else pa.concat_tables([pending, batch_table])
        )
        if pending.num_rows >= target_rows:
            keys = pending[key].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield pending.slice(0, last_key_start)
                pending = pending.slice(last_key_start)
    if pending is not None and pending.num_rows:
        yield pending
