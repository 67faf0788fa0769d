"""Vector serialization for tree ensemble evaluation."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.batches import to_bytes, to_transposed_matrix, to_list_array


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_vectors_round_trip_through_bytes(kind):
    matrix = np.random.default_rng(0).normal(size=(9, 4)).astype(kind)
    packed = to_bytes(to_list_array(matrix), 4)
    np.testing.assert_array_equal(to_transposed_matrix(packed[2:7], 4), matrix[2:7].T)
    np.testing.assert_array_equal(
        to_transposed_matrix(pa.chunked_array([packed[:3], packed[3:]]), 4), matrix.T
    )
    assert to_transposed_matrix(packed[:0], 4).shape == (4, 0)
