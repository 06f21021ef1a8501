"""Tests for block arithmetic against a dense reference, and for block serialization."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparseatoms.plans.blocks import Block, pack_arrays, unpack_arrays

EDGE_CASE_ARRAYS = [
    np.arange(3, dtype=np.uint8),
    np.array(-np.inf),
    np.zeros((0, 5)),
    np.array([True, False, True]),
    np.arange(6.0).reshape(2, 3).T,
    np.arange(10, dtype=np.int32)[::2],
    np.array([2**62, -1]),
]


def make_sparse_block(dense: np.ndarray) -> Block:
    row_indices, col_indices = np.nonzero(dense)
    ids = 10 * np.arange(len(dense))
    nnz_per_row = np.count_nonzero(dense, axis=1).astype(np.int32)
    return Block(
        ids,
        nnz_per_row,
        col_indices.astype(np.uint8),
        dense[row_indices, col_indices],
        ids[:, None] / 2,
    )


@settings(deadline=None)
@given(st.integers(1, 40), st.integers(1, 9), st.floats(0, 1), st.floats(0, 1))
def test_block_products_match_dense_products(n_rows, n_cols, density, weight_density):
    rng = np.random.default_rng([n_rows, n_cols])
    dense = rng.normal(size=(n_rows, n_cols)) * (rng.random((n_rows, n_cols)) < density)
    dense[np.arange(n_rows), rng.integers(n_cols, size=n_rows)] = 1
    block = make_sparse_block(dense)
    vector = rng.normal(size=n_cols)
    weights = rng.normal(size=n_rows) * (rng.random(n_rows) < weight_density)
    indices = rng.permutation(np.flatnonzero(weights))

    np.testing.assert_allclose(block.times(vector), dense @ vector, atol=1e-12)
    weighted_sum = block.weighted_sum(weights, n_cols)
    np.testing.assert_allclose(weighted_sum, weights @ dense, atol=1e-12, strict=True)
    np.testing.assert_array_equal(block.dense_lines(indices, n_cols), dense[indices])
    selected = block.lines(indices)
    assert (
        selected.ids.tolist()
        == (10 * indices).tolist()
        == (2 * selected.extras[:, 0]).tolist()
    )


def test_row_scores_are_identical_in_dense_and_sparse_blocks():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(50, 48))
    vector = rng.normal(size=48)
    sparse_block = make_sparse_block(np.vstack([np.eye(48)[:1], dense]))
    np.testing.assert_array_equal(
        make_sparse_block(dense).times(vector), sparse_block.times(vector)[1:]
    )


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
def test_packed_arrays_round_trip_with_zero_copy_reads(binary):
    records = [EDGE_CASE_ARRAYS[:1], EDGE_CASE_ARRAYS, [], EDGE_CASE_ARRAYS[::-1]]
    table = pa.Table.from_batches(map(pack_arrays, records)).cast(
        pa.schema({"arrays": binary})
    )
    [batch] = table.combine_chunks().to_batches()
    for packed, expected in [
        (table, records),
        (batch[1:3], records[1:3]),
        (table[:0], []),
    ]:
        for actual_arrays, expected_arrays in zip(
            unpack_arrays(packed), expected, strict=True
        ):
            for array, original in zip(actual_arrays, expected_arrays, strict=True):
                np.testing.assert_array_equal(array, original, strict=True)
                assert array.flags.aligned and not array.flags.writeable
    data_buffer = np.frombuffer(batch["arrays"].buffers()[2], np.uint8)
    assert np.shares_memory(next(unpack_arrays(batch))[0], data_buffer)
