"""Fits of sparse matrices whose vectors over the columns stay on the cluster."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sparseatoms import FitSettings, GivenVectors, learn_dictionary
from sparseatoms.learning import prepare
from sparseatoms.learning.by_segments import count_blocks, pack_rows
from sparseatoms.learning.layout import EncodingRequest, ExpansionRequest, FactorPair
from sparseatoms.plans import limits
from sparseatoms.queries.factorizations import alternating_step
from tests.support import frames
from tests.support.answers import assert_query_result
from tests.support.dense_tables import Matrix

# Both dimensions of the test matrices are too large under this limit, but their rows fit in blocks.
SMALL_MODEL_LIMITS = {limits.MODEL_VALUES: 600}


def make_skewed_sparse_matrix(n_rows: int = 300, n_cols: int = 240) -> np.ndarray:
    """Build a matrix with three mostly nonzero columns and a long tail of sparse columns."""
    rng = np.random.default_rng(0)
    dense = np.zeros((n_rows, n_cols))
    dense[np.arange(n_rows), np.arange(n_rows) % n_cols] = rng.normal(size=n_rows)
    dense[:, :3] += rng.normal(2, [9, 6, 4], (n_rows, 3)) * (
        rng.random((n_rows, 3)) < 0.6
    )
    return dense


def make_split_records(spark, dense: np.ndarray):
    """Return a DataFrame with two records per nonzero cell, each holding half of its value."""
    row_ids, col_ids = np.tile(np.nonzero(dense), 2)
    records = pa.table(
        {"row_id": row_ids, "col_id": col_ids, "value": dense[row_ids, col_ids] / 2}
    )
    return spark.createDataFrame(records)


def test_segment_layout_products_match_dense_products(spark, configure):
    configure(SMALL_MODEL_LIMITS)
    dense = make_skewed_sparse_matrix()
    rng = np.random.default_rng(1)
    initial_atom = rng.normal(100, size=300)
    code = rng.normal(size=240)
    given_vectors = (
        [GivenVectors(frames.vectors(spark, [v]), "atom", [0])]
        for v in (initial_atom, code)
    )
    with prepare.prepare_cells(
        make_split_records(spark, dense), *given_vectors
    ) as matrix:
        assert type(matrix).__name__ == "SegmentLayout"
        assert (matrix.n_rows, matrix.n_cols) == dense.shape
        assert matrix.sum_squares == pytest.approx(np.square(dense).sum())
        [product] = matrix.expand([ExpansionRequest(matrix.given_codes[0])])
        vectors = [matrix.starts[0].vector, product.vector]
        expected = np.array(
            [initial_atom - initial_atom.mean(), dense @ code - product.mean]
        )
        assert product.mean == pytest.approx((dense @ code).mean())
        assert matrix.gram(vectors) == pytest.approx(expected @ expected.T)

        [tied_code] = matrix.encode([EncodingRequest(product.vector * 0.0, 30)])
        selected_df = matrix.column_table([tied_code]).where("NOT isnan(entries[0])")
        assert sorted(row.idx for row in selected_df.collect()) == list(range(30))
    cells = matrix.stored_cells(
        [FactorPair(v, matrix.given_codes[0]) for v in vectors]
    ).toPandas()
    assert len(cells) == np.count_nonzero(dense)
    assert cells["value"].to_numpy() == pytest.approx(
        dense[cells["row_id"], cells["col_id"]]
    )
    assert np.stack(cells["atoms"]) == pytest.approx(expected.T[cells["row_id"]])
    assert np.stack(cells["codes"])[:, 0] == pytest.approx(code[cells["col_id"]])


def test_segment_layout_fit_matches_dense_reference(spark, configure):
    configure(SMALL_MODEL_LIMITS)
    dense = make_skewed_sparse_matrix()
    model = learn_dictionary(
        make_split_records(spark, dense), 2, FitSettings(1 / 8, max_steps=2), 42
    )
    expected = Matrix(dense, range(300), range(240)).learn(2, max_steps=2)
    atoms, codes = (
        np.array([getattr(atom, name) for atom in expected]) for name in "uz"
    )
    assert type(model.matrix).__name__ == "SegmentLayout"
    np.testing.assert_allclose(frames.as_matrix(model.atoms()), atoms, atol=1e-9)
    np.testing.assert_allclose(frames.as_matrix(model.codes()), codes, atol=1e-9)
    residual = frames.as_matrix(model.residual(), "row_id", "col_id")
    np.testing.assert_allclose(residual, dense - atoms.T @ codes, atol=1e-9)


def test_alternating_step_runs_without_collecting_full_vectors(
    spark, configure, monkeypatch, odd_tables
):
    configure({limits.FETCHED_COLUMNS: 0})
    monkeypatch.delattr(prepare, "RowLayout")
    monkeypatch.delattr(prepare, "ColumnLayout")
    assert_query_result(
        alternating_step, alternating_step(spark, odd_tables), odd_tables
    )


def test_block_count_scales_to_keep_block_size_bounded(spark, configure):
    configure({limits.MODEL_VALUES: 1_000})
    records_df = spark.range(100_000).selectExpr("id div 4 AS row_id")
    assert count_blocks(records_df, 100_000, 4) >= 200
    assert (
        count_blocks(
            records_df.selectExpr("least(row_id, 24000) AS row_id"), 100_000, 4
        )
        is None
    )


def test_pack_rows_peak_memory_is_below_twice_input_size():
    record_ids = np.random.default_rng(0).permutation(400_000)
    records = pa.table(
        {
            "row_id": record_ids // 10,
            "col_id": record_ids % 50_000,
            "value": record_ids / 2,
        }
    )
    tracemalloc.start()
    try:
        [block] = pack_rows(iter(records.to_batches(10_000)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (len(block["row_ids"][0]), block["n_used"][0].as_py()) == (40_000, 50_000)
    assert peak_bytes < 2 * records.nbytes
