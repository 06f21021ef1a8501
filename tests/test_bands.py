"""Tests for selecting a sparse code and multiplying by it in a single pass."""

from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparseatoms import FitSettings
from sparseatoms.jobs.many_atoms import learn_many_atoms
from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import fit_atoms_sequentially
from sparseatoms.learning.prepare import prepare_cells
from sparseatoms.learning.starts import HashedStarts
from sparseatoms.plans import blocks, limits
from sparseatoms.plans.bands import Band, max_band_size
from sparseatoms.plans.selection import SelectionRequest
from tests.support import frames
from tests.support.compare import assert_same_rows
from tests.support.dense_tables import Matrix
from tests.support.jobs import counting_jobs

N_STEPS = 4


def make_band(values: np.ndarray, n_partitions: int, share: float) -> Band:
    """Build a band with one-hot payloads, so their sum is a mask of the selected entries."""

    def make_partition_band(ids: np.ndarray) -> Band:
        def one_hot_encode(indices: np.ndarray) -> np.ndarray:
            return (ids[indices, None] == np.arange(len(values))).astype(float)

        return Band.of(
            ids,
            values[ids],
            share,
            lambda indices: one_hot_encode(indices).sum(0),
            one_hot_encode,
        )

    partition_bands = map(
        make_partition_band, np.array_split(np.arange(len(values)), n_partitions)
    )
    return reduce(
        partial(Band.merged, share=share), partition_bands, Band.empty(len(values))
    )


def largest(values: np.ndarray, r: int) -> list[int]:
    return sorted(np.argsort(-values, kind="stable")[:r])


@settings(deadline=None)
@given(
    st.lists(st.integers(-40, 40), min_size=1, max_size=300),
    st.integers(1, 9),
    st.data(),
)
def test_band_never_returns_incorrect_selection(numbers, n_partitions, data):
    values = np.array(data.draw(st.sampled_from([numbers, sorted(numbers * 3)])), float)
    r = data.draw(st.integers(1, len(values)))
    if selection := make_band(values, n_partitions, r / len(values)).selected(
        SelectionRequest(r, 1.0)
    ):
        cutoff, mask = selection
        assert np.flatnonzero(mask).tolist() == largest(values, r) and mask.max() == 1
        assert np.array_equal(cutoff.keeps(values, np.arange(len(values))), mask)


@pytest.mark.parametrize("r", [1, 40, 500, 3_999, 4_000])
def test_narrow_band_suffices_for_random_partitions(r):
    values = np.random.default_rng(r).standard_cauchy(4_000)
    band = make_band(values, 25, r / 4_000)
    assert len(band.ids) <= max_band_size(4_000, r / 4_000) < 300
    assert np.flatnonzero(
        band.selected(SelectionRequest(r, 1.0))[1]
    ).tolist() == largest(values, r)


@pytest.mark.parametrize("r", [1, 500, 4_000])
def test_narrowed_band_keeps_only_ties_at_cutoff(r):
    values = np.random.default_rng(r).permutation(np.repeat(np.arange(2_000.0), 2))
    narrowed = make_band(values, 25, r / 4_000).narrowed(SelectionRequest(r, 1.0))
    merged = Band.empty(4_000).merged(narrowed, r / 4_000)
    assert len(narrowed.ids) == 2
    assert np.flatnonzero(
        merged.selected(SelectionRequest(r, 1.0))[1]
    ).tolist() == largest(values, r)


def make_trending_matrix(n_cols: int) -> np.ndarray:
    """Build a matrix whose scores increase with column id, so no id range is a representative sample."""
    rng = np.random.default_rng(0)
    return np.outer(rng.normal(size=6), np.linspace(-5, 5, n_cols)) + rng.normal(
        size=(6, n_cols)
    )


@pytest.mark.parametrize(
    ("dense", "limit", "jobs_per_step"),
    [
        (make_trending_matrix(20_000), {}, 1),
        (make_trending_matrix(20_000), {limits.MODEL_VALUES: 1_000}, 2),
        (np.tile(make_trending_matrix(4), 5_000), {}, 3),
    ],
    ids=["columns travel with the band", "only scores do", "ties outgrow the band"],
)
def test_spark_jobs_per_step_on_wide_matrix(
    spark, configure, monkeypatch, dense, limit, jobs_per_step
):
    configure(limit | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    monkeypatch.setattr(blocks, "STORED_VALUES", 1)
    row_ids, col_ids = np.indices(dense.shape).reshape(2, -1)
    cells = pa.table({"row_id": row_ids, "col_id": col_ids, "value": dense.ravel()})
    fit_settings = FitSettings(1 / 8, epsilon=1e-6, max_steps=N_STEPS)
    with prepare_cells(
        spark.createDataFrame(cells), [HashedStarts(42, range(2))]
    ) as matrix:
        with counting_jobs(spark) as jobs:
            fits = list(fit_atoms_sequentially(matrix, fit_settings, matrix.starts))
        codes = frames.as_matrix(Dictionary(matrix, fits).codes())
    assert jobs == [8] * jobs_per_step * sum(fit.steps for fit in fits)
    expected = Matrix(dense, range(6), range(20_000)).learn(
        2, epsilon=1e-6, max_steps=N_STEPS
    )
    np.testing.assert_allclose(codes, [atom.z for atom in expected], atol=1e-9)


def test_learn_many_atoms_reads_residuals_in_place_and_cleans_up(
    spark, monkeypatch, tmp_path
):
    original_mapped = blocks.Blocks.mapped
    residual_dirs = []

    def mapped_spy(self, folder, transform):
        assert not any(path.exists() for path in residual_dirs[:-1])
        mapped_blocks = original_mapped(self, folder, transform)
        residual_dirs.append(Path(folder))
        assert {Path(row.path).parent for row in mapped_blocks.frame.collect()} == {
            residual_dirs[-1]
        }
        return mapped_blocks

    monkeypatch.setattr(blocks.Blocks, "mapped", mapped_spy)
    monkeypatch.setattr(blocks, "MAX_FETCHED_VALUES", 1)
    matrix = Matrix(make_trending_matrix(400), range(6), range(400))
    fit_settings = FitSettings(1 / 8, max_steps=N_STEPS)
    factors_df = learn_many_atoms(
        frames.cells(spark, matrix.values), 4, fit_settings, 42, str(tmp_path)
    )
    assert len(residual_dirs) == 3 and not any(path.exists() for path in residual_dirs)
    assert_same_rows(factors_df, matrix.factor_rows(matrix.learn(4, max_steps=N_STEPS)))
