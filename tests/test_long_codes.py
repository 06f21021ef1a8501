"""Tests for fitting matrices too wide for any step to collect a score per column."""

import numpy as np
import pyarrow as pa
import pytest

from sparseatoms import FitSettings, learn_dictionary
from sparseatoms.jobs.suggestions import suggest_columns
from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import init_fit, learn_atom, rank1_step
from sparseatoms.learning.given import refine_atoms
from sparseatoms.learning.prepare import prepare_cells
from sparseatoms.learning.starts import HashedStarts
from tests.support import frames, model
from tests.support.losses import losing_executors

N_ROWS, N_COLS = 90_000, 72_000
SCORE_BYTES = 8 * N_COLS
TWO_STEP_SETTINGS = FitSettings(1 / 8, epsilon=0.0, max_steps=2)


@pytest.fixture
def fetched(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each Arrow table collected to the driver."""
    dataframe_cls, sizes = type(spark.range(0)), []
    to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def make_random_records(n_rows: int) -> pa.Table:
    rng = np.random.default_rng(0)
    indices = np.arange(3 * N_COLS)
    ids = {"row_id": rng.permutation(indices) % n_rows, "col_id": indices % N_COLS}
    return pa.table(ids | {"value": rng.normal(size=len(indices))})


def reference_two_step_fit(
    records: pa.Table, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns, values = (column.to_numpy() for column in records.columns)
    u = model.normalize(start)
    for _ in range(2):
        z = np.bincount(columns, u[rows] * values)
        z[np.argsort(-z, kind="stable")[N_COLS // 8 :]] = 0
        u = model.normalize(np.bincount(rows, z[columns] * values))
    return u, z


def assert_first_atom(atoms, codes, records: pa.Table, n_rows: int) -> None:
    u, z = reference_two_step_fit(records, model.hashed_draws(42, 0, range(n_rows)))
    np.testing.assert_allclose(frames.as_matrix(atoms), [u], atol=1e-9)
    np.testing.assert_allclose(frames.as_matrix(codes), [z], atol=1e-9)


def test_moderately_wide_fit_collects_only_row_axis(spark, fetched):
    records = make_random_records(N_COLS // 20)
    learned = learn_dictionary(spark.createDataFrame(records), 1, TWO_STEP_SETTINGS, 42)
    assert max(fetched) < SCORE_BYTES / 2
    assert_first_atom(learned.atoms(), learned.codes(), records, N_COLS // 20)


def test_refine_atoms_does_not_collect_all_column_scores(spark, fetched):
    records = make_random_records(N_ROWS)
    starts = np.random.default_rng(1).normal(size=(2, N_ROWS))
    names, ids = np.indices(starts.shape).reshape(2, -1)
    initial_atoms = spark.createDataFrame(
        pa.table({"name": names, "idx": ids, "value": starts.ravel()})
    )
    refined = refine_atoms(
        spark.createDataFrame(records), initial_atoms, "name", TWO_STEP_SETTINGS
    )
    assert sum(fetched) < len(starts) * SCORE_BYTES
    expected = [reference_two_step_fit(records, start)[0] for start in starts]
    np.testing.assert_allclose(frames.as_matrix(refined["atoms"]), expected, atol=1e-9)


def test_suggestions_collect_only_columns_selected_by_code(spark, fetched):
    records = make_random_records(N_ROWS)
    suggestions = suggest_columns(
        spark.createDataFrame(records), 1, TWO_STEP_SETTINGS, 42, top=1
    )
    assert max(fetched) < SCORE_BYTES / 2
    u, z = reference_two_step_fit(records, model.hashed_draws(42, 0, range(N_ROWS)))
    scores = np.outer(u[:50], z)
    observed = records.to_pandas().query("row_id < 50")
    scores[observed["row_id"], observed["col_id"]] = 0
    expected = {
        row: row_scores.argmax()
        for row, row_scores in enumerate(scores)
        if row_scores.max() > 1e-9
    }
    assert {
        row.row_id: row.col_id for row in suggestions.where("row_id < 50").collect()
    } == expected


def test_fit_and_save_do_not_collect_all_column_scores(spark, fetched, tmp_path):
    records = make_random_records(N_ROWS)
    with losing_executors(spark):
        learned = learn_dictionary(
            spark.createDataFrame(records), 1, TWO_STEP_SETTINGS, 42
        )
    saved_tables = learned.save(str(tmp_path))
    assert sum(fetched) < SCORE_BYTES
    assert_first_atom(saved_tables["atoms"], saved_tables["codes"], records, N_ROWS)


def test_later_atom_step_collects_only_two_small_results(spark, fetched):
    records = make_random_records(N_ROWS)
    with prepare_cells(
        spark.createDataFrame(records), [HashedStarts(42, [0, 1])]
    ) as matrix:
        first_fit = learn_atom(matrix, TWO_STEP_SETTINGS, matrix.starts[0])
        fits = rank1_step(
            matrix,
            [init_fit(matrix, TWO_STEP_SETTINGS, matrix.starts[1], first_fit.residual)],
        )
        fetched.clear()
        learned = Dictionary(matrix, rank1_step(matrix, fits))
    assert sum(fetched) < 2_000 + 50 * spark.sparkContext.defaultParallelism
    assert len(fetched) == 2

    rows, columns, values = (column.to_numpy() for column in records.columns)
    first_u, first_z = reference_two_step_fit(
        records, model.hashed_draws(42, 0, range(N_ROWS))
    )
    u = model.normalize(model.hashed_draws(42, 1, range(N_ROWS)))
    for _ in range(2):
        z = np.bincount(columns, u[rows] * values) - (u @ first_u) * first_z
        z[np.argsort(-z, kind="stable")[N_COLS // 8 :]] = 0
        u = model.normalize(
            np.bincount(rows, z[columns] * values) - (z @ first_z) * first_u
        )
    np.testing.assert_allclose(frames.as_matrix(learned.atoms()), [u], atol=1e-9)
    np.testing.assert_allclose(frames.as_matrix(learned.codes()), [z], atol=1e-9)
