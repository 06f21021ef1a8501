"""Tests for jobs that apply a dictionary: file comparison, matrix completion and column suggestions."""

import numpy as np
import pytest

from sparseatoms import FitSettings, cli
from sparseatoms.jobs.completion import complete_matrix
from sparseatoms.jobs.suggestions import suggest_columns
from sparseatoms.learning.boxes import TopKColumns, ColumnBoxIndex
from sparseatoms.plans import limits
from tests.support import frames, model
from tests.support.compare import assert_same_rows
from tests.support.dense_tables import Matrix
from tests.support.odd_tables import planted
from tests.support.plans import LAYOUTS, MANY_PARTITIONS, NO_BROADCASTS


def sample_records(dense: np.ndarray, share: float) -> list[tuple]:
    is_stored = np.random.default_rng(0).random(dense.shape) >= share
    return [(*map(int, index), dense[tuple(index)]) for index in np.argwhere(is_stored)]


@pytest.mark.parametrize(
    "settings",
    [MANY_PARTITIONS | NO_BROADCASTS, {limits.SUMMARY_WIDTH: 0}],
    ids=["on summaries", "on the cluster"],
)
def test_compare_fits_per_file_atoms_with_shared_ids(
    spark, configure, tmp_path, settings
):
    configure(settings)
    dense = planted(np.random.default_rng(2), 62, 8)
    dense[60:] = [[1, 2, 3, 0, 0, 0, 0, 0], [-1, -2, -3, 0, 0, 0, 0, 0]]
    rows_by_file = {"a.txt": range(60), "b.txt": range(60, 62)}
    (tmp_path / "in").mkdir()
    for name, rows in rows_by_file.items():
        np.savetxt(tmp_path / "in" / name, dense[rows])
    (tmp_path / "in/c.txt").write_text("made-up header\n")
    cli.main(
        f"compare -i {tmp_path}/in -o {tmp_path}/out -m 2 -r 0.375 -e 0.1 -z 42".split()
    )

    shared_codes = [
        atom.z for atom in Matrix(dense, range(62), range(8)).learn(2, r=3, epsilon=0.1)
    ]
    outputs = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "out").iterdir()
    }
    assert frames.as_matrix(outputs["shared_codes"]) == pytest.approx(
        np.array(shared_codes)
    )
    assert (outputs["comparison"].count(), outputs["quarantine"].count()) == (4, 1)
    for name, rows in rows_by_file.items():
        expected, file_filter = (
            model.follow_codes(dense[rows], shared_codes, 3, 0.1),
            f"file_name LIKE '%{name}'",
        )
        atoms, codes = (
            frames.as_matrix(outputs[table].where(file_filter))
            for table in ("atoms", "codes")
        )
        assert atoms == pytest.approx(np.array([atom.u for atom in expected]))
        assert codes == pytest.approx(np.array([atom.z for atom in expected]))


@pytest.mark.parametrize("layout", ["summary", "columns", "joins"])
def test_matrix_completion_matches_brute_force(spark, configure, layout):
    configure(LAYOUTS[layout])
    dense = np.outer([3, -1, 0, 2, -4, 1], np.arange(-7, 9)) + np.arange(16) * 100.0
    records = [
        *sample_records(dense, 0.1),
        (0, 16, 0.0),
        (1, 16, np.nan),
        (2, 16, None),
    ]
    completed_df = complete_matrix(
        frames.records(spark, records * 2), 1, FitSettings(1 / 8), 42
    )
    assert_same_rows(completed_df, Matrix.of_cells(records * 2).completed_rows(1))


def test_matrix_completion_outperforms_column_mean_imputation(spark, tmp_path):
    rng = np.random.default_rng(0)
    ground_truth = rng.normal(size=(40, 2)) @ rng.normal(size=(2, 30)) + 10
    frames.records(spark, sample_records(ground_truth, 0.05)).write.parquet(
        str(tmp_path / "in")
    )
    cli.main(f"complete -i {tmp_path}/in -o {tmp_path}/out -m 2 -r 1 -z 1".split())
    imputed_pdf = spark.read.parquet(str(tmp_path / "out")).where("filled").toPandas()
    expected = ground_truth[imputed_pdf["row_id"], imputed_pdf["col_id"]]
    baseline_error = np.linalg.norm(
        ground_truth.mean(axis=0)[imputed_pdf["col_id"]] - expected
    )
    assert np.linalg.norm(imputed_pdf["value"] - expected) < baseline_error / 4


def make_readings() -> list[tuple]:
    """Build records with every column duplicated, one nearly full row and one row with infinite values."""
    rng = np.random.default_rng(3)
    records = sample_records(
        rng.normal(size=(16, 2)) @ rng.lognormal(size=(2, 40)), 0.5
    )
    records += [(row, col + 40, value) for row, col, value in records]
    return (
        records
        + [(0, col, 0.0) for col in range(78)]
        + [(1, col, np.inf) for col in range(80)]
    )


def test_suggestions_match_brute_force_ranking_of_missing_cells(spark, tmp_path):
    frames.records(spark, make_readings()).write.parquet(str(tmp_path / "in"))
    cli.main(
        f"suggest -i {tmp_path}/in -o {tmp_path}/out -m 2 -r 0.5 -z 42 --top 3".split()
    )
    expected = Matrix.of_cells(make_readings()).suggestion_rows(2, top=3, r=40)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_suggestions_are_unchanged_by_column_pagination(spark, configure):
    configure({limits.MODEL_VALUES: 60})
    settings = FitSettings(r=40, epsilon=0.5)
    actual_df = suggest_columns(
        frames.records(spark, make_readings()), 2, settings, 42, top=3
    )
    assert_same_rows(
        actual_df,
        Matrix.of_cells(make_readings()).suggestion_rows(2, 3, r=40, epsilon=0.5),
    )


def test_zero_matrix_yields_no_suggestions(spark):
    records_df = frames.records(spark, [(0, 0, 0.0), (1, 1, 0.0)])
    assert suggest_columns(records_df, 2, FitSettings(r=1), 42).isEmpty()


@pytest.mark.parametrize("n_atoms", [1, 3, 7])
def test_box_index_finds_top_k_columns_with_ties_and_exclusions(n_atoms):
    rng = np.random.default_rng(n_atoms)
    points, weights = (
        rng.integers(-3, 4, (n, n_atoms)).astype(float) for n in (2_001, 300)
    )
    ids = np.arange(2_001) * 5 - 99
    is_seen = rng.random((300, 2_001)) < rng.random((300, 1))
    is_seen[0, 2:] = True
    top_k = TopKColumns(np.zeros((300, 4), np.int64), np.full((300, 4), -np.inf))
    rows, columns = np.nonzero(is_seen)
    ColumnBoxIndex(ids, points).improve(top_k, weights, (rows, ids[columns]), 0.5)

    scores = np.where(
        is_seen | (weights @ points.T <= 0.5), -np.inf, weights @ points.T
    )
    top_indices = np.argsort(-scores, kind="stable")[:, :4]
    assert np.array_equal(top_k.scores, np.take_along_axis(scores, top_indices, axis=1))
    assert np.array_equal(
        top_k.ids[top_k.scores > 0], ids[top_indices][top_k.scores > 0]
    )
