"""Invariant checks for approximate or nondeterministic queries.

Each function is named after the query it validates.
"""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.support import model
from tests.support.dense_tables import Matrix, Tables


def approx_dense_components(result: DataFrame, tables: Tables) -> None:
    sparse = tables.matrix("sparse_cells")
    centered = sparse.values - sparse.values.mean(axis=0)
    actual = result.toPandas().sort_values(["atom", "row_id"])
    assert actual["row_id"].tolist() == sparse.row_ids * 3
    atoms, strengths = (
        actual[name].to_numpy().reshape(3, -1) for name in ("value", "strength")
    )
    assert atoms.mean(axis=1) == pytest.approx(0, abs=1e-9)
    assert atoms @ atoms.T == pytest.approx(np.eye(3), abs=1e-9)
    assert np.ptp(strengths, axis=1) == pytest.approx(0)
    assert strengths[:, 0] == pytest.approx(np.linalg.norm(atoms @ centered, axis=1))
    singular_values = np.sqrt(np.linalg.eigvalsh(centered.T @ centered)[:-4:-1])
    assert strengths[:, 0] == pytest.approx(singular_values, rel=1e-3)


def approx_fit_on_row_sample(result: DataFrame, tables: Tables) -> None:
    tall = tables.tall()
    u, z = _collect_factors(result, tall)
    assert (u.mean(), np.linalg.norm(u)) == pytest.approx((0, 1), abs=1e-9)
    assert z == pytest.approx(model.sparse_code(u, tall.values, 8)[0], abs=1e-9)
    next_z, _ = model.sparse_code(model.normalize(tall.values @ z), tall.values, 8)
    assert np.linalg.norm(next_z) <= 1.05 * np.linalg.norm(z)


def learn_from_free_starts(result: DataFrame, tables: Tables) -> None:
    wide = tables.matrix("wide_cells")
    residual = wide.values
    for atom in range(3):
        u, z = _collect_factors(result.where(f"atom = {atom}"), wide)
        assert u == pytest.approx(model.normalize(residual @ z), abs=1e-9)
        assert np.count_nonzero(z) <= wide.eighth
        scores = u @ residual
        tolerance = 0.01 * np.linalg.norm(residual, axis=0) + 1e-9
        support = z != 0
        cutoff = z[support].min() if support.sum() == wide.eighth else min(z.min(), 0)
        assert np.all(abs(z - scores)[support] <= tolerance[support])
        assert np.all((scores - tolerance)[~support] <= cutoff)
        residual = residual - np.outer(u, z)


def approx_matrix_growth(result: DataFrame, tables: Tables) -> None:
    cells_by_day = defaultdict(list)
    records = tables.records("sparse_cells", "row_id", "col_id", "value", "loaded_at")
    for *cell, value, loaded_at in records:
        if value is not None and np.isfinite(value):
            cells_by_day[loaded_at.date()].append(tuple(cell))
    actual, cells = sorted(result.collect()), []
    assert [row.day for row in actual] == sorted(cells_by_day)
    for row in actual:
        cells += cells_by_day[row.day]
        exact_counts = [len(set(ids)) for ids in (*zip(*cells, strict=True), cells)]
        assert row.n_records == len(cells)
        assert [row.n_rows, row.n_cols, row.n_cells] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def approx_top_r_cutoffs(result: DataFrame, tables: Tables) -> None:
    vectors = defaultdict(lambda: defaultdict(float))
    for atom_id, row_id, value in tables.records(
        "row_vectors", "atom_id", "row_id", "value"
    ):
        if value is not None and np.isfinite(value):
            vectors[atom_id][row_id] += value
    actual = sorted(result.collect())
    fractions = (0.0625, 0.125, 0.25)
    assert [row[:2] for row in actual] == [
        (atom_id, f) for atom_id in sorted(vectors) for f in fractions
    ]
    for atom_id, fraction, n, cutoff in actual:
        entries = np.array(list(vectors[atom_id].values()))
        assert n == len(entries) and cutoff in entries
        assert np.sum(entries > cutoff) <= (fraction + 0.001) * n + 1
        assert np.sum(entries >= cutoff) >= (fraction - 0.001) * n - 1
    assert np.all(
        np.diff(np.reshape([row.cutoff for row in actual], (-1, len(fractions)))) <= 0
    )


def stream_online_dictionary(result: DataFrame, tables: Tables) -> None:
    tall = tables.tall()
    actual = result.toPandas().sort_values(["atom", "col_id"])
    assert actual["col_id"].tolist() == tall.col_ids * 3
    assert set(actual["n_rows"]) == {len(tall.row_ids)}
    residual = tall.values
    for _, code in actual.groupby("atom"):
        z = code["value"].to_numpy()
        u = model.normalize(residual @ z)
        assert np.count_nonzero(z) == 8
        assert np.linalg.norm(
            model.sparse_code(u, residual, 8)[0]
        ) <= 1.01 * np.linalg.norm(z)
        residual = residual - np.outer(u, z)
        explained = 1 - np.square(residual).sum() / np.square(tall.values).sum()
        assert code["explained"].to_numpy() == pytest.approx(explained)


def _collect_factors(
    result: DataFrame, matrix: Matrix
) -> tuple[np.ndarray, np.ndarray]:
    factors = result.toPandas().sort_values(["factor", "idx"])
    assert factors["idx"].tolist() == matrix.row_ids + matrix.col_ids
    return tuple(np.split(factors["value"].to_numpy(), [len(matrix.row_ids)]))
