"""Brute-force expected rows for the model-fitting queries.

Each function is named after the query it provides the expected rows for.
"""

import math
from datetime import date, datetime, timedelta
from itertools import combinations, islice

import numpy as np

from sparseatoms.queries.text_sql import LOAD_CELL_CSV
from tests.support import model
from tests.support.compare import run_sql
from tests.support.dense_tables import Matrix, Tables

EPOCH = date(1970, 1, 1)


def factorize_text_to_text(tables: Tables):
    tall = tables.tall()
    return tall.factor_rows(tall.learn(3, r=8))


def factorize_text_to_csv(tables: Tables):
    tall = tables.tall()
    n_lines = len(tables.tall_lines())
    draws = np.array(list(islice(model.java_doubles(42), 3 * n_lines))).reshape(
        3, n_lines
    )
    init_vectors = draws[:, tall.row_ids]
    atoms = model.factorize(
        tall.values, init_vectors, 8, 0.01, norm="raw", codes="refit"
    )
    return tall.factor_rows(atoms)


def recover_stopped_text_run(tables: Tables):
    tall = tables.tall()
    saved_terms = (
        np.outer(atom.u.round(6), atom.z.round(6)) for atom in tall.learn(2, r=8)
    )
    return tall.cell_rows(tall.values - sum(saved_terms))


def continue_stopped_text_run(tables: Tables):
    tall = tables.tall()
    saved_fit = sum(
        np.outer(atom.u.round(6), atom.z.round(6)) for atom in tall.learn(2, r=8)
    )
    init_vectors = (model.hashed_draws(42, atom, tall.row_ids) for atom in (2, 3))
    new_rows = tall.factor_rows(
        model.factorize(tall.values - saved_fit, init_vectors, 8, 0.01)
    )
    return [(factor, atom + 2, *entry) for factor, atom, *entry in new_rows]


def chain_atom_jobs(tables: Tables):
    cells = run_sql(
        f"SELECT row_id, col_id, value FROM ({LOAD_CELL_CSV})", tables.folder
    )
    matrix = Matrix.of_cells(zip(*cells.to_pydict().values(), strict=True))
    length = max(matrix.row_ids) + 1
    r = max(1, round(len(matrix.col_ids) / 4))
    init_vectors = [
        [model.java_double_at(42, atom * length + row) for row in matrix.row_ids]
        for atom in range(3)
    ]
    atoms = model.factorize(
        matrix.values, np.array(init_vectors), r, 0.01, norm="raw", codes="refit"
    )
    return matrix.factor_rows(atoms)


def factorize_many_atoms(tables: Tables):
    wide = tables.matrix("wide_cells")
    return wide.factor_rows(wide.learn(50))


def compare_codes_across_files(tables: Tables):
    tall, lines = tables.tall(), tables.tall_lines()
    global_atoms = tall.learn(3, r=8)
    file_names = np.array([lines[row_id][0] for row_id in tall.row_ids])
    for file_name in set(file_names):
        file_atoms = model.follow_codes(
            tall.values[file_names == file_name],
            [atom.z for atom in global_atoms],
            8,
            0.01,
        )
        for atom_id, (atom, global_atom) in enumerate(
            zip(file_atoms, global_atoms, strict=True)
        ):
            norm = np.linalg.norm(atom.z)
            scale = np.linalg.norm(atom.z) * np.linalg.norm(global_atom.z)
            yield file_name, atom_id, norm, (
                atom.z @ global_atom.z / scale if scale else None
            )


def fill_missing_cells(tables: Tables):
    return tables.matrix("wide_cells").completed_rows(8)


def recommend_unseen_columns(tables: Tables):
    return tables.matrix("sparse_cells").suggestion_rows(3, top=5)


def factorize_whitened_rows(tables: Tables):
    tall = tables.tall()
    tall = tall.rows_where(np.ptp(tall.values, axis=1) > 0)
    tall.values = np.array([model.normalize(row) for row in tall.values])
    return tall.factor_rows(tall.learn(2, r=8))


def factorize_sparse_matrix(tables: Tables):
    sparse = tables.matrix("sparse_cells")
    return sparse.factor_rows(sparse.learn(3))


def learn_atom_by_joins(tables: Tables):
    sparse = tables.matrix("sparse_cells")
    return sparse.factor_rows(sparse.learn(1))


def factorize_wide_matrix(tables: Tables):
    wide = tables.matrix("wide_cells")
    return wide.factor_rows(wide.learn(4))


def factorize_embeddings(tables: Tables):
    arrays = tables.records("embeddings", "vec_id", "embedding")
    matrix = Matrix.of_cells(
        (row, *cell) for row, vals in arrays for cell in enumerate(vals or [])
    )
    return matrix.factor_rows(matrix.learn(2, r=16, epsilon=-1, max_steps=3))


def factorize_supplier_parts(tables: Tables):
    matrix = Matrix.of_cells(
        tables.records("lineitem", "l_suppkey", "l_partkey", "l_quantity")
    )
    return [
        row[1:]
        for row in matrix.factor_rows(matrix.learn(2, epsilon=0.1))
        if row[0] == "Z"
    ]


def factorize_daily_activity(tables: Tables):
    events = tables.records("events", "ts", "user_id", "value")
    matrix = Matrix.of_cells(
        ((ts.date() - EPOCH).days, *rest) for ts, *rest in events if ts
    )
    return [
        (atom, EPOCH + timedelta(days), value)
        for factor, atom, days, value in matrix.factor_rows(
            matrix.learn(2, epsilon=0.1)
        )
        if factor == "D"
    ]


def factorize_requests(tables: Tables):
    return [
        (request_id, *row)
        for request_id, matrix, atoms in _fit_valid_requests(tables)
        for row in matrix.factor_rows(atoms)
    ]


def stream_factorize_requests(tables: Tables):
    return [
        (request_id, atom_id, atom.residual_ss)
        for request_id, _, atoms in _fit_valid_requests(tables)
        for atom_id, atom in enumerate(atoms)
    ]


def atom_job_on_cell_files(tables: Tables):
    wide = tables.matrix("wide_cells")
    return wide.cell_rows(wide.learn(1, norm="raw", codes="refit")[0].residual)


def resume_factorization(tables: Tables):
    atoms = tables.matrix("wide_cells").learn(4)
    return [
        (k, 1 + k // 2, np.linalg.norm(a.z), a.residual_ss) for k, a in enumerate(atoms)
    ]


def refit_after_new_loads(tables: Tables):
    records = tables.records("sparse_cells", "row_id", "col_id", "value", "loaded_at")
    old = Matrix.of_cells(
        record[:3] for record in records if record[3] < datetime(2024, 3, 24)
    )
    old_code = dict(zip(old.col_ids, old.learn(1)[0].z, strict=True))
    new = tables.matrix("sparse_cells")
    init_vector = new.values @ [old_code.get(col_id, 0.0) for col_id in new.col_ids]
    new_code = zip(
        new.col_ids,
        model.fit_atom(new.values, init_vector, new.eighth, 0.01).z,
        strict=True,
    )
    return [("old", *entry) for entry in old_code.items()] + [
        ("new", *entry) for entry in new_code
    ]


def alternating_step(tables: Tables):
    sparse = tables.matrix("sparse_cells")
    init_vectors = tables.vectors("row_vectors", "atom_id", sparse)
    return [
        row
        for atom_id, init_vector in init_vectors.items()
        for row in sparse.factor_rows(
            [model.fit_atom(sparse.values, init_vector, sparse.eighth, 0, max_steps=1)],
            [atom_id],
        )
    ]


def refine_given_atoms(tables: Tables):
    sparse = tables.matrix("sparse_cells")
    for atom_id, init_vector in tables.vectors(
        "row_vectors", "atom_id", sparse
    ).items():
        atom = model.fit_atom(sparse.values, init_vector, sparse.eighth, 0.01)
        for entry in zip(sparse.row_ids, atom.u, strict=True):
            yield atom_id, *entry, len(atom.steps), atom.status


def deflate_known_signals(tables: Tables):
    wide = tables.matrix("wide_cells")
    for signal in tables.vectors("wide_signals", "signal_id", wide).values():
        if np.ptp(signal) > 0:
            u = model.normalize(signal)
            wide.values -= np.outer(
                u, model.sparse_code(u, wide.values, wide.eighth)[0]
            )
    return wide.cell_rows(wide.values)


def convergence_trace(tables: Tables):
    wide = tables.matrix("wide_cells")
    for signal_id, signal in tables.vectors("wide_signals", "signal_id", wide).items():
        prev_support = set()
        for k, step in enumerate(
            model.fit_atom(wide.values, signal, wide.eighth, 0.001).steps, 1
        ):
            yield signal_id, k, step.delta, np.linalg.norm(step.code), len(
                step.kept - prev_support
            )
            prev_support = step.kept


def sparsity_sweep(tables: Tables):
    wide = tables.matrix("wide_cells")
    for fraction in (0.0625, 0.125, 0.25, 1.0):
        r = max(1, round(fraction * len(wide.col_ids)))
        (atom,) = wide.learn(1, r)
        yield fraction, r, len(atom.steps), atom.residual_ss


def best_of_restarts(tables: Tables):
    tall = tables.tall()
    atoms = {seed: tall.learn(1, r=8, seed=seed)[0] for seed in range(1, 6)}
    min_rss = min(atom.residual_ss for atom in atoms.values())
    best_seed = min(
        seed for seed, atom in atoms.items() if atom.residual_ss <= 1.001 * min_rss
    )
    return [
        (seed, len(atom.steps), atom.residual_ss, seed == best_seed)
        for seed, atom in atoms.items()
    ]


def atoms_until_energy_target(tables: Tables):
    wide = tables.matrix("wide_cells")
    for atom_id, atom in enumerate(wide.learn(10)):
        explained = 1 - atom.residual_ss / np.square(wide.values).sum()
        yield atom_id, len(atom.steps), explained
        if explained >= 0.8:
            return


def compare_fit_variants(tables: Tables):
    sparse = tables.matrix("sparse_cells")
    for norm in ("centered", "raw"):
        for codes in ("last", "refit"):
            (atom,) = sparse.learn(1, epsilon=0.1, norm=norm, codes=codes)
            yield norm, codes, np.linalg.norm(atom.u), atom.residual_ss


def seed_stability(tables: Tables):
    first, second = (tables.matrix("wide_cells").learn(3, seed=seed) for seed in (1, 2))
    return [(a, b, first[a].u @ second[b].u) for a, b in np.ndindex(3, 3)]


def holdout_error_by_atom(tables: Tables):
    tall = tables.tall()
    is_held_out = np.array(tall.row_ids) % 5 == 0
    holdout_residual = tall.values[is_held_out]
    for atom_id, atom in enumerate(tall.rows_where(~is_held_out).learn(4, r=8)):
        if atom.z.any():
            holdout_residual = holdout_residual - np.outer(
                holdout_residual @ atom.z, atom.z
            ) / (atom.z @ atom.z)
        yield atom_id, np.square(atom.residual).mean(), np.square(
            holdout_residual
        ).mean()


def reconstruct_matrix(tables: Tables):
    tall = tables.tall()
    residual = tall.learn(3, r=8)[-1].residual
    return tall.cell_rows(tall.values - residual, residual)


def residual_outlier_rows(tables: Tables):
    tall, lines = tables.tall(), tables.tall_lines()
    norms = np.linalg.norm(tall.learn(3, r=8)[-1].residual, axis=1)
    outlier_indices = np.argsort(-norms.round(11), kind="stable")[:100]
    return [
        (tall.row_ids[k], *lines[tall.row_ids[k]][:2], norms[k])
        for k in outlier_indices
    ]


def column_fit_quality(tables: Tables):
    sparse = tables.matrix("sparse_cells")
    sum_squares = (
        np.square(m).sum(axis=0) for m in (sparse.values, sparse.learn(2)[-1].residual)
    )
    return zip(sparse.col_ids, *sum_squares, strict=True)


def row_fit_quality(tables: Tables):
    sparse = tables.matrix("sparse_cells")
    sum_squares = (
        np.square(m).sum(axis=1) for m in (sparse.values, sparse.learn(2)[-1].residual)
    )
    return zip(sparse.row_ids, *sum_squares, strict=True)


def dominant_atom_per_column(tables: Tables):
    wide = tables.matrix("wide_cells")
    codes = np.array([atom.z for atom in wide.learn(4)])
    for col_id, weights in zip(wide.col_ids, codes.T, strict=True):
        n_atoms = np.count_nonzero(weights > 1e-9)
        yield col_id, n_atoms, *(
            (weights.argmax(), weights.max()) if n_atoms else (None, None)
        )


def atom_overlap(tables: Tables):
    atoms = enumerate(tables.matrix("wide_cells").learn(4))
    return [
        (i, j, a.u @ b.u, np.count_nonzero((abs(a.z) > 1e-9) & (abs(b.z) > 1e-9)))
        for (i, a), (j, b) in combinations(atoms, 2)
    ]


def match_atoms_to_signals(tables: Tables):
    wide = tables.matrix("wide_cells")
    for atom_id, atom in enumerate(wide.learn(3)):
        for signal_id, signal in tables.vectors(
            "wide_signals", "signal_id", wide
        ).items():
            has_variance = np.ptp(signal) > 0 and np.ptp(atom.u) > 0
            yield atom_id, signal_id, (
                np.corrcoef(atom.u, signal)[0, 1] if has_variance else None
            )


def _fit_valid_requests(tables: Tables):
    matrices = tables.batch_matrices()
    columns = "request_id matrix_id n_rows n_cols nonzero_fraction n_atoms epsilon random_state"
    for request in tables.records("fit_requests", *columns.split()):
        request_id, matrix_id, n_rows, n_cols, fraction, n_atoms, epsilon, seed = (
            request
        )
        rows, r = matrices[matrix_id], np.rint(fraction * n_cols)
        shape_matches = len(rows) == n_rows > 0 and all(
            row and len(row) == n_cols for row in rows
        )
        if shape_matches and 1 <= r < math.inf and 0 <= epsilon < math.inf:
            matrix = Matrix(np.array(rows), list(range(n_rows)), list(range(n_cols)))
            yield request_id, matrix, matrix.learn(n_atoms, int(r), epsilon, seed or 0)
