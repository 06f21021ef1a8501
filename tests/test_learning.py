from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from sparseatoms import FitSettings, GivenVectors, learn_dictionary
from sparseatoms.learning import by_columns, by_joins, diagnostics, prepare
from sparseatoms.learning.fit import init_fit, rank1_step, refit_codes
from sparseatoms.learning.layout import EncodingRequest, ExpansionRequest, FactorPair
from sparseatoms.learning.prepare import prepare_cells
from sparseatoms.learning.residuals import column_errors, row_errors
from sparseatoms.learning.sampling import learn_on_sample
from sparseatoms.learning.starts import HashedStarts
from sparseatoms.plans import limits
from sparseatoms.plans.lineage import checkpoint_folder
from sparseatoms.sources.folders import Folder
from tests.support import frames, model
from tests.support.dense_tables import Matrix
from tests.support.odd_tables import planted
from tests.support.plans import LAYOUTS, NO_BROADCASTS

TWO_ATOM_MATRIX = np.array(
    [[4, 3, 2, 1, 0], [4, 3, -2, -1, 0], [-4, -3, 2, 1, 0], [-4, -3, -2, -1, 0]]
)
EXACT_FIT_SETTINGS = FitSettings(r=2, epsilon=1e-6)


@pytest.fixture(params=LAYOUTS)
def any_layout(request, configure):
    configure(LAYOUTS[request.param])


def learn_from_starts(spark, matrix, starts, settings=EXACT_FIT_SETTINGS):
    start_vectors = GivenVectors(
        frames.vectors(spark, starts), "atom", range(len(starts))
    )
    return learn_dictionary(
        frames.cells(spark, matrix), len(starts), settings, starts=start_vectors
    )


def learn_reference_atoms(dense, n_atoms, **options):
    return Matrix(dense, range(len(dense)), range(dense.shape[1])).learn(
        n_atoms, **options
    )


def test_recovers_planted_atoms_with_zero_residual(spark, any_layout):
    learned = learn_from_starts(spark, TWO_ATOM_MATRIX, [[4, 3, 2, 1]] * 3)
    atoms = np.array([[1, 1, -1, -1], [1, -1, 1, -1], [0, 0, 0, 0]]) / 2
    codes = np.array([[8, 6, 0, 0, 0], [0, 0, 4, 2, 0], [0, 0, 0, 0, 0]])
    assert frames.as_matrix(learned.atoms()) == pytest.approx(atoms)
    assert frames.as_matrix(learned.codes()) == pytest.approx(codes)
    assert frames.as_matrix(learned.residual(), "row_id", "col_id") == pytest.approx(
        0 * TWO_ATOM_MATRIX
    )
    summary = learned.summary().toPandas()
    assert summary["status"].tolist() == ["converged", "converged", "degenerate"]
    assert summary["steps"].tolist() == [2, 2, 0]
    assert summary["residual_ss"].tolist() == pytest.approx([20, 0, 0], abs=1e-9)


@pytest.mark.parametrize(
    ("codes", "code", "residual_ss"),
    [("last", [7.155418, 5.366563], 21.114562), ("refit", [8, 6], 20)],
)
def test_last_and_refit_codes_differ_before_convergence(
    spark, codes, code, residual_ss
):
    one_step_settings = replace(EXACT_FIT_SETTINGS, max_steps=1, codes=codes)
    learned = learn_from_starts(
        spark, TWO_ATOM_MATRIX, [[4, 3, 2, 1]], one_step_settings
    )
    assert frames.values(learned.codes()) == pytest.approx([*code, 0, 0, 0])
    summary = learned.summary().first()
    assert (summary.delta, summary.residual_ss) == pytest.approx(
        (0.459506, residual_ss)
    )
    assert summary.status == "max_iter"


@pytest.mark.parametrize(
    ("matrix", "start"),
    [
        pytest.param(np.zeros((3, 4)), [1, 2, 4], id="all zero"),
        pytest.param([[0.1, 0.7, -0.3]] * 3, [1, 2, 4], id="equal rows"),
        pytest.param([[1, 2, 3]], [5], id="one row"),
        pytest.param(TWO_ATOM_MATRIX, [0.1] * 4, id="constant start"),
        pytest.param(
            TWO_ATOM_MATRIX, [1, 2, 3, 4], id="only zeros beat the negative entries"
        ),
    ],
)
def test_degenerate_fit_returns_zero_factors_and_unchanged_residual(
    spark, any_layout, matrix, start
):
    learned = learn_from_starts(spark, matrix, [start])
    assert learned.summary().first().status == "degenerate"
    assert not any(frames.values(learned.factors()))
    assert np.array_equal(
        frames.as_matrix(learned.residual(), "row_id", "col_id"), matrix
    )


def test_detects_degenerate_fit_despite_accumulated_rounding_error(spark, any_layout):
    equal_rows = spark.range(600_000).selectExpr(
        "id DIV 2 AS row_id", "id % 2 AS col_id", "if(id % 2 = 0, 0.1D, -0.7D) AS value"
    )
    constant_start = spark.range(300_000).selectExpr(
        "0 AS atom", "id AS idx", "0.3D AS value"
    )
    starts = [HashedStarts(1, [0]), GivenVectors(constant_start, "atom", [0])]
    with prepare_cells(equal_rows, starts) as prepared:
        random_fit, constant_fit = (
            init_fit(prepared, EXACT_FIT_SETTINGS, s) for s in prepared.starts
        )
        assert constant_fit.status == "degenerate"
        assert refit_codes(prepared, [random_fit])[0].status == "degenerate"


def test_rejects_rows_not_matching_declared_width(spark):
    ragged_rows = frames.rows(spark, [[1, 2, 3], [4]]).coalesce(1)
    with pytest.raises(PythonException, match="must have 2 numbers"):
        learn_dictionary(ragged_rows, 1, EXACT_FIT_SETTINGS, n_cols=2)


def test_rejects_values_that_would_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        learn_from_starts(spark, TWO_ATOM_MATRIX * 1e100, [[4, 3, 2, 1]])


def test_empty_matrix_has_empty_factors(spark):
    learned = learn_dictionary(
        frames.records(spark, [(0, 0, None)]), 2, EXACT_FIT_SETTINGS, seed=1
    )
    assert learned.factors().isEmpty() and learned.residual().isEmpty()


@pytest.mark.parametrize("variant", [{}, {"norm": "raw", "codes": "refit"}])
def test_row_input_matches_reference_implementation(spark, any_layout, variant):
    dense = planted(np.random.default_rng(3), 20, 12) + 1
    settings = FitSettings(r=4, epsilon=0.1, **variant)
    learned = learn_dictionary(
        frames.rows(spark, dense), 2, settings, seed=42, n_cols=12
    )
    expected = learn_reference_atoms(dense, 2, r=4, epsilon=0.1, **variant)
    assert frames.as_matrix(learned.atoms()) == pytest.approx(
        np.array([a.u for a in expected])
    )
    residual = sorted(learned.matrix.residual_rows(learned.pairs).collect())
    assert np.array([row.vals for row in residual]) == pytest.approx(
        expected[-1].residual
    )
    assert learned.fits[-1].residual.sum_squares == pytest.approx(
        expected[-1].residual_ss
    )


def test_recovers_weak_component_after_dominant_component(spark, any_layout):
    dense = TWO_ATOM_MATRIX * [1e4, 1e4, 1e-4, 1e-4, 0] + 1e4
    learned = learn_from_starts(spark, dense, [[4, 3, 2, 1]] * 2)
    assert frames.as_matrix(learned.atoms())[1] == pytest.approx([0.5, -0.5, 0.5, -0.5])
    assert frames.as_matrix(learned.codes())[1] == pytest.approx([0, 0, 4e-4, 2e-4, 0])


def test_column_ties_are_broken_by_lowest_index(spark, any_layout):
    column = np.random.default_rng(5).normal(size=30)
    learned = learn_from_starts(spark, np.tile(column, (9, 1)).T, [column + 1])
    assert np.flatnonzero(frames.values(learned.codes())).tolist() == [0, 1]


@pytest.mark.parametrize(
    ("shape", "settings", "expected"),
    [
        ((50, 4), {}, "RowLayout"),
        ((2, 300), {}, "ColumnLayout"),
        ((6, 20), {limits.MODEL_VALUES: 10}, "ColumnLayout"),
        ((20, 20), {limits.MODEL_VALUES: 10}, "JoinLayout"),
    ],
)
def test_selects_layout_that_collects_only_short_axis(
    spark, configure, shape, settings, expected
):
    configure(settings)
    with prepare_cells(frames.cells(spark, np.ones(shape))) as prepared:
        assert type(prepared).__name__ == expected
        assert (prepared.n_rows, prepared.n_cols) == shape


def test_column_layout_stores_codes_after_threshold(spark, configure, monkeypatch):
    configure(LAYOUTS["columns"])
    monkeypatch.setattr(by_columns, "CODES_BEFORE_STORING", 2)
    dense = planted(np.random.default_rng(4), 10, 40)
    learned = learn_dictionary(
        frames.cells(spark, dense), 6, FitSettings(r=8, epsilon=0.3), 42
    )
    assert [fit.code.slot for fit in learned.fits] == [0, 1, 2, 3, None, None]
    expected = np.array(
        [atom.z for atom in learn_reference_atoms(dense, 6, r=8, epsilon=0.3)]
    )
    assert frames.as_matrix(learned.codes()) == pytest.approx(expected)


def test_fit_is_unaffected_by_cache_eviction(spark, configure, any_layout):
    configure(NO_BROADCASTS)
    dense = planted(np.random.default_rng(6), 15, 10)
    with prepare_cells(frames.cells(spark, dense), [HashedStarts(42, [0])]) as prepared:
        fits = [init_fit(prepared, FitSettings(r=3, epsilon=0), *prepared.starts)]
        for _ in range(2):
            spark.catalog.clearCache()
            fits = rank1_step(prepared, fits)
    (expected,) = learn_reference_atoms(dense, 1, r=3, epsilon=0, max_steps=2)
    assert fits[0].residual.sum_squares == pytest.approx(expected.residual_ss)


def test_checkpoints_from_previous_steps_are_cleaned_up(spark, configure):
    configure(LAYOUTS["joins"])
    checkpoint_root = Folder(spark, checkpoint_folder(spark))
    before = set(checkpoint_root.names())
    cells = frames.cells(spark, np.random.default_rng(7).normal(size=(9, 9)))
    learned = learn_dictionary(
        cells, 1, FitSettings(r=5, epsilon=0, max_steps=6), seed=1
    )
    (workspace_name,) = (
        name
        for name in set(checkpoint_root.names()) - before
        if name.startswith("vectors-")
    )
    assert learned.fits[0].steps == 6
    assert len(Folder(spark, checkpoint_root.path_of(workspace_name)).names()) <= 6


def test_join_layout_shuffles_per_step_do_not_grow_with_atom_count(
    spark, configure, monkeypatch
):
    configure(
        LAYOUTS["joins"] | NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    )
    save = by_joins.Workspace.save
    exchange_counts = []

    def count_exchanges(plan) -> int:
        children = map(plan.children().apply, range(plan.children().size()))
        return (plan.nodeName() == "Exchange") + sum(map(count_exchanges, children))

    def save_spy(workspace, frame, *args, **options):
        exchange_counts.append(
            count_exchanges(frame._jdf.queryExecution().executedPlan())
        )
        return save(workspace, frame, *args, **options)

    monkeypatch.setattr(by_joins.Workspace, "save", save_spy)
    cells = frames.cells(spark, np.random.default_rng(7).normal(size=(9, 9)))
    with prepare_cells(cells, [HashedStarts(1, range(11))]) as matrix:
        atom, *prior_atoms = (start.vector for start in matrix.starts)
        removed = [
            FactorPair(vector, *matrix.encode([EncodingRequest(vector, 3)]))
            for vector in prior_atoms
        ]
        for n_removed in (1, 10):
            (code,) = matrix.encode([EncodingRequest(atom, 3, removed[:n_removed])])
            matrix.expand([ExpansionRequest(code, removed[:n_removed])])
            assert exchange_counts[-2:] == [2, 2]


def test_join_layout_deflation_densifies_only_selected_columns(spark, configure):
    configure(LAYOUTS["joins"])
    dense = np.diag(np.arange(1.0, 13))
    cells = frames.cells(spark, dense).where("value != 0")
    learned = learn_dictionary(cells, 1, FitSettings(r=2, max_steps=1), seed=42)
    with learned.matrix.subtracted(*learned.pairs) as residual:
        stored_cells = residual.stored_cells(
            [FactorPair(residual.starts[0].vector, residual.empty_code)]
        )
        actual = frames.as_matrix(stored_cells, "row_id", "col_id")
    assert np.count_nonzero(~np.isnan(actual)) == 2 * 12 + 10
    [expected] = learn_reference_atoms(dense, 1, r=2, max_steps=1)
    assert np.nan_to_num(actual) == pytest.approx(expected.residual)


def test_audit_prepares_matrix_once_per_page(spark, configure, monkeypatch):
    configure({limits.PAGE_VECTORS: 1})
    rng, prepared = np.random.default_rng(0), []
    dense, atoms, codes = (rng.normal(size=shape) for shape in [(5, 4), (3, 6), (3, 5)])

    def prepare_matrix_spy(*args):
        prepared.append(prepare.prepare_matrix(*args))
        return prepared[-1]

    monkeypatch.setattr(diagnostics, "prepare_matrix", prepare_matrix_spy)
    tables = (
        frames.rows(spark, dense),
        frames.vectors(spark, atoms),
        frames.vectors(spark, codes),
    )
    actual = sorted(diagnostics.audit_factors(*tables, "atom").collect())
    residuals = [dense - atoms[:k, :5].T @ codes[:k, :4] for k in (1, 2, 3)]
    assert [row.residual_ss for row in actual] == pytest.approx(
        [np.vdot(s, s) for s in residuals]
    )
    assert len(prepared) == 3


def test_near_exact_fit_errors_retain_precision(spark, any_layout):
    rng = np.random.default_rng(11)
    signal = np.repeat(rng.integers(1, 3_000, 100), 2) * np.tile([1, -1], 100)
    signal[:20] = 0
    dense = np.outer(signal, [3, 2, 1, 0, 0]) + rng.integers(-1, 2, (200, 5)) / 4096
    dense[:, 4] = 1 / 4096
    nonzero_cells = frames.cells(spark, dense).where("value != 0")
    start = GivenVectors(frames.vectors(spark, [signal]), "atom", [0])
    learned = learn_dictionary(nonzero_cells, 1, FitSettings(r=4), starts=start)
    squared_errors = np.square(model.fit_atom(dense, signal, 4, 0.01).residual)
    for error_fn, expected in [
        (row_errors, squared_errors.sum(1)),
        (column_errors, squared_errors.sum(0)),
    ]:
        actual = [row.residual_ss for row in sorted(error_fn(learned).collect())]
        assert actual == pytest.approx(expected, rel=1e-6, abs=0)


def test_fit_is_deterministic_only_when_seeded(spark):
    rows = frames.rows(spark, planted(np.random.default_rng(8), 15, 10))
    one_step_settings = FitSettings(r=10, max_steps=1)
    seeded, seeded_rerun, unseeded, unseeded_rerun = (
        frames.values(
            learn_dictionary(rows, 1, one_step_settings, seed, n_cols=10).atoms()
        )
        for seed in (1, 1, None, None)
    )
    assert seeded == pytest.approx(seeded_rerun) and unseeded != pytest.approx(
        unseeded_rerun
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        {"r": 2, "nonzero_fraction": 0.5},
        {"r": 0},
        {"nonzero_fraction": np.nan},
        {"r": 1, "epsilon": -0.1},
        {"r": 1, "max_steps": 0},
        {"r": 1, "norm": "other"},
        {"r": 1, "codes": "other"},
    ],
)
def test_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError):
        FitSettings(**arguments)


def test_nonzero_count_is_clamped_between_one_and_column_count():
    assert [
        FitSettings(fraction).kept(20) for fraction in (0.001, 0.125, 0.175, 20)
    ] == [1, 2, 4, 20]


def test_sampled_fit_recovers_signal_missing_from_sample(spark):
    dense = np.zeros((400, 4))
    dense[7] = [3, -3, 1, -1]
    rows = frames.rows(spark, dense)
    learned = learn_on_sample(
        rows, dense.shape, FitSettings(r=1), 1, share=0.01, min_rows=5
    )
    assert abs(frames.values(learned.atoms())[7]) == pytest.approx(1, abs=0.01)


def test_representative_sample_skips_factorized_summary_of_full_matrix(
    spark, monkeypatch
):
    summarize = prepare.summarize
    factorized_by_row_count = {}

    def summarize_spy(blocks, n_cols, n_starts, narrow):
        summary = summarize(blocks, n_cols, n_starts, narrow)
        factorized_by_row_count[int(summary.n_rows)] = narrow
        return summary

    monkeypatch.setattr(prepare, "summarize", summarize_spy)
    dense = planted(np.random.default_rng(12), 2_000, 12)
    rows = frames.rows(spark, dense)
    learned = learn_on_sample(rows, dense.shape, FitSettings(r=4), 1, min_rows=100)
    assert factorized_by_row_count[2_000] is False and learned.fits[0].steps == 0
