"""Hyperparameter tuning experiments for dictionary learning.

Each experiment prepares its matrix once, and the fits being compared share the same scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from sparseatoms.functions.arrays import array_literal, squared_norm
from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import (
    fit_atoms_sequentially,
    init_fit,
    finish_fits,
    fit_steps,
    refit_codes,
)
from sparseatoms.learning.prepare import prepare_matrix
from sparseatoms.learning.settings import DEGENERATE, NORMS, FitSettings
from sparseatoms.learning.starts import GivenVectors, HashedStarts, paginate_vectors
from sparseatoms.operators.rows import iter_code_pages, project_rows
from sparseatoms.plans.arrow import report_table
from sparseatoms.sources.tables import union_pages

# Restarts whose errors are within this relative tolerance are treated as the same optimum.
RESTART_TOLERANCE = 0.001


def trace_fits(
    matrix: DataFrame, guesses: DataFrame, by: str, settings: FitSettings
) -> DataFrame:
    """Trace the convergence of the atom and its support, with a row per initial guess and `step`.

    `guesses` has the column named by `by`, plus `idx` and `value`. In the result, `delta` is the
    change in the atom and `n_entered` is the number of columns that entered the support.
    """
    pages = (
        {"steps": _trace(matrix, page, settings)}
        for page in paginate_vectors(guesses, by)
    )
    return union_pages(pages)["steps"]


def _trace(
    matrix: DataFrame, guesses: GivenVectors, settings: FitSettings
) -> DataFrame:
    with prepare_matrix(matrix, [guesses]) as prepared:
        fits = [init_fit(prepared, settings, start) for start in prepared.starts]
        history = {}
        for states in fit_steps(prepared, fits):
            for name, fit in zip(guesses.names, states, strict=True):
                if fit.status != DEGENERATE:
                    history[name, fit.steps] = fit
        steps = sorted(history)

        is_first_step = array_literal([step == 1 for _, step in steps], "boolean")
        was_inactive = f"{is_first_step}[k] OR isnan(get(entries, k - 1))"
        entered = (
            f"transform(entries, (entry, k) -> NOT isnan(entry) AND ({was_inactive}))"
        )
        columns = prepared.column_table([history[step].code for step in steps])
        counts = (
            columns.selectExpr(f"posexplode({entered})")
            .where("col")
            .groupBy("pos")
            .count()
        )
        n_entered = dict(counts.collect())
    rows = [
        (*step, history[step].delta, history[step].code.norm, n_entered.get(k, 0))
        for k, step in enumerate(steps)
    ]
    schema = f"{guesses.by} bigint, step int, delta double, code_norm double, n_entered bigint"
    return report_table(prepared.spark, rows, schema)


def sweep_sparsity(
    matrix: DataFrame, fractions: Sequence[float], epsilon: float, seed: int
) -> DataFrame:
    """Report the first atom's `steps` and `residual_ss` per `fraction`, from one initialization."""
    with prepare_matrix(matrix, [HashedStarts(seed, [0])]) as prepared:
        configs = [
            FitSettings(float(fraction), epsilon=epsilon) for fraction in fractions
        ]
        fits = finish_fits(
            prepared, [init_fit(prepared, s, prepared.starts[0]) for s in configs]
        )
    rows = [
        (
            s.nonzero_fraction,
            s.kept(prepared.n_cols),
            fit.steps,
            fit.residual.sum_squares,
        )
        for s, fit in zip(configs, fits, strict=True)
    ]
    schema = "fraction double, r bigint, steps int, residual_ss double"
    return report_table(prepared.spark, rows, schema)


def compare_restarts(
    matrix: DataFrame,
    seeds: Sequence[int],
    settings: FitSettings,
    n_cols: int | None = None,
) -> tuple[DataFrame, Dictionary]:
    """Fit the first atom once per `seed`, and return a report and the fit flagged as `best`.

    The best fit is the first whose `residual_ss` is within `RESTART_TOLERANCE` of the minimum.
    """
    starts = [HashedStarts(seed, [0]) for seed in seeds]
    with prepare_matrix(matrix, starts, n_cols=n_cols) as prepared:
        fits = finish_fits(
            prepared, [init_fit(prepared, settings, s) for s in prepared.starts]
        )
    errors = np.array([fit.residual.sum_squares for fit in fits])
    best = int(np.argmax(errors <= errors.min() * (1 + RESTART_TOLERANCE)))
    rows = [(seeds[k], fit.steps, errors[k], k == best) for k, fit in enumerate(fits)]
    schema = "seed bigint, steps int, residual_ss double, best boolean"
    return report_table(prepared.spark, rows, schema), Dictionary(
        prepared, [fits[best]]
    )


def learn_until_explained(
    matrix: DataFrame, share: float, max_atoms: int, settings: FitSettings, seed: int
) -> Dictionary:
    """Fit up to `max_atoms` atoms, stopping once they explain `share` of the sum of squares."""
    with prepare_matrix(matrix, [HashedStarts(seed, range(max_atoms))]) as prepared:
        fits = []
        for fit in fit_atoms_sequentially(prepared, settings, prepared.starts):
            fits.append(fit)
            if fit.residual.explained >= share:
                break
        return Dictionary(prepared, fits)


def compare_variants(matrix: DataFrame, settings: FitSettings, seed: int) -> DataFrame:
    """Report the first atom's norm and `residual_ss` for each combination of `norm` and `codes`."""
    with prepare_matrix(matrix, [HashedStarts(seed, [0])]) as prepared:
        configs = [replace(settings, norm=norm, codes="last") for norm in NORMS]
        fits = finish_fits(
            prepared, [init_fit(prepared, s, prepared.starts[0]) for s in configs]
        )
        variants = {"last": fits, "refit": refit_codes(prepared, fits)}
    rows = [
        (fit.settings.norm, codes, fit.atom_norm, fit.residual.sum_squares)
        for codes, fits in variants.items()
        for fit in fits
    ]
    schema = "norm string, codes string, atom_norm double, residual_ss double"
    return report_table(prepared.spark, rows, schema)


def compare_seeds(
    matrix: DataFrame, seeds: tuple[int, int], n_atoms: int, settings: FitSettings
) -> DataFrame:
    """Return the pairwise dot products between the atoms learned from two seeds."""
    with prepare_matrix(
        matrix, [HashedStarts(seed, range(n_atoms)) for seed in seeds]
    ) as prepared:
        atoms, targets = [], [None, None]
        for atom in range(n_atoms):
            runs = zip(prepared.starts[atom::n_atoms], targets, strict=True)
            fits = finish_fits(
                prepared, [init_fit(prepared, settings, *run) for run in runs]
            )
            atoms += [fit.atom for fit in fits]
            targets = [fit.residual for fit in fits]
        similarities = prepared.gram(atoms)[0::2, 1::2]
    rows = [(*pair, similarity) for pair, similarity in np.ndenumerate(similarities)]
    return report_table(
        prepared.spark, rows, "atom_a int, atom_b int, similarity double"
    )


def holdout_errors(model: Dictionary, holdout: DataFrame) -> DataFrame:
    """Report the training and holdout mean squared error after each `atom`.

    The dense `vals` of `holdout` are projected onto the codes sequentially.
    """
    matrix = model.matrix
    pages = iter_code_pages(
        model.codes().withColumnRenamed("atom", "code_id"), matrix.n_cols
    )
    baseline = holdout.selectExpr(
        "-1 AS code_id", f"{squared_norm('vals')} AS residual_ss"
    )
    projected = project_rows(holdout.select("vals"), pages).select(baseline.columns)
    mse = avg("residual_ss") / matrix.n_cols
    test_errors = dict(projected.union(baseline).groupBy("code_id").agg(mse).collect())

    rows = []
    test_mse = test_errors.get(-1)
    n_cells = matrix.n_rows * matrix.n_cols
    for atom, fit in enumerate(model.fits):
        test_mse = test_errors.get(atom, test_mse)
        rows.append(
            (atom, fit.residual.sum_squares / n_cells if n_cells else None, test_mse)
        )
    return report_table(
        matrix.spark, rows, "atom int, train_mse double, test_mse double"
    )
