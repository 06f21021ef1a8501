"""Refine or remove any number of user-supplied atoms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import Residual, init_fit, finish_fits, refit_codes
from sparseatoms.learning.prepare import prepare_matrix
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import GivenVectors, paginate_vectors
from sparseatoms.plans.lineage import checkpoint_frame
from sparseatoms.sources.tables import union_pages


def refine_atoms(
    matrix: DataFrame, initial_atoms: DataFrame, by: str, settings: FitSettings
) -> dict[str, DataFrame]:
    """Fit one atom to the matrix from each vector in `initial_atoms` (`by`, `idx`, `value`).

    Returns the `atoms`, `codes` and `summary` tables of a `Dictionary`, with the `by` values as
    `atom`. Fits in the same page share passes over the matrix.
    """

    def refine_page(page: GivenVectors) -> dict[str, DataFrame]:
        with prepare_matrix(matrix, [page]) as prepared:
            fits = [init_fit(prepared, settings, start) for start in prepared.starts]
            return Dictionary(
                prepared, finish_fits(prepared, fits), page.names
            ).tables()

    return union_pages(map(refine_page, paginate_vectors(initial_atoms, by)))


def remove_signals(
    matrix: DataFrame, signals: DataFrame, by: str, settings: FitSettings
) -> DataFrame:
    """Remove `signals` (`by`, `idx`, `value`) from the matrix and return a dense cell table.

    In `by` order, each signal is normalized, encoded against the current residual and subtracted.
    A constant signal has no effect.
    """
    original_ss = None
    for page_idx, page in enumerate(paginate_vectors(signals, by)):
        with prepare_matrix(
            checkpoint_frame(matrix) if page_idx else matrix, [page]
        ) as prepared:
            original_ss = original_ss or prepared.sum_squares
            fits, target = [], Residual((), prepared.sum_squares, original_ss)
            for start in prepared.starts:
                fits += refit_codes(
                    prepared, [init_fit(prepared, settings, start, target)]
                )
                target = fits[-1].residual
            matrix = Dictionary(prepared, fits).residual()
    return matrix
