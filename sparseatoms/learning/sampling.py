"""Learn an atom on a sample of the rows to reduce the number of full scans."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from sparseatoms.learning.by_rows import RowLayout
from sparseatoms.learning.dictionary import Dictionary, learn_dictionary
from sparseatoms.learning.fit import Fit, init_fit, rank1_step, refit_codes
from sparseatoms.learning.layout import ExpansionRequest, Layout
from sparseatoms.learning.prepare import prepare_rows
from sparseatoms.learning.settings import DEGENERATE, RUNNING, FitSettings
from sparseatoms.learning.starts import GivenVectors, RowProducts

SAMPLE_RESOLUTION = 1 << 40


def learn_on_sample(
    rows: DataFrame,
    shape: tuple[int, int],
    settings: FitSettings,
    seed: int,
    share: float = 0.1,
    min_rows: int = 1_000,
    max_gain: float = 0.05,
) -> Dictionary:
    """Fit one atom to a deterministic sample of the dense rows, then extend it to all rows.

    `share` is the sampling fraction, increased as needed to sample at least `min_rows`. One full
    scan extends the atom, and a second validates it. Fitting continues on the full dataset only
    while a step increases the code's norm by more than the fraction `max_gain`.
    """
    n_rows, n_cols = shape
    share = max(share, 1.2 * min_rows / max(n_rows, 1))
    sample_key = (
        pmod(xxhash64("row_id", lit(seed)), lit(SAMPLE_RESOLUTION)) / SAMPLE_RESOLUTION
    )
    while True:
        sample_model = learn_dictionary(
            rows.where(sample_key < share), 1, settings, seed, n_cols=n_cols
        )
        if share >= 1 or sample_model.matrix.n_rows >= min_rows:
            break
        share *= 2

    if isinstance(sample_model.matrix, RowLayout):
        starts = [RowProducts(sample_model.fits[0].code.values.tolist())]
        codes = []
    else:
        starts = []
        codes = [GivenVectors(sample_model.codes(), "atom", [0])]
    with prepare_rows(rows, starts, codes, n_cols, few_products=True) as matrix:
        (extended_atom,) = matrix.starts or matrix.expand(
            [ExpansionRequest(*matrix.given_codes)]
        )
        fit = init_fit(matrix, settings, extended_atom)
        if fit.status != DEGENERATE:
            return Dictionary(matrix, [_validate_fit(matrix, fit, max_gain)])
    # The sample captured no pattern, so fall back to fitting the full dataset.
    return learn_dictionary(
        rows, 1, replace(settings, codes="refit"), seed, n_cols=n_cols
    )


def _validate_fit(matrix: Layout, fit: Fit, max_gain: float) -> Fit:
    (fit,) = refit_codes(matrix, [fit])
    while fit.status == RUNNING:
        (next_fit,) = refit_codes(matrix, rank1_step(matrix, [fit]))
        if next_fit.code.norm <= (1 + max_gain) * fit.code.norm:
            break
        fit = next_fit
    return fit
