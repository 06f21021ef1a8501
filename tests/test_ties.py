"""Every layout breaks ties by lowest column index. Expected columns use exact integer arithmetic."""

import numpy as np
import pytest

from sparseatoms import FitSettings, GivenVectors, learn_dictionary
from sparseatoms.learning.dense import fit_small
from sparseatoms.plans import limits
from tests.support import frames
from tests.support.plans import LAYOUTS

N_STEPS = 2
SCHEDULE = np.array([1, 0, 0] * 4)
RATINGS = np.random.default_rng(1).integers(0, 6, (12, 400))


def make_shifted_copies() -> np.ndarray:
    """Build a matrix whose columns are a shared pattern times -1, 0 or 1, plus a per-column offset."""
    rng = np.random.default_rng(2)
    return np.outer(rng.integers(-9, 10, 12), rng.integers(-1, 2, 400)) + rng.integers(
        -9, 10, 400
    )


CASES = [
    pytest.param(RATINGS, 50, id="ratings"),
    pytest.param(make_shifted_copies(), 50, id="shifted copies"),
    pytest.param(make_shifted_copies(), 200, id="tie at zero"),
]
PLANS = LAYOUTS | {
    "summary": {limits.SUMMARY_WIDTH: 500},
    "narrowed": LAYOUTS["columns"] | {limits.SELECTION_VALUES: 300},
}


def exact_top_columns(matrix: np.ndarray, r: int) -> tuple[list[int], np.ndarray]:
    """Return the final step's top-r columns and their scores, up to a positive scale factor."""
    matrix = matrix.astype(object)
    atom = SCHEDULE.astype(object)
    for _ in range(N_STEPS):
        scores = (len(atom) * atom - atom.sum()) @ matrix
        top_cols = sorted(np.argsort(-scores, kind="stable")[:r].tolist())
        atom = matrix[:, top_cols] @ scores[top_cols]
    return top_cols, scores[top_cols].astype(float)


@pytest.mark.parametrize(("matrix", "r"), CASES)
@pytest.mark.parametrize("plan", PLANS)
def test_every_layout_breaks_ties_by_column_index(spark, configure, plan, matrix, r):
    configure(PLANS[plan])
    initial_atoms = GivenVectors(frames.vectors(spark, [SCHEDULE]), "atom", [0])
    settings = FitSettings(r=r, epsilon=0, max_steps=N_STEPS)
    model = learn_dictionary(
        frames.cells(spark, matrix), 1, settings, starts=initial_atoms
    )
    selected_df = model.matrix.column_table([model.fits[0].code]).where(
        "NOT isnan(entries[0])"
    )
    assert (
        sorted(row.idx for row in selected_df.collect())
        == exact_top_columns(matrix, r)[0]
    )


@pytest.mark.parametrize(("matrix", "r"), CASES)
def test_fit_small_breaks_ties_by_column_index(matrix, r):
    code = fit_small(
        matrix / 1, SCHEDULE / 1, r, -1, N_STEPS, np.linalg.norm(matrix)
    ).code
    top_cols, scores = exact_top_columns(matrix, r)
    assert not np.delete(code, top_cols).any()
    assert code[top_cols] / np.linalg.norm(code) == pytest.approx(
        scores / np.linalg.norm(scores)
    )
