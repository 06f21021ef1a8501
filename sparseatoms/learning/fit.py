"""Alternating optimization of one atom u and its sparse code z.

Each step keeps the r largest signed entries of uᵀS as z, then centres and scales S·z to get the
next u. Steps repeat until u converges. Independent fits are batched so that they can share passes
over the matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from sparseatoms.learning.layout import (
    CenteredVector,
    Code,
    EncodingRequest,
    ExpansionRequest,
    Layout,
    FactorPair,
    Vector,
    linear_combination,
)
from sparseatoms.learning.settings import (
    CONVERGED,
    DEGENERATE,
    MAX_ITER,
    ROUNDING,
    RUNNING,
    FitSettings,
)

# Below this threshold, a squared distance derived from dot products loses too much precision.
SMALL_SQUARED_DISTANCE = 1e-5

OUTCOME_SCHEMA = (
    "steps int, delta double, status string, atom_norm double, code_norm double,"
    " residual_ss double, explained double"
)


@dataclass(frozen=True)
class Residual:
    """The matrix minus the `removed` factor pairs, with its sum of squares over all cells.

    `original_ss` is the sum of squares before any deflation, which sets the scale of rounding error.
    """

    removed: tuple[FactorPair, ...]
    sum_squares: float
    original_ss: float

    @property
    def explained(self) -> float:
        """The fraction of the original sum of squares explained so far."""
        return 1 - self.sum_squares / self.original_ss if self.original_ss else 1.0


class Outcome(NamedTuple):
    """Summary metrics for a fit, in `OUTCOME_SCHEMA` column order."""

    steps: int
    delta: float | None
    status: str
    atom_norm: float
    code_norm: float
    residual_ss: float
    explained: float


@dataclass(frozen=True)
class Fit:
    """The state of an atom and its code after `steps` iterations on the `target` matrix.

    `delta` is the norm of the last atom update, and `gain` is uᵀ·target·z.
    """

    settings: FitSettings
    target: Residual
    atom: Vector
    code: Code
    atom_norm: float = 0.0
    gain: float = 0.0
    steps: int = 0
    delta: float | None = None
    status: str = RUNNING

    @property
    def residual(self) -> Residual:
        """The residual after subtracting this fit from its target."""
        if self.status == DEGENERATE:
            return self.target
        ss_delta = (self.atom_norm * self.code.norm) ** 2 - 2 * self.gain
        removed = (*self.target.removed, FactorPair(self.atom, self.code))
        residual_ss = max(self.target.sum_squares + ss_delta, 0.0)
        return Residual(removed, residual_ss, self.target.original_ss)

    @property
    def outcome(self) -> Outcome:
        return Outcome(
            self.steps,
            self.delta,
            self.status,
            self.atom_norm,
            self.code.norm,
            self.residual.sum_squares,
            self.residual.explained,
        )


def init_fit(
    matrix: Layout,
    settings: FitSettings,
    start: CenteredVector,
    target: Residual | None = None,
) -> Fit:
    """Initialize a fit to `target`, which defaults to the matrix itself."""
    if not math.isfinite(matrix.sum_squares * matrix.sum_squares):
        raise ValueError("the matrix's values are so large that a step would overflow")
    target = target or Residual((), matrix.sum_squares, matrix.sum_squares)
    fit = Fit(settings, target, start.vector, matrix.empty_code)
    scale = get_normalization_scale(matrix, start, settings.norm)
    if scale is None:
        return _mark_degenerate(matrix, fit)
    return replace(fit, atom=start.vector * (1 / scale), atom_norm=start.norm / scale)


def rank1_step(matrix: Layout, fits: Sequence[Fit]) -> list[Fit]:
    """Advance each running fit by one step."""

    def back_project(encoded: list[Fit]) -> list[Fit]:
        projections = matrix.expand(
            [ExpansionRequest(fit.code, fit.target.removed) for fit in encoded]
        )
        return [
            _update_atom(matrix, fit, projection)
            for fit, projection in zip(encoded, projections, strict=True)
        ]

    fits = _update_where(
        fits, _is_running, lambda running: _update_codes(matrix, running)
    )
    return _update_where(fits, _is_running, back_project)


def fit_steps(matrix: Layout, fits: Sequence[Fit]) -> Iterator[list[Fit]]:
    """Yield all fits after each step until every fit has finished."""
    while any(map(_is_running, fits)):
        fits = rank1_step(matrix, fits)
        yield fits


def refit_codes(matrix: Layout, fits: Sequence[Fit]) -> list[Fit]:
    """Recompute the code of each non-degenerate fit from its current atom."""
    return _update_where(
        fits,
        lambda fit: fit.status != DEGENERATE,
        lambda selected: _update_codes(matrix, selected),
    )


def finish_fits(matrix: Layout, fits: Sequence[Fit]) -> list[Fit]:
    """Run the fits to completion."""
    while any(map(_is_running, fits)):
        fits = rank1_step(matrix, fits)
    return _update_where(
        fits,
        lambda fit: fit.settings.codes == "refit",
        lambda selected: refit_codes(matrix, selected),
    )


def learn_atom(
    matrix: Layout,
    settings: FitSettings,
    start: CenteredVector,
    target: Residual | None = None,
) -> Fit:
    """Fit one atom from `start` until it converges or reaches the step limit."""
    return finish_fits(matrix, [init_fit(matrix, settings, start, target)])[0]


def fit_atoms_sequentially(
    matrix: Layout,
    settings: FitSettings,
    starts: Sequence[CenteredVector],
    target: Residual | None = None,
) -> Iterator[Fit]:
    """Fit one atom per initial vector, each to the residual of the previous fits."""
    for start in starts:
        fit = learn_atom(matrix, settings, start, target)
        target = fit.residual
        yield fit


def get_normalization_scale(
    matrix: Layout, vector: CenteredVector, norm: str = "centered"
) -> float | None:
    """Return the divisor that normalizes a centred vector, or None if it was numerically constant."""
    raw_norm = math.hypot(vector.norm, vector.mean * math.sqrt(matrix.n_rows))
    if vector.norm <= ROUNDING * raw_norm:
        return None
    return vector.norm if norm == "centered" else raw_norm


def _update_codes(matrix: Layout, fits: list[Fit]) -> list[Fit]:
    """Recompute each fit's code, marking the fit degenerate if the code is numerically zero."""

    def build_request(fit: Fit) -> EncodingRequest:
        scale = fit.atom_norm * math.sqrt(fit.target.original_ss / matrix.n_cols)
        return EncodingRequest(
            fit.atom, fit.settings.kept(matrix.n_cols), fit.target.removed, scale
        )

    codes = matrix.encode([build_request(fit) for fit in fits])
    return [
        (
            replace(fit, code=code, gain=code.norm**2)
            if code.norm > ROUNDING * fit.atom_norm * math.sqrt(fit.target.original_ss)
            else _mark_degenerate(matrix, fit)
        )
        for fit, code in zip(fits, codes, strict=True)
    ]


def _update_atom(matrix: Layout, fit: Fit, projection: CenteredVector) -> Fit:
    """Update the fit's atom from `projection`, the product of its target and its code."""
    scale = get_normalization_scale(matrix, projection, fit.settings.norm)
    if scale is None:
        return _mark_degenerate(matrix, fit)
    atom = projection.vector * (1 / scale)
    atom_norm = projection.norm / scale
    # The dot product of the previous atom and the projection equals the code's squared norm.
    squared_distance = fit.atom_norm**2 + atom_norm**2 - 2 * fit.code.norm**2 / scale
    if squared_distance < SMALL_SQUARED_DISTANCE:
        squared_distance = matrix.gram(
            [linear_combination([atom, fit.atom], [1, -1])]
        ).item()
    steps = fit.steps + 1
    delta = math.sqrt(max(squared_distance, 0.0))
    if delta <= fit.settings.epsilon:
        status = CONVERGED
    else:
        status = (
            MAX_ITER if steps >= fit.settings.step_limit(matrix.n_cols) else RUNNING
        )
    gain = projection.norm * atom_norm
    return Fit(
        fit.settings, fit.target, atom, fit.code, atom_norm, gain, steps, delta, status
    )


def _mark_degenerate(matrix: Layout, fit: Fit) -> Fit:
    return replace(
        fit,
        atom=fit.atom * 0.0,
        code=matrix.empty_code,
        atom_norm=0.0,
        gain=0.0,
        status=DEGENERATE,
    )


def _is_running(fit: Fit) -> bool:
    return fit.status == RUNNING


def _update_where(
    fits: Sequence[Fit],
    predicate: Callable[[Fit], bool],
    update_fn: Callable[[list[Fit]], list[Fit]],
) -> list[Fit]:
    """Update the fits matching `predicate` in one call, preserving order and the other fits."""
    selected = [fit for fit in fits if predicate(fit)]
    updated = iter(update_fn(selected) if selected else [])
    return [next(updated) if predicate(fit) else fit for fit in fits]
