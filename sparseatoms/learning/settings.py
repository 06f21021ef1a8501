"""Fit hyperparameters and status constants."""

from __future__ import annotations

import math
from dataclasses import dataclass

RUNNING = "running"
CONVERGED = "converged"
MAX_ITER = "max_iter"
DEGENERATE = "degenerate"

# Relative tolerance: a result this small compared to its inputs is treated as rounding error.
ROUNDING = 1e-12

STEPS_PER_COLUMN = 10

NORMS = ("centered", "raw")
CODE_CHOICES = ("last", "refit")


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for fitting a single atom.

    Attributes:
        nonzero_fraction: Fraction of columns that a code keeps. The count is rounded half to even.
        r: Number of columns that a code keeps. Mutually exclusive with `nonzero_fraction`.
        epsilon: Convergence tolerance. The fit stops once a step moves the atom by at most this.
        max_steps: Maximum number of steps. Defaults to ten per column if None.
        norm: "centered" scales atoms to unit norm. "raw" divides them by their norm before
            centering, which results in a smaller norm.
        codes: "last" keeps the code from the last step. "refit" re-encodes the final atom.
    """

    nonzero_fraction: float | None = None
    r: int | None = None
    epsilon: float = 0.01
    max_steps: int | None = None
    norm: str = "centered"
    codes: str = "last"

    def __post_init__(self) -> None:
        if (self.nonzero_fraction is None) == (self.r is None):
            raise ValueError("give either nonzero_fraction or r")
        if (
            self.nonzero_fraction is not None
            and not 0 < self.nonzero_fraction < math.inf
        ):
            raise ValueError(
                f"nonzero_fraction must be positive, not {self.nonzero_fraction}"
            )
        if self.r is not None and self.r < 1:
            raise ValueError(f"r must be at least 1, not {self.r}")
        if not 0 <= self.epsilon < math.inf:
            raise ValueError(
                f"epsilon must be finite and not negative, not {self.epsilon}"
            )
        if self.max_steps is not None and self.max_steps < 1:
            raise ValueError(f"max_steps must be at least 1, not {self.max_steps}")
        if self.norm not in NORMS:
            raise ValueError(f"norm must be one of {NORMS}, not {self.norm!r}")
        if self.codes not in CODE_CHOICES:
            raise ValueError(f"codes must be one of {CODE_CHOICES}, not {self.codes!r}")

    def kept(self, n_cols: int) -> int:
        """Return the number of entries that a code keeps, clamped between 1 and `n_cols`."""
        return min(self.r or max(round(self.nonzero_fraction * n_cols), 1), n_cols)

    def step_limit(self, n_cols: int) -> int:
        return self.max_steps or STEPS_PER_COLUMN * n_cols
