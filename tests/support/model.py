"""Brute-force reference factorization that explicitly subtracts each atom from a dense matrix."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Step:
    delta: float
    code: np.ndarray
    kept: set[int]


@dataclass
class Atom:
    u: np.ndarray
    z: np.ndarray
    residual: np.ndarray
    status: str
    steps: list[Step] = field(default_factory=list)

    @property
    def residual_ss(self) -> float:
        return float(np.vdot(self.residual, self.residual))


def hashed_draws(seed: int, atom: int, ids: Iterable[int]) -> np.ndarray:
    digests = (hashlib.md5(f"{seed}:{atom}:{idx}".encode()).hexdigest() for idx in ids)
    return np.array([int(digest[:13], 16) / 2**52 for digest in digests])


def java_doubles(seed: int) -> Iterator[float]:
    state = (seed ^ 0x5DEECE66D) % 2**48
    while True:
        first_state = (state * 0x5DEECE66D + 11) % 2**48
        state = (first_state * 0x5DEECE66D + 11) % 2**48
        yield ((first_state >> 22) * 2**27 + (state >> 21)) / 2**53


def java_double_at(seed: int, k: int) -> float:
    """Return draw `k` of `java_doubles`, jumping ahead by repeated squaring of the LCG step."""
    state, (multiplier, increment), n_steps = (
        (seed ^ 0x5DEECE66D) % 2**48,
        (0x5DEECE66D, 11),
        2 * k,
    )
    while n_steps:
        if n_steps % 2:
            state = (multiplier * state + increment) % 2**48
        multiplier, increment, n_steps = (
            multiplier**2 % 2**48,
            (multiplier + 1) * increment % 2**48,
            n_steps // 2,
        )
    return next(java_doubles(state ^ 0x5DEECE66D))


def normalize(
    x: np.ndarray, norm: str = "centered", noise: float = 0.0
) -> np.ndarray | None:
    centered_norm = np.linalg.norm(x - x.mean())
    if centered_norm <= max(1e-12 * np.linalg.norm(x), noise):
        return None
    return (x - x.mean()) / (centered_norm if norm == "centered" else np.linalg.norm(x))


def sparse_code(
    u: np.ndarray, matrix: np.ndarray, r: int
) -> tuple[np.ndarray, set[int]]:
    scores = np.einsum("i,ij->j", u, matrix)
    support = np.argsort(-scores, kind="stable")[:r]
    z = np.zeros_like(scores)
    z[support] = scores[support]
    return z, set(support)


def fit_atom(
    matrix: np.ndarray,
    start: np.ndarray,
    r: int,
    epsilon: float,
    max_steps: int | None = None,
    norm: str = "centered",
    codes: str = "last",
    noise: float = 0.0,
) -> Atom:
    u, steps = normalize(start, norm), []
    while u is not None:
        z, support = sparse_code(u, matrix, r)
        previous_u = u
        u = normalize(matrix @ z, norm, noise)
        if u is None:
            break
        steps.append(Step(np.linalg.norm(u - previous_u), z, support))
        converged = steps[-1].delta <= epsilon
        if converged or len(steps) == (max_steps or 10 * matrix.shape[1]):
            if codes == "refit":
                z, _ = sparse_code(u, matrix, r)
            status = "converged" if converged else "max_iter"
            return Atom(u, z, matrix - np.outer(u, z), status, steps)
    return Atom(
        np.zeros(len(matrix)), np.zeros(matrix.shape[1]), matrix, "degenerate", steps
    )


def factorize(
    matrix: np.ndarray, starts: Iterable[np.ndarray], r: int, epsilon: float, **options
) -> list[Atom]:
    atoms = []
    noise_floor = 1e-24 * np.vdot(matrix, matrix)
    for start in starts:
        atoms.append(fit_atom(matrix, start, r, epsilon, noise=noise_floor, **options))
        matrix = atoms[-1].residual
    return atoms


def follow_codes(
    matrix: np.ndarray, codes: Iterable[np.ndarray], r: int, epsilon: float
):
    """Like `factorize`, but initialize each atom with the product of the residual and a code."""
    atoms, matrix_norm = [], np.linalg.norm(matrix)
    for code in codes:
        start = matrix @ code
        is_noise = (
            normalize(start, noise=1e-12 * matrix_norm * np.linalg.norm(code)) is None
        )
        atoms.append(
            fit_atom(
                matrix, start * (not is_noise), r, epsilon, noise=1e-24 * matrix_norm**2
            )
        )
        matrix = atoms[-1].residual
    return atoms
