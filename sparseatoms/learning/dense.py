"""NumPy routines that run inside tasks on arrays of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparseatoms.functions.arrays import double_array
from sparseatoms.learning.settings import CONVERGED, DEGENERATE, MAX_ITER, ROUNDING
from sparseatoms.plans.arrow import matrix_to_lists
from sparseatoms.plans.blocks import DENSE_CELLS, Block, Blocks
from sparseatoms.plans.selection import SelectionRequest, compute_local_cutoff

ABSENT_SCHEMA = "line_id bigint, other_id bigint, fitted double"
SPLIT_SCHEMA = f"{ABSENT_SCHEMA}, residual double"
STORED_SCHEMA = "line_id bigint, other_id bigint, value double, of_line array<double>, of_other array<double>"

# Builds cell records from a block, its line factors, and the factors and ids of the other axis.
CellRecords = Callable[
    [Block, np.ndarray, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]
]


class SmallFit(NamedTuple):
    atom: np.ndarray
    code: np.ndarray
    steps: int
    delta: float | None
    status: str


def largest(scores: np.ndarray, request: SelectionRequest) -> np.ndarray:
    """Return a boolean mask of the top scores selected by `request`."""
    indices = np.arange(len(scores))
    return compute_local_cutoff(scores, indices, request).keeps(scores, indices)


def fit_small(
    matrix: np.ndarray,
    start: np.ndarray,
    r: int,
    epsilon: float,
    max_steps: int,
    original_norm: float,
) -> SmallFit:
    """Fit one atom to a task-local matrix. `original_norm` is its norm before any deflation."""
    request = SelectionRequest(r, original_norm / math.sqrt(matrix.shape[1]))
    noise_floor = ROUNDING * original_norm
    atom = _center_and_normalize(start)
    steps = 0
    delta = None
    while atom is not None:
        scores = atom @ matrix
        code = np.where(largest(scores, request), scores, 0.0)
        previous = atom
        atom = (
            _center_and_normalize(matrix @ code) if _norm(code) > noise_floor else None
        )
        if atom is not None:
            steps, delta = steps + 1, _norm(atom - previous)
            if delta <= epsilon or steps == max_steps:
                status = CONVERGED if delta <= epsilon else MAX_ITER
                return SmallFit(atom, code, steps, delta, status)
    n_rows, n_cols = matrix.shape
    return SmallFit(np.zeros(n_rows), np.zeros(n_cols), steps, delta, DEGENERATE)


def iter_fitted_and_residuals(
    block: Block, line_factors: np.ndarray, other_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, fitted values and residuals of a block's lines in dense slices.

    Both factors have one row per atom. The product avoids BLAS, whose rounding depends on a
    line's position within the slice.
    """
    for lines, dense in block.dense_slices(other_factors.shape[1]):
        fitted = np.einsum("ki,kj->ij", line_factors[:, lines], other_factors)
        yield block.ids[lines], fitted, dense - fitted


def split_cells(
    block: Block,
    line_factors: np.ndarray,
    other_factors: np.ndarray,
    other_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Flatten the output of `iter_fitted_and_residuals` into one record per cell."""
    for ids, fitted, residual in iter_fitted_and_residuals(
        block, line_factors, other_factors
    ):
        yield pa.record_batch(
            {
                "line_id": np.repeat(ids, len(other_ids)),
                "other_id": np.tile(other_ids, len(ids)),
                "fitted": fitted.ravel(),
                "residual": residual.ravel(),
            }
        )


def absent_records(
    block: Block,
    line_factors: np.ndarray,
    other_factors: np.ndarray,
    other_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit a record with the fitted value of each cell that the block does not store."""
    mask_block = block._replace(values=np.ones_like(block.values))
    for lines, is_stored in mask_block.dense_slices(len(other_ids)):
        line_idx, other_idx = np.nonzero(is_stored == 0)
        fitted = np.einsum(
            "kc,kc->c", line_factors[:, lines][:, line_idx], other_factors[:, other_idx]
        )
        ids = {"line_id": block.ids[lines][line_idx], "other_id": other_ids[other_idx]}
        yield pa.record_batch(ids | {"fitted": fitted})


def stored_records(
    block: Block,
    line_factors: np.ndarray,
    other_factors: np.ndarray,
    other_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit one record per stored cell, with the matching entries of both factors."""
    line_indices = np.repeat(np.arange(len(block.ids)), block.sizes)
    batch_size = max(DENSE_CELLS // len(line_factors), 1)
    for offset in range(0, len(line_indices), batch_size):
        cells = slice(offset, offset + batch_size)
        line_idx = line_indices[cells]
        other_idx = block.positions[cells]
        value = block.values[cells]
        yield pa.record_batch(
            {
                "line_id": block.ids[line_idx],
                "other_id": other_ids[other_idx],
                "value": value,
                "of_line": matrix_to_lists(line_factors.T[line_idx]),
                "of_other": matrix_to_lists(other_factors.T[other_idx]),
            }
        )


def subtract_outer_product(
    block: Block, line_vector: np.ndarray, other_vector: np.ndarray
) -> Iterator[Block]:
    """Subtract the outer product of two vectors from the block, yielding dense blocks."""
    for lines, dense in block.dense_slices(len(other_vector)):
        dense -= np.outer(line_vector[lines], other_vector)
        yield Block.of_matrix(block.ids[lines], dense, block.extras[lines])


def gram_matrix(
    df: DataFrame, n_vectors: int, entries_expr: str = "entries"
) -> np.ndarray:
    """Compute the Gram matrix of vectors stored in an array column, one per array position."""
    lines = df.selectExpr(
        "idx", f"{entries_expr} AS vals", f"{double_array()} AS extras"
    )

    def compute_partial_gram(block: Block) -> list[np.ndarray]:
        vectors = block.values.reshape(-1, n_vectors)
        return [vectors.T @ vectors]

    zero = [np.zeros((n_vectors, n_vectors))]
    return Blocks.of_dense(lines, n_vectors).aggregate(zero, compute_partial_gram)[0]


def axis_records(
    ids: np.ndarray, sum_squares: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch for a row or column table. `entries` has one row per id."""
    return pa.record_batch(
        {"idx": ids, "sum_squares": sum_squares, "entries": matrix_to_lists(entries)}
    )


def subtract_mean(vector: np.ndarray) -> np.ndarray:
    """Centre a vector twice, as large column means would amplify the first pass's rounding error."""
    centered = vector - vector.sum() / len(vector)
    return centered - centered.sum() / len(vector)


def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis. Avoids BLAS, whose threads spin between steps."""
    return np.einsum("...i,...i->...", left, right)


def stack(vectors: list[np.ndarray], length: int) -> np.ndarray:
    """Stack zero or more vectors as the rows of a matrix."""
    return np.array(vectors, dtype=float).reshape(len(vectors), length)


def _norm(vector: np.ndarray) -> float:
    return math.sqrt(vector @ vector)


def _center_and_normalize(vector: np.ndarray) -> np.ndarray | None:
    centered = subtract_mean(vector)
    norm = _norm(centered)
    return centered / norm if norm > ROUNDING * _norm(vector) else None
