"""Row-partitioned layout for matrices with any number of rows and a bounded column count.

Let A be the start vectors concatenated with the columns of S, all centred. Every atom equals A @ a
for some small weight vector a, so atoms are never stored or shuffled. Each is represented by a and
A^T A @ a, which are enough to compute u^T S and all dot products. The only distributed operation
left is multiplication by A^T A:

* In general this takes one pass over the rows, so each iteration costs one pass.
* For a narrow matrix, a single pass computes the R factor of A = QR (Demmel, Grigori, Hoemmen and
  Langou's tall-skinny QR). Since A^T A = R^T R, no iteration for any atom rereads the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparseatoms.learning.dense import (
    ABSENT_SCHEMA,
    SPLIT_SCHEMA,
    STORED_SCHEMA,
    CellRecords,
    absent_records,
    axis_records,
    dot,
    largest,
    subtract_outer_product,
    iter_fitted_and_residuals,
    split_cells,
    stack,
    stored_records,
)
from sparseatoms.learning.layout import (
    AXIS_SCHEMA,
    CenteredVector,
    EncodingRequest,
    ExpansionRequest,
    Layout,
    FactorPair,
)
from sparseatoms.plans.arrow import matrix_to_lists, create_model_df
from sparseatoms.plans.blocks import Arrays, Block, Blocks

# Row indices of the two-row array that represents a vector. The representation is linear, so it
# can be added and scaled like the vector itself.
WEIGHTS, PRODUCTS = 0, 1


class RowSummary(NamedTuple):
    """Statistics computed in one pass over the rows. Summaries of disjoint rows merge exactly.

    With H as the start vectors, `cross` is H^T S for centred H. `triangle` is the R factor of
    [1 H S], or of just [1 H] if the matrix is not narrow.
    """

    n_rows: np.ndarray
    column_sums: np.ndarray
    column_squares: np.ndarray
    start_means: np.ndarray
    cross: np.ndarray
    triangle: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The start vector means, followed by the column means."""
        return np.append(self.start_means, self.column_sums / max(self.n_rows, 1))


class ShortCode(NamedTuple):
    values: np.ndarray
    kept: np.ndarray
    norm: float


def summary_of(block: Block, n_cols: int, narrow: bool) -> RowSummary:
    """Summarize a block of rows whose extras are the start vectors.

    Values are shifted by a block-local reference, so large offsets and long sums of constants do
    not introduce rounding errors that could be mistaken for signal.
    """
    starts = np.ascontiguousarray(block.extras.T)
    means = starts.mean(axis=1)
    size = 1 + len(starts) + (n_cols if narrow else 0)
    r_factor = np.zeros((size, size))
    if narrow:
        for row_slice, dense in block.dense_slices(n_cols):
            r_factor = _update_r_factor(
                r_factor, np.hstack([block.extras[row_slice], dense])
            )
    else:
        r_factor = _update_r_factor(r_factor, block.extras)
    return RowSummary(
        np.array(len(block.ids)),
        np.bincount(block.positions, block.values, n_cols),
        block.position_squares(n_cols),
        means,
        stack(
            [block.weighted_sum(start, n_cols) for start in starts - means[:, None]],
            n_cols,
        ),
        r_factor,
    )


def summarize(blocks: Blocks, n_cols: int, n_starts: int, narrow: bool) -> RowSummary:
    """Aggregate all blocks into a single `RowSummary` in one pass."""
    size = 1 + n_starts + (n_cols if narrow else 0)
    shapes = [n_cols, n_cols, n_starts, (n_starts, n_cols), (size, size)]
    zero = RowSummary(np.array(0), *map(np.zeros, shapes))
    summarize_block = partial(summary_of, n_cols=n_cols, narrow=narrow)
    return RowSummary(*blocks.aggregate(zero, summarize_block, merge_summaries))


def merge_summaries(first: Arrays, second: Arrays) -> RowSummary:
    """Merge two summaries, using Chan, Golub and LeVeque's variance update for centred products."""
    left = RowSummary(*first)
    right = RowSummary(*second)
    n_rows = left.n_rows + right.n_rows
    left_weight, right_weight = np.array([left.n_rows, right.n_rows]) / max(n_rows, 1)
    mean_delta = right.start_means - left.start_means
    sum_delta = left_weight * right.column_sums - right_weight * left.column_sums
    return RowSummary(
        n_rows,
        left.column_sums + right.column_sums,
        left.column_squares + right.column_squares,
        left.start_means + right_weight * mean_delta,
        left.cross + right.cross + np.outer(mean_delta, sum_delta),
        _merge_r_factors(left.triangle, right.triangle),
    )


class RowModel:
    """Fits atoms using only the summary of a narrow matrix. Small enough to run inside a task."""

    def __init__(self, summary: RowSummary, given_codes: Sequence[np.ndarray] = ()):
        self.n_rows = int(summary.n_rows)
        self.n_cols = len(summary.column_sums)
        self.sum_squares = float(summary.column_squares.sum())
        self.given_codes = [
            _build_short_code(values, np.ones(self.n_cols, bool))
            for values in given_codes
        ]
        self.empty_code = _build_short_code(
            np.zeros(self.n_cols), np.zeros(self.n_cols, bool)
        )

        self._n_starts = n_starts = len(summary.start_means)
        self._means = summary.means
        # The first column of Q is constant, so the rest of R describes the centred columns.
        self._triangle = summary.triangle[1:, 1:]
        centered_starts = self._triangle[:, :n_starts]
        self._start_products = np.hstack(
            [centered_starts.T @ centered_starts, summary.cross]
        )
        unit_weights = np.eye(*self._start_products.shape)
        self.starts = _centered(unit_weights, self._start_products, summary.start_means)

    def encode(self, requests: Sequence[EncodingRequest]) -> list[ShortCode]:
        codes = []
        for request in requests:
            scores = request.atom[PRODUCTS, self._n_starts :].copy()
            for pair in request.removed:
                scores -= (
                    dot(pair.atom[WEIGHTS], request.atom[PRODUCTS]) * pair.code.values
                )
            codes.append(_build_short_code(scores, largest(scores, request.wanted)))
        return codes

    def expand(self, requests: Sequence[ExpansionRequest]) -> list[CenteredVector]:
        weights = np.zeros((len(requests), len(self._means)))
        weights[:, self._n_starts :] = self._stacked(
            [request.code for request in requests]
        )
        means = dot(weights, self._means)
        for row, (code, removed) in zip(weights, requests, strict=True):
            for pair in removed:
                row -= dot(pair.code.values, code.values) * pair.atom[WEIGHTS]
        return _centered(weights, self._products(weights), means)

    def gram(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        stacked = np.stack(vectors, axis=1)
        return dot(stacked[WEIGHTS, :, None], stacked[PRODUCTS])

    def recipes(self, vectors: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and offsets needed to evaluate the vectors.

        A vector's entry for a given row is dot([starts, values], weights) - offset.
        """
        weights = stack([vector[WEIGHTS] for vector in vectors], len(self._means))
        return weights, dot(weights, self._means)

    def _products(self, weights: np.ndarray) -> np.ndarray:
        """Return A^T A @ a for each row a of `weights`.

        Computing R @ a first, rather than forming A^T A, keeps small residuals accurate.
        """
        return weights @ self._triangle.T @ self._triangle

    def _stacked(self, codes: Sequence[ShortCode]) -> np.ndarray:
        return stack([code.values for code in codes], self.n_cols)


class RowLayout(RowModel, Layout):
    def __init__(
        self,
        blocks: Blocks,
        col_ids: np.ndarray,
        summary: RowSummary,
        given_codes: Sequence[np.ndarray] = (),
    ):
        super().__init__(summary, given_codes)
        self.spark = blocks.frame.sparkSession
        self._blocks = blocks
        self._col_ids = col_ids
        self._column_squares = summary.column_squares

    def row_table(self, vectors: Sequence[np.ndarray]) -> DataFrame:
        blocks, evaluate = self._scan([vector[WEIGHTS] for vector in vectors])

        def to_batches(block: Block) -> Iterator[pa.RecordBatch]:
            yield axis_records(block.ids, block.line_squares(), evaluate(block).T)

        return blocks.transform(to_batches, AXIS_SCHEMA)

    def column_table(self, codes: Sequence[ShortCode]) -> DataFrame:
        entries = stack(
            [np.where(code.kept, code.values, np.nan) for code in codes], self.n_cols
        )
        records = axis_records(self._col_ids, self._column_squares, entries.T)
        return create_model_df(self.spark, records)

    def stored_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        cells = self._by_cell(pairs, stored_records, STORED_SCHEMA)
        return cells.toDF("row_id", "col_id", "value", "atoms", "codes")

    def cell_table(self, pairs: Sequence[FactorPair]) -> DataFrame:
        cells = self._by_cell(pairs, split_cells, SPLIT_SCHEMA)
        return cells.toDF("row_id", "col_id", "fitted", "residual")

    def absent_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        cells = self._by_cell(pairs, absent_records, ABSENT_SCHEMA)
        return cells.toDF("row_id", "col_id", "fitted")

    def residual_rows(self, pairs: Sequence[FactorPair]) -> DataFrame:
        blocks, evaluate = self._scan([pair.atom[WEIGHTS] for pair in pairs])
        codes = self._stacked([pair.code for pair in pairs])

        def to_batches(block: Block) -> Iterator[pa.RecordBatch]:
            for ids, _, residual in iter_fitted_and_residuals(
                block, evaluate(block), codes
            ):
                yield pa.record_batch(
                    {"row_id": ids, "vals": matrix_to_lists(residual)}
                )

        return blocks.transform(to_batches, "row_id bigint, vals array<double>")

    def subtracted(self, pair: FactorPair, folder: str | None = None) -> RowLayout:
        (_, evaluate), code = self._scan([pair.atom[WEIGHTS]]), pair.code.values
        blocks = self._blocks.stored(
            lambda block: subtract_outer_product(block, evaluate(block)[0], code)
        )
        narrow = len(self._triangle) == len(self._means)
        summary = summarize(blocks, self.n_cols, self._n_starts, narrow)
        return RowLayout(
            blocks, self._col_ids, summary, [z.values for z in self.given_codes]
        )

    def close(self) -> None:
        self._blocks.release()

    def _products(self, weights: np.ndarray) -> np.ndarray:
        if len(self._triangle) == len(self._means):
            return super()._products(weights)
        blocks, evaluate = self._scan(list(weights))
        n_cols = self.n_cols
        n_skipped = 0 if blocks is self._blocks else self._n_starts

        def compute_partials(block: Block) -> Arrays:
            vectors = evaluate(block)
            column_products = stack(
                [block.weighted_sum(vector, n_cols) for vector in vectors], n_cols
            )
            return [
                np.hstack([vectors @ block.extras, column_products]),
                vectors.sum(axis=1),
            ]

        zero = [np.zeros_like(weights[:, n_skipped:]), np.zeros(len(weights))]
        products, sums = blocks.aggregate(zero, compute_partials)
        skipped_start_products = dot(weights[:, None], self._start_products[:n_skipped])
        return np.hstack(
            [skipped_start_products, products - np.outer(sums, self._means[n_skipped:])]
        )

    def _scan(
        self, weights: list[np.ndarray]
    ) -> tuple[Blocks, Callable[[Block], np.ndarray]]:
        """Return the blocks to scan and a function that evaluates each A @ a on one block.

        After its first iteration an atom depends only on the matrix columns, so most scans skip
        the start vectors.
        """
        stacked = stack(weights, len(self._means))
        offsets = dot(stacked, self._means)
        blocks, (start_weights, column_weights) = self._blocks, np.hsplit(
            stacked, [self._n_starts]
        )
        if not start_weights.any():
            blocks, start_weights = blocks.without_extras, start_weights[:, :0]

        def evaluate(block: Block) -> np.ndarray:
            column_terms = stack(
                [block.times(row) for row in column_weights], len(block.ids)
            )
            start_terms = start_weights @ block.extras.T[: start_weights.shape[1]]
            return column_terms + start_terms - offsets[:, None]

        return blocks, evaluate

    def _by_cell(
        self, pairs: Sequence[FactorPair], build_records: CellRecords, schema: str
    ) -> DataFrame:
        blocks, evaluate = self._scan([pair.atom[WEIGHTS] for pair in pairs])
        codes = self._stacked([pair.code for pair in pairs])
        col_ids = self._col_ids
        return blocks.transform(
            lambda block: build_records(block, evaluate(block), codes, col_ids), schema
        )


def _build_short_code(scores: np.ndarray, mask: np.ndarray) -> ShortCode:
    values = np.where(mask, scores, 0.0)
    return ShortCode(values, mask, math.sqrt(dot(values, values)))


def _centered(
    weights: np.ndarray, products: np.ndarray, means: np.ndarray
) -> list[CenteredVector]:
    return [
        CenteredVector(
            np.array([a, product]), float(mean), math.sqrt(max(dot(a, product), 0.0))
        )
        for a, product, mean in zip(weights, products, means, strict=True)
    ]


def _update_r_factor(r_factor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the R factor updated with `rows`, after prepending a column of ones to them."""
    batch_r_factor = np.linalg.qr(
        np.column_stack([np.ones(len(rows)), rows - rows[0]]), mode="r"
    )
    batch_r_factor[0, 1:] += batch_r_factor[0, 0] * rows[0]
    return _merge_r_factors(r_factor, batch_r_factor)


def _merge_r_factors(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([upper, lower]), mode="r")
