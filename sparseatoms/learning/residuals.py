"""Reconstruction error per row and column, including absent cells without materializing them.

The computation avoids catastrophic cancellation between large sums, so it stays accurate for a
near-perfect fit. For stored cells, the residual is squared directly. For the absent cells of a row
or column with weights w, the squared error is w^T * G * w, where G is the Gram matrix of the other
axis's factors restricted to those cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparseatoms.functions.arrays import array_literal, dot, double_array
from sparseatoms.functions.numbers import double_literal
from sparseatoms.learning.dictionary import Dictionary

# Products of unit-vector entries sum exactly when rounded to multiples of 1/GRID.
GRID = f"{2**50}D"


def row_errors(learned: Dictionary) -> DataFrame:
    """Return the input and residual sums of squares (`input_ss`, `residual_ss`) per `row_id`."""
    cells = learned.matrix.stored_cells(learned.pairs)
    cells = cells.selectExpr("row_id", "value", "atoms AS weights", "codes AS entries")
    codes = [fit.code for fit in learned.fits]
    return _compute_errors(
        cells, learned.matrix.column_table(codes), [code.norm for code in codes]
    )


def column_errors(learned: Dictionary) -> DataFrame:
    """Return the input and residual sums of squares (`input_ss`, `residual_ss`) per `col_id`."""
    cells = learned.matrix.stored_cells(learned.pairs)
    cells = cells.selectExpr("col_id", "value", "codes AS weights", "atoms AS entries")
    atoms = learned.matrix.row_table([fit.atom for fit in learned.fits])
    return _compute_errors(cells, atoms, [fit.atom_norm for fit in learned.fits])


def _compute_errors(
    cells: DataFrame, other_axis: DataFrame, norms: Sequence[float]
) -> DataFrame:
    """Compute `input_ss` and `residual_ss`, grouped by the first column of `cells`.

    G is the sum over all cells minus the sum over stored cells. Each sum is split into a rounded
    part and a remainder to preserve precision.
    """
    sum_exprs, coefficients = [], []
    for a, b in combinations_with_replacement(range(len(norms)), 2):
        scale = double_literal(norms[a] * norms[b] or 1)
        product = f"nanvl(entries[{a}] * entries[{b}], 0D) / {scale}"
        rounded = f"rint({product} * {GRID}) / {GRID}"
        sum_exprs += [
            f"coalesce(sum({rounded}), 0D)",
            f"coalesce(sum({product} - {rounded}), 0D)",
        ]
        coefficients += [
            f"{1 if a == b else 2} * {scale} * weight_{a} * weight_{b}"
        ] * 2
    axis_length, totals = other_axis.selectExpr(
        "count(*)", double_array(sum_exprs)
    ).first()

    key = cells.columns[0]
    atom_ids = range(len(norms))
    residual = (
        f"(value - ({' + '.join(f'weights[{k}] * entries[{k}]' for k in atom_ids)}))"
    )
    stats_df = cells.groupBy(key).agg(
        expr("count(*) AS n_stored"),
        expr("sum(value * value) AS input_ss"),
        expr(f"sum({residual} * {residual}) AS stored_ss"),
        expr(f"{double_array(sum_exprs)} AS stored"),
        *(expr(f"first(weights[{k}]) AS weight_{k}") for k in atom_ids),
    )
    absent_gram = f"zip_with({array_literal(totals, 'double')}, stored, (total, own) -> total - own)"
    absent_ss = f"if(n_stored < {axis_length}, greatest({dot(absent_gram, double_array(coefficients))}, 0D), 0D)"
    return stats_df.selectExpr(
        key, "input_ss", f"stored_ss + {absent_ss} AS residual_ss"
    )
