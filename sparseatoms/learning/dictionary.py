"""Dictionary learning and the output tables of a fitted dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparseatoms.functions.arrays import array_literal
from sparseatoms.learning.fit import OUTCOME_SCHEMA, Fit, fit_atoms_sequentially
from sparseatoms.learning.layout import Layout, FactorPair
from sparseatoms.learning.prepare import prepare_matrix
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import VectorSource, random_starts
from sparseatoms.plans.arrow import report_table
from sparseatoms.sources.tables import save_tables


@dataclass(frozen=True)
class Dictionary:
    """Fitted atoms and their codes. Output tables are computed lazily where the matrix is stored.

    The `atom` column holds each fit's zero-based index, or its name if `names` is set.
    """

    matrix: Layout
    fits: Sequence[Fit]
    names: Sequence[int] | None = None

    @property
    def pairs(self) -> list[FactorPair]:
        return [FactorPair(fit.atom, fit.code) for fit in self.fits]

    def atoms(self) -> DataFrame:
        """Return D as (`atom`, `idx`, `value`), with an entry for every row."""
        return self._by_atom(self.matrix.row_table([fit.atom for fit in self.fits]))

    def codes(self) -> DataFrame:
        """Return Z as (`atom`, `idx`, `value`), with an entry for every column, including zeros."""
        return self._by_atom(self.matrix.column_table([fit.code for fit in self.fits]))

    def factors(self) -> DataFrame:
        """Return the union of `atoms` and `codes`."""
        return stack_factors(self.atoms(), self.codes())

    def reconstruction(self) -> DataFrame:
        """Return the `fitted` and `residual` values of every cell, including unstored cells."""
        return self.matrix.cell_table(self.pairs)

    def residual(self) -> DataFrame:
        """Return S - DᵀZ as a dense cell table."""
        return self.reconstruction().selectExpr("row_id", "col_id", "residual AS value")

    def summary(self) -> DataFrame:
        """Return each fit's convergence metrics and residual sum of squares."""
        names = range(len(self.fits)) if self.names is None else self.names
        rows = [
            (name, *fit.outcome) for name, fit in zip(names, self.fits, strict=True)
        ]
        name_type = "int" if self.names is None else "bigint"
        return report_table(
            self.matrix.spark, rows, f"atom {name_type}, {OUTCOME_SCHEMA}"
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "atoms": self.atoms(),
            "codes": self.codes(),
            "summary": self.summary().coalesce(1),
        }

    def save(self, path: str, with_residual: bool = False) -> dict[str, DataFrame]:
        """Write the `atoms`, `codes`, `summary` and optionally `residual` tables under `path`."""
        residual = {"residual": self.residual()} if with_residual else {}
        return save_tables(path, **self.tables(), **residual)

    def _by_atom(self, df: DataFrame) -> DataFrame:
        name_expr = (
            "atom"
            if self.names is None
            else f"{array_literal(self.names, 'bigint')}[atom]"
        )
        return df.selectExpr("idx", "posexplode(entries) AS (atom, value)").selectExpr(
            f"{name_expr} AS atom", "idx", "nanvl(value, 0D) + 0D AS value"
        )


def learn_dictionary(
    matrix: DataFrame,
    n_atoms: int,
    settings: FitSettings,
    seed: int | None = None,
    starts: VectorSource | None = None,
    n_cols: int | None = None,
) -> Dictionary:
    """Learn `n_atoms` atoms sequentially, so that S ≈ DᵀZ with sparse Z.

    `matrix` holds cells, or rows if it has a `vals` column; see `prepare_rows` for `n_cols`.
    Atoms are initialized from `starts` if given, otherwise randomly (reproducible with `seed`).
    """
    if n_atoms < 1:
        raise ValueError(f"n_atoms must be at least 1, not {n_atoms}")
    if starts is None:
        starts = random_starts(range(n_atoms), seed)
    elif len(starts) != n_atoms:
        raise ValueError(f"{n_atoms} atoms need as many starts, not {len(starts)}")
    with prepare_matrix(matrix, [starts], n_cols=n_cols) as prepared:
        return Dictionary(
            prepared, list(fit_atoms_sequentially(prepared, settings, prepared.starts))
        )


def stack_factors(atoms: DataFrame, codes: DataFrame) -> DataFrame:
    """Union both factors, adding a `factor` column: "D" for atoms and "Z" for codes."""
    labelled_atoms = atoms.selectExpr("'D' AS factor", "*")
    return labelled_atoms.unionByName(codes.selectExpr("'Z' AS factor", "*"))
