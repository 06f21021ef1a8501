"""A factorization that checkpoints each completed atom and can resume after an interruption."""

from __future__ import annotations

import math
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import (
    OUTCOME_SCHEMA,
    Outcome,
    Residual,
    fit_atoms_sequentially,
)
from sparseatoms.learning.layout import Layout, FactorPair
from sparseatoms.learning.prepare import prepare_matrix
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import GivenVectors, HashedStarts
from sparseatoms.plans.arrow import report_table
from sparseatoms.sources.folders import Version, VersionStore
from sparseatoms.sources.tables import save_tables

VECTORS_SCHEMA = "atom bigint, idx bigint, value double"


class ChangedInputError(ValueError):
    """Raised when the parameters or matrix differ from those used to learn the saved atoms."""


class ResumableFactorization:
    """A factorization that commits each completed atom and its code to a directory under `path`.

    The residual (the matrix minus the saved atoms) is not stored. A resumed run accounts for it
    without materializing it, so this works for both sparse and dense matrices.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def run(
        self,
        matrix: DataFrame,
        n_atoms: int,
        settings: FitSettings,
        seed: int,
        stop_after: int | None = None,
    ) -> None:
        """Learn the remaining atoms, up to and including index `stop_after` if it is set."""
        parameters = {"n_atoms": n_atoms, "seed": seed, **asdict(settings)}
        versions = self._finished()
        last_metadata = versions[-1].notes if versions else None
        if last_metadata and last_metadata["parameters"] != parameters:
            raise ChangedInputError(
                f"cannot continue {last_metadata['parameters']} with {parameters}"
            )
        completed = range(len(versions))
        pending = range(
            len(completed),
            n_atoms if stop_after is None else min(stop_after + 1, n_atoms),
        )
        if not pending:
            return

        starts = [
            GivenVectors(self.atoms(), "atom", completed),
            HashedStarts(seed, pending),
        ]
        with prepare_matrix(
            matrix, starts, [GivenVectors(self.codes(), "atom", completed)]
        ) as prepared:
            residual = (
                _restore_residual(prepared, last_metadata) if last_metadata else None
            )
            fits = fit_atoms_sequentially(
                prepared, settings, prepared.starts[len(completed) :], residual
            )
            for atom, fit in zip(pending, fits, strict=True):
                model = Dictionary(prepared, [fit], [atom])
                with self._versions.adding() as version:
                    save_tables(version.path, atoms=model.atoms(), codes=model.codes())
                    version.notes.update(
                        run=last_metadata["run"] + 1 if last_metadata else 1,
                        parameters=parameters,
                        shape=[prepared.n_rows, prepared.n_cols],
                        sum_squares=prepared.sum_squares,
                        outcome=fit.outcome._asdict(),
                    )

    def atoms(self) -> DataFrame:
        return self._read("atoms")

    def codes(self) -> DataFrame:
        return self._read("codes")

    def summary(self) -> DataFrame:
        """Return each completed `atom`, the 1-based `run` that learned it, and its fit metrics."""
        rows = [
            (version.number, version.notes["run"], *Outcome(**version.notes["outcome"]))
            for version in self._finished()
        ]
        return report_table(self.spark, rows, f"atom int, run int, {OUTCOME_SCHEMA}")

    def _finished(self) -> list[Version]:
        return list(self._versions.newest_first())[::-1]

    def _read(self, table: str) -> DataFrame:
        paths = [f"{version.path}/{table}" for version in self._finished()]
        if not paths:
            return report_table(self.spark, [], VECTORS_SCHEMA)
        return self.spark.read.schema(VECTORS_SCHEMA).parquet(*paths)


def _restore_residual(matrix: Layout, metadata: dict[str, Any]) -> Residual:
    """Rebuild the implicit residual of a matrix prepared with the saved atoms and codes."""
    sum_squares_matches = math.isclose(metadata["sum_squares"], matrix.sum_squares)
    if metadata["shape"] != [matrix.n_rows, matrix.n_cols] or not sum_squares_matches:
        raise ChangedInputError(
            "the matrix has changed since the saved atoms were learned"
        )
    pairs = (
        FactorPair(matrix.starts[k].vector, code)
        for k, code in enumerate(matrix.given_codes)
    )
    return Residual(
        tuple(pairs), metadata["outcome"]["residual_ss"], matrix.sum_squares
    )
