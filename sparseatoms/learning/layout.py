"""The learner's interface to a matrix S, independent of how S is partitioned.

S is immutable. The residual after fitting some atoms is represented as S and their `removed` factor
pairs, so a product with the residual is a product with S plus a low-rank correction. This preserves
sparsity and keeps the lineage from growing with the number of iterations.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple, Protocol, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparseatoms.operators.vectors import assemble_dense
from sparseatoms.plans.selection import SelectionRequest

AXIS_SCHEMA = "idx bigint, sum_squares double, entries array<double>"


class Vector(Protocol):
    """A layout-specific handle to a centered vector with one entry per row. Arithmetic is lazy."""

    def __add__(self, other: Self) -> Self: ...

    def __mul__(self, factor: float) -> Self: ...


class Code(Protocol):
    """A layout-specific handle to a sparse vector with one entry per column."""

    norm: float


class CenteredVector(NamedTuple):
    """A mean-centered vector, with its original `mean` and its `norm` after centering."""

    vector: Vector
    mean: float
    norm: float


class FactorPair(NamedTuple):
    """An atom u and a code z, representing the rank-1 product u * z^T."""

    atom: Vector
    code: Code


class EncodingRequest(NamedTuple):
    """A request for the top `r` entries of u^T * (S - removed), ranked by signed value.

    Ties are broken by lowest column id. `scale` is the magnitude of the terms summed into an
    entry, which determines the tolerance for ties.
    """

    atom: Vector
    r: int
    removed: Sequence[FactorPair] = ()
    scale: float = 0.0

    @property
    def wanted(self) -> SelectionRequest:
        return SelectionRequest(self.r, self.scale)


class ExpansionRequest(NamedTuple):
    """A request for the matrix-vector product (S - removed) * z."""

    code: Code
    removed: Sequence[FactorPair] = ()


class Layout(ABC):
    """A matrix prepared for repeated multiplication. Batched requests share passes over the data.

    `starts` and `given_codes` are the vectors attached during preparation. Exiting a `with` block
    releases the cache; DataFrames that were already returned remain readable.
    """

    spark: SparkSession
    n_rows: int
    n_cols: int
    sum_squares: float
    starts: list[CenteredVector]
    given_codes: list[Code]
    empty_code: Code

    @abstractmethod
    def encode(self, requests: Sequence[EncodingRequest]) -> list[Code]: ...

    @abstractmethod
    def expand(self, requests: Sequence[ExpansionRequest]) -> list[CenteredVector]: ...

    @abstractmethod
    def gram(self, vectors: Sequence[Vector]) -> np.ndarray:
        """Return the Gram matrix of pairwise dot products."""

    @abstractmethod
    def row_table(self, vectors: Sequence[Vector]) -> DataFrame:
        """Return each row's `idx`, its `sum_squares` in S, and the vectors' `entries`."""

    @abstractmethod
    def column_table(self, codes: Sequence[Code]) -> DataFrame:
        """Return each column's `idx`, its `sum_squares` in S, and the codes' `entries`.

        An entry is NaN if its code does not select the column.
        """

    @abstractmethod
    def stored_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        """Return the stored cells of S with the matching entries of the factor pairs.

        The columns are `row_id`, `col_id`, `value`, `atoms` and `codes`.
        """

    @abstractmethod
    def cell_table(self, pairs: Sequence[FactorPair]) -> DataFrame:
        """Return the `fitted` sum of the pairs and the `residual` per `row_id` and `col_id`."""

    @abstractmethod
    def absent_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        """Return `row_id`, `col_id` and the `fitted` sum of the pairs for cells not stored in S."""

    def residual_rows(self, pairs: Sequence[FactorPair]) -> DataFrame:
        """Return S minus the factor pairs, as `row_id` and dense `vals`."""
        cells = self.cell_table(pairs).selectExpr(
            "row_id", "col_id AS idx", "residual AS value"
        )
        return assemble_dense(cells, ["row_id"])

    @abstractmethod
    def subtracted(self, pair: FactorPair, folder: str | None = None) -> Layout:
        """Return a new layout for the deflated matrix S - u * z^T, with the same attached vectors.

        The data may be stored in `folder`, which must be mounted on all executors. In that case
        the layout remains valid as long as the folder exists.
        """

    @abstractmethod
    def close(self) -> None: ...

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()


def linear_combination(vectors: Sequence[Vector], weights: Sequence[float]) -> Vector:
    """Return the weighted sum of one or more vectors."""
    first, *rest = (
        vector * float(w) for vector, w in zip(vectors, weights, strict=True)
    )
    return sum(rest, first)
