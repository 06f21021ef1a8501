"""Random initial vectors and caller-supplied vectors, attached to a matrix during preparation."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sparseatoms.functions.arrays import array_literal, dot, double_array
from sparseatoms.functions.draws import hash_uniform
from sparseatoms.operators.generate import with_java_draws
from sparseatoms.operators.vectors import filter_finite_records
from sparseatoms.plans.limits import PAGE_VECTORS


class VectorSource(Protocol):
    def __len__(self) -> int: ...

    def extend(self, df: DataFrame) -> DataFrame:
        """Append each vector's entry at `idx` to the `extras` array column."""


@dataclass(frozen=True)
class HashedStarts:
    """A uniform random initial vector per atom, determined only by the seed, atom and row id."""

    seed: int
    atoms: Sequence[int]

    def __len__(self) -> int:
        return len(self.atoms)

    def extend(self, df: DataFrame) -> DataFrame:
        random_expr = hash_uniform(self.seed, "atom", "idx")
        return _append_extras(
            df,
            f"transform({array_literal(self.atoms, 'bigint')}, atom -> {random_expr})",
        )


@dataclass(frozen=True)
class JavaStarts:
    """Initial vectors drawn from `java.util.Random(seed)`.

    Each atom uses `length` values, one per row id starting at 0.
    """

    seed: int
    atoms: Sequence[int]
    length: int

    def __len__(self) -> int:
        return len(self.atoms)

    def extend(self, df: DataFrame) -> DataFrame:
        offsets = [atom * self.length for atom in self.atoms]
        draws_df = with_java_draws(df, self.seed, "idx", self.length, offsets)
        return _append_extras(draws_df, "draws").drop("draws")


@dataclass(frozen=True)
class GivenVectors:
    """Vectors read from a table of `by`, `idx` and `value`, selected by the ids in `names`.

    Null and non-finite values are dropped, duplicates are summed, and entries whose `idx` is not
    in the matrix are ignored.
    """

    records: DataFrame
    by: str
    names: Sequence[int]

    def __len__(self) -> int:
        return len(self.names)

    def extend(self, df: DataFrame) -> DataFrame:
        sum_exprs = ", ".join(
            f"sum(if({self.by} = {vector_id:d}, value, 0D))" for vector_id in self.names
        )
        vectors_df = (
            filter_finite_records(self.records)
            .groupBy("idx")
            .agg(expr(f"array({sum_exprs}) AS _given"))
        )
        entries_expr = f"coalesce(_given, array_repeat(0D, {len(self)}))"
        return _append_extras(df.join(vectors_df, "idx", "left"), entries_expr).drop(
            "_given"
        )


@dataclass(frozen=True)
class RowProducts:
    """The product S * z, for a matrix stored as dense rows and a code held on the driver."""

    code: Sequence[float]

    def __len__(self) -> int:
        return 1

    def extend(self, df: DataFrame) -> DataFrame:
        return _append_extras(
            df, f"array({dot('vals', array_literal(self.code, 'double'))})"
        )


def paginate_vectors(records: DataFrame, id_col: str) -> Iterator[GivenVectors]:
    """Yield pages of the vectors that have at least one finite value, ordered by id.

    If there are no such vectors, yield a single empty page.
    """
    page_size = PAGE_VECTORS.of(records.sparkSession)
    remaining_df = valid_df = filter_finite_records(records).dropna(subset=id_col)
    while True:
        ids_df = (
            remaining_df.select(id_col).distinct().orderBy(id_col).limit(page_size + 1)
        )
        ids = ids_df.toArrow()[id_col].to_pylist()
        if len(ids) <= page_size:
            yield GivenVectors(remaining_df, id_col, ids)
            return
        yield GivenVectors(
            remaining_df.where(col(id_col) < ids[page_size]), id_col, ids[:page_size]
        )
        remaining_df = valid_df.where(col(id_col) >= ids[page_size])


def random_starts(
    atoms: Sequence[int],
    seed: int | None = None,
    rng: str = "md5",
    length: int | None = None,
) -> VectorSource:
    """Create random initial vectors using `rng`: "md5", or "java", which requires `length`."""
    seed = generate_seed() if seed is None else seed
    if rng == "md5":
        return HashedStarts(seed, atoms)
    if rng == "java" and length is not None:
        return JavaStarts(seed, atoms, length)
    raise ValueError(f"rng must be 'md5', or 'java' with a length, not {rng!r}")


def generate_seed() -> int:
    return secrets.randbits(48)


def attach_vectors(df: DataFrame, sources: Sequence[VectorSource]) -> DataFrame:
    """Add an `extras` array column containing each vector's entry at the row's unique `idx`."""
    df = df.selectExpr("*", f"{double_array()} AS extras")
    for source in filter(len, sources):
        df = source.extend(df)
    return df


def count_vectors(sources: Sequence[VectorSource]) -> int:
    return sum(map(len, sources))


def _append_extras(df: DataFrame, entries_expr: str) -> DataFrame:
    return df.withColumn("extras", expr(f"concat(extras, {entries_expr})"))
