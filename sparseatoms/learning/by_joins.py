"""Join-based layout for matrices where both dimensions are too large to send to a task.

Atoms and codes are stored as columns of Parquet tables in the checkpoint directory, and each
product is a join followed by a grouped sum. The cells are cached twice, partitioned and sorted
once by row and once by column, with hot keys salted. The finished vectors of each axis are cached
the same way, in a single array column. Each iteration therefore shuffles only its own vectors and
partial sums, not the matrix or earlier atoms.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr

from sparseatoms.functions.arrays import array_literal, dot, double_array
from sparseatoms.functions.numbers import double_literal
from sparseatoms.learning.dense import gram_matrix
from sparseatoms.learning.layout import (
    CenteredVector,
    EncodingRequest,
    ExpansionRequest,
    Layout,
    FactorPair,
)
from sparseatoms.learning.starts import VectorSource, attach_vectors, count_vectors
from sparseatoms.operators.generate import expand_shared_index
from sparseatoms.operators.matrix import CELL_KEYS, deflate, outer_products
from sparseatoms.plans.joins import SaltedFacts, lookup_join
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import (
    checkpoint_with_size,
    checkpoint_with_metrics,
    scratch_folder,
)
from sparseatoms.plans.selection import KEEP_ALL, KEEP_NONE, Cutoff, select_largest
from sparseatoms.sources.folders import ScratchFolder


class VectorStats(NamedTuple):
    """Statistics collected while writing a vector.

    `overlaps` holds its dot products with the vectors that were finished at write time.
    """

    mean: float
    variance: float
    squares: float
    overlaps: list[float]


@dataclass(frozen=True, eq=False)
class Table:
    """A materialized table with one row per `idx` of an axis, plus vector stats by column name."""

    frame: DataFrame
    length: int = 0
    vectors: dict[str, VectorStats] = field(default_factory=dict)


class Term(NamedTuple):
    """A stored vector minus its mean."""

    table: Table
    name: str

    @property
    def measures(self) -> VectorStats:
        return self.table.vectors[self.name]


@dataclass(frozen=True, eq=False)
class TableVector:
    """A weighted sum of stored vectors."""

    weights: dict[Term, float]

    def __add__(self, other: TableVector) -> TableVector:
        summed_weights = {
            term: self.weights.get(term, 0.0) + w for term, w in other.weights.items()
        }
        return TableVector(self.weights | summed_weights)

    def __mul__(self, factor: float) -> TableVector:
        return TableVector(
            {term: weight * factor for term, weight in self.weights.items()}
        )

    @property
    def tables(self) -> list[Table]:
        return [term.table for term in self.weights]

    @property
    def entry(self) -> str:
        return " + ".join(
            f"{double_literal(weight)} * ({term.name} - {double_literal(term.measures.mean)})"
            for term, weight in self.weights.items()
        )


@dataclass(frozen=True, eq=False)
class TableCode:
    """The stored vector `name` thresholded at `cutoff`, with NaN at unselected positions."""

    table: Table
    name: str
    cutoff: Cutoff
    norm: float

    @property
    def tables(self) -> list[Table]:
        return [self.table]

    @property
    def entry(self) -> str:
        low, high, max_tied_idx = self.cutoff
        tie_condition = (
            f"{self.name} >= {double_literal(low)} AND idx <= {max_tied_idx}"
        )
        return f"if({self.name} > {double_literal(high)} OR ({tie_condition}), {self.name}, double('NaN'))"


StoredOperand = TableVector | TableCode

# A vector to multiply and the factor pairs to subtract from the matrix. Each pair lists the factor
# on the vector's axis first.
Product = tuple[StoredOperand, Sequence[tuple[StoredOperand, StoredOperand]]]


class Workspace:
    """Writes intermediate tables and deletes those that are no longer referenced."""

    def __init__(self, spark: SparkSession):
        self._folder = ScratchFolder(spark, scratch_folder(spark, "vectors"))
        self._in_use: weakref.WeakValueDictionary[str, Table] = (
            weakref.WeakValueDictionary()
        )
        self._numbers = count()

    def save(
        self,
        frame: DataFrame,
        vector_exprs: Sequence[str],
        *passthrough_cols: str,
        n_finished: int = 0,
    ) -> Table:
        """Write `idx`, `passthrough_cols` and the SQL `vector_exprs`, collecting vector stats."""
        self._folder.remove_created(except_for=set(self._in_use))
        vector_cols = {f"v{next(self._numbers)}": expr(sql) for sql in vector_exprs}
        aggregates = [
            f"struct(coalesce(avg({name}), 0D), coalesce(var_pop({name}), 0D),"
            f" coalesce(sum({name} * {name}), 0D), {_dot_products_expr(name, n_finished)}) AS {name}"
            for name in vector_cols
        ]
        observation = Observation()
        folder_name = self._folder.create("table")
        frame = frame.withColumns(vector_cols)
        observed_df = frame.observe(observation, F.count("*"), *map(expr, aggregates))
        output_df = observed_df.select("idx", *passthrough_cols, *vector_cols)
        path = self._folder.path_of(folder_name)
        output_df.write.parquet(path)
        row_count, *metrics = observation.get.values()
        stats = {
            name: VectorStats(*values)
            for name, values in zip(vector_cols, metrics, strict=True)
        }
        saved_df = frame.sparkSession.read.schema(output_df.schema).parquet(path)
        self._in_use[folder_name] = table = Table(saved_df, row_count, stats)
        return table


class Axis:
    """One matrix axis (rows or columns): the cells keyed by its `idx` and the vectors along it."""

    def __init__(
        self, cells: DataFrame, sources: Sequence[VectorSource], workspace: Workspace
    ):
        self.cells = SaltedFacts(cells, ["idx"]).keep_partitioned()
        sum_squares_df = cells.groupBy("idx").agg(
            expr("sum(value * value) AS sum_squares")
        )
        vector_exprs = [f"extras[{k}]" for k in range(count_vectors(sources))]
        self.attached = workspace.save(
            attach_vectors(sum_squares_df, sources), vector_exprs, "sum_squares"
        )
        self.slots: dict[StoredOperand, int] = {}
        self._workspace, self._returned = workspace, set()
        self._written = self.attached
        self._finished_sums = np.zeros(0)
        self.finished = _cache_for_join(
            self._written.frame.withColumn("finished", expr(double_array()))
        )

    def finish(self, vectors: Iterable[StoredOperand]) -> None:
        """Append the vectors to the `finished` array column, skipping any already present."""
        new_vectors = [
            vector for vector in dict.fromkeys(vectors) if vector not in self.slots
        ]
        if not new_vectors:
            return
        frame = self.entries(new_vectors, self.finished)
        frame = frame.withColumn("finished", concat("finished", "entries"))
        self.slots |= {
            vector: slot for slot, vector in enumerate(new_vectors, len(self.slots))
        }
        self._written = self._workspace.save(
            frame, ["1D"], "sum_squares", "finished", n_finished=len(self.slots)
        )
        [ones_stats] = self._written.vectors.values()
        self._finished_sums = np.array(ones_stats.overlaps)
        self.finished.frame.unpersist()
        self.finished = _cache_for_join(self._written.frame)

    def entries(
        self, vectors: Sequence[StoredOperand], *extra_tables: Table
    ) -> DataFrame:
        """Return the vectors as an `entries` array column, joined with `extra_tables` on `idx`."""
        entry_exprs = (
            f"finished[{self.slots[v]}]" if v in self.slots else v.entry
            for v in vectors
        )
        joined_df, *other_dfs = (
            table.frame
            for table in dict.fromkeys([*extra_tables, *self._tables_of(vectors)])
        )
        for other_df in other_dfs:
            joined_df = joined_df.join(
                other_df.drop("sum_squares").hint("merge"), "idx"
            )
        return joined_df.withColumn("entries", expr(double_array(entry_exprs)))

    def overlaps(self, vector: StoredOperand) -> np.ndarray:
        """Return the dot products of `vector` with the finished vectors.

        Atoms reuse the dot products collected at write time if those are still up to date.
        """
        if not self.slots:
            return np.zeros(0)
        terms = vector.weights if isinstance(vector, TableVector) else {}
        if terms and all(
            len(term.measures.overlaps) == len(self.slots) for term in terms
        ):
            return sum(
                weight
                * (term.measures.overlaps - term.measures.mean * self._finished_sums)
                for term, weight in terms.items()
            )
        selected_df = self.entries([vector], self.finished).where(
            "NOT isnan(entries[0])"
        )
        return np.array(
            selected_df.selectExpr(
                _dot_products_expr("entries[0]", len(self.slots))
            ).first()[0]
        )

    def table(self, vectors: Sequence[StoredOperand]) -> DataFrame:
        """Return the vectors as a DataFrame with one row per `idx`.

        The caller may evaluate it at any time, so its backing tables are excluded from cleanup.
        """
        self._returned.update([self._written, *self._tables_of(vectors)])
        return self.entries(vectors, self.finished).select(
            "idx", "sum_squares", "entries"
        )

    def release(self) -> None:
        self.cells.release()
        self.finished.frame.unpersist()

    def _tables_of(self, vectors: Iterable[StoredOperand]) -> list[Table]:
        tables_per_vector = (
            [self.finished] if vector in self.slots else vector.tables
            for vector in vectors
        )
        return [table for tables in tables_per_vector for table in tables]


class CellLayout(Layout):
    """Base layout for matrices with no small dimension. Joins the cells to build dense results."""

    _cells: DataFrame
    _sources: tuple[Sequence[VectorSource], Sequence[VectorSource]]

    def cell_table(self, pairs: Sequence[FactorPair]) -> DataFrame:
        rows = self.row_table([pair.atom for pair in pairs])
        columns = self.column_table([pair.code for pair in pairs])
        atoms = _to_long_format(rows)
        codes = _to_long_format(columns)
        all_cells = expand_shared_index(
            rows, columns.selectExpr("idx AS col_id"), ["col_id"]
        )
        return (
            self._cells.selectExpr("row_id", "col_id", "value", "0D AS fitted")
            .union(all_cells.selectExpr("idx", "col_id", "0D", "0D"))
            .union(
                outer_products(atoms, codes).selectExpr(
                    "row_id", "col_id", "0D", "value"
                )
            )
            .groupBy("row_id", "col_id")
            .agg(
                expr("sum(fitted) AS fitted"),
                expr("sum(value) - sum(fitted) AS residual"),
            )
        )

    def absent_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        all_cells = self.cell_table(pairs).drop("residual")
        return all_cells.join(self._cells, list(CELL_KEYS), "left_anti")

    def subtracted(self, pair: FactorPair, folder: str | None = None) -> JoinLayout:
        """Return a layout with the pair's outer product subtracted.

        Only columns with a nonzero code entry are updated and become dense.
        """
        atom = _to_long_format(self.row_table([pair.atom]))
        code = _to_long_format(self.column_table([pair.code])).where("value != 0")
        selected_col_ids = checkpoint_with_size(code.selectExpr("idx AS col_id"))
        affected_cells, unaffected_cells = (
            lookup_join(self._cells, selected_col_ids, ["col_id"], how)
            for how in ("left_semi", "left_anti")
        )
        return JoinLayout(
            deflate(affected_cells, atom, code).unionByName(unaffected_cells),
            *self._sources,
        )


class JoinLayout(CellLayout):
    def __init__(
        self,
        cells: DataFrame,
        starts: Sequence[VectorSource],
        codes: Sequence[VectorSource],
    ):
        """`cells` must have one record per cell and only finite values."""
        self.spark = cells.sparkSession
        self._sources = (starts, codes)
        self._workspace = Workspace(self.spark)
        cells, metrics = checkpoint_with_metrics(
            cells, squares="coalesce(sum(value * value), 0D)"
        )
        self._cells = cells
        self.sum_squares = metrics["squares"]
        cells_by_row = cells.selectExpr("row_id AS idx", "col_id AS other", "value")
        cells_by_column = cells.selectExpr("col_id AS idx", "row_id AS other", "value")
        self._rows = Axis(cells_by_row, starts, self._workspace)
        self._columns = Axis(cells_by_column, codes, self._workspace)

        rows = self._rows.attached
        columns = self._columns.attached
        self.n_rows = rows.length
        self.n_cols = columns.length
        self.starts = _centered(rows)
        self.empty_code = TableCode(columns, "0D", KEEP_NONE, 0.0)
        self.given_codes = [
            TableCode(columns, name, KEEP_ALL, math.sqrt(stats.squares))
            for name, stats in columns.vectors.items()
        ]

    def encode(self, requests: Sequence[EncodingRequest]) -> list[TableCode]:
        atoms = [(request.atom, request.removed) for request in requests]
        scores = self._multiply(atoms, self._rows, self._columns)
        selections = select_largest(
            scores.frame, [request.wanted for request in requests], self.n_cols
        )
        return [
            TableCode(scores, name, *selection)
            for name, selection in zip(scores.vectors, selections, strict=True)
        ]

    def expand(self, requests: Sequence[ExpansionRequest]) -> list[CenteredVector]:
        transposed = [
            (code, [(z, u) for u, z in removed]) for code, removed in requests
        ]
        return _centered(self._multiply(transposed, self._columns, self._rows))

    def gram(self, vectors: Sequence[TableVector]) -> np.ndarray:
        return gram_matrix(self._rows.entries(vectors), len(vectors))

    def row_table(self, vectors: Sequence[TableVector]) -> DataFrame:
        return self._rows.table(vectors)

    def column_table(self, codes: Sequence[TableCode]) -> DataFrame:
        return self._columns.table(codes)

    def stored_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        atoms = self.row_table([pair.atom for pair in pairs])
        atoms = atoms.selectExpr("idx AS row_id", "entries AS atoms")
        codes = self.column_table([pair.code for pair in pairs])
        codes = codes.selectExpr(
            "idx AS col_id", "transform(entries, x -> nanvl(x, 0D)) AS codes"
        )
        return lookup_join(
            lookup_join(self._cells, codes, ["col_id"]), atoms, ["row_id"]
        )

    def close(self) -> None:
        self._rows.release()
        self._columns.release()

    def _multiply(
        self, requests: Sequence[Product], input_axis: Axis, output_axis: Axis
    ) -> Table:
        """Multiply each vector by S minus its factor pairs, from `input_axis` to `output_axis`."""
        input_axis.finish(factor for _, pairs in requests for factor, _ in pairs)
        output_axis.finish(factor for _, pairs in requests for _, factor in pairs)
        indices = range(len(requests))
        weights_df = input_axis.entries([vector for vector, _ in requests]).selectExpr(
            "idx", *(f"nanvl(entries[{k}], 0D) AS weight_{k}" for k in indices)
        )
        terms_df = input_axis.cells.join(
            weights_df.where(" OR ".join(f"weight_{k} != 0" for k in indices))
        )
        sum_exprs = [expr(f"sum(value * weight_{k}) AS product_{k}") for k in indices]
        products_df = terms_df.groupBy(col("other").alias("idx")).agg(*sum_exprs)

        result_exprs = []
        for k, (vector, pairs) in enumerate(requests):
            result_exprs.append(f"coalesce(product_{k}, 0D)")
            if pairs:
                dot_products = input_axis.overlaps(vector)
                coefficients = np.zeros(len(output_axis.slots))
                for input_factor, output_factor in pairs:
                    coefficients[output_axis.slots[output_factor]] += dot_products[
                        input_axis.slots[input_factor]
                    ]
                finished_expr = "transform(finished, entry -> nanvl(entry, 0D))"
                result_exprs[
                    k
                ] += f" - {dot(finished_expr, array_literal(coefficients.tolist(), 'double'))}"
        joined_df = output_axis.finished.frame.join(
            products_df.hint("merge"), "idx", "left"
        )
        return self._workspace.save(
            joined_df, result_exprs, n_finished=len(output_axis.slots)
        )


def _to_long_format(axis_df: DataFrame) -> DataFrame:
    return axis_df.selectExpr("idx", "posexplode(entries) AS (atom, value)").where(
        "NOT isnan(value)"
    )


def _cache_for_join(frame: DataFrame) -> Table:
    """Cache the DataFrame, partitioned and sorted by the join key `idx`."""
    frame = frame.select("idx", "sum_squares", "finished")
    partitioned_df = frame.repartition(shuffle_partitions(frame.sparkSession), "idx")
    return Table(partitioned_df.sortWithinPartitions("idx").persist())


def _dot_products_expr(vector_expr: str, n_finished: int) -> str:
    sum_exprs = (
        f"coalesce(sum({vector_expr} * nanvl(finished[{k}], 0D)), 0D)"
        for k in range(n_finished)
    )
    return double_array(sum_exprs)


def _centered(table: Table) -> list[CenteredVector]:
    return [
        CenteredVector(
            TableVector({Term(table, name): 1.0}),
            mean,
            math.sqrt(table.length * variance),
        )
        for name, (mean, variance, *_) in table.vectors.items()
    ]
