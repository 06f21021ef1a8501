"""Linear algebra on matrices stored as cells in coordinate (COO) format.

Inputs may be raw records: null and non-finite values are dropped and duplicates are summed. The
IDs of the remaining records define the rows and columns. Joins with the cells are salted or
broadcast, and sums are pre-aggregated, so rows and columns may be arbitrarily skewed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from sparseatoms.functions.arrays import double_array
from sparseatoms.functions.numbers import is_finite
from sparseatoms.operators.generate import (
    LiteralVectorKeys,
    collect_literal_keys,
    expand_shared_index,
)
from sparseatoms.operators.ranking import top_r
from sparseatoms.operators.vectors import (
    filter_finite_records,
    sum_by_key,
    vector_norm,
    zero_fill,
)
from sparseatoms.plans.joins import lookup_join, many_to_many_join
from sparseatoms.plans.limits import GROUPED_RECORDS
from sparseatoms.plans.lineage import checkpoint_frame, checkpoint_with_size
from sparseatoms.plans.ordering import key_positions
from sparseatoms.plans.parallel import run_concurrently

CELL_KEYS = ("row_id", "col_id")

# HyperLogLog sketches with 2**15 registers count distinct IDs with a standard error of 0.6%.
SKETCH_BITS = 15


def explode_cells(rows: DataFrame) -> DataFrame:
    """Explode `vals` into a cell per finite element, zeros included, with its index as `col_id`."""
    keys = [name for name in rows.columns if name != "vals"]
    # With an inner explode, Spark adds a filter on the array that evaluates it a second time.
    elements = rows.selectExpr(*keys, "posexplode_outer(vals) AS (col_id, value)")
    return filter_finite_records(
        elements.selectExpr(*keys, "bigint(col_id) AS col_id", "double(value) AS value")
    )


def matrix_index(cells: DataFrame, axis: str) -> DataFrame:
    """Return the matrix's distinct IDs in the `axis` column as `idx`."""
    return filter_finite_records(cells).selectExpr(f"{axis} AS idx").distinct()


def align_to_axis(
    records: DataFrame, index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill every vector that has a finite record over the `idx` values of `index`."""
    return zero_fill(
        records, expand_shared_index(index, filter_finite_records(records), by), by
    )


def renumber_cells(facts: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Sum `value` by two keys and add their zero-based positions as `row_id` and `col_id`."""
    valid_facts = filter_finite_records(facts).dropna(subset=[row_key, col_key])
    rows, columns = run_concurrently(
        facts.sparkSession,
        lambda: key_positions(valid_facts, row_key, "row_id"),
        lambda: key_positions(valid_facts, col_key, "col_id"),
    )
    cells = sum_by_key(valid_facts, [row_key, col_key])
    cells = lookup_join(lookup_join(cells, rows, [row_key]), columns, [col_key])
    return cells.select(row_key, col_key, *CELL_KEYS, "value")


def select_columns(cells: DataFrame, support: DataFrame) -> DataFrame:
    """Keep the cells whose `col_id` appears as an `idx` in `support`, summing duplicates."""
    col_ids = support.selectExpr("idx AS col_id").distinct()
    return sum_by_key(
        lookup_join(_select_finite_cells(cells), col_ids, ["col_id"], "left_semi"),
        CELL_KEYS,
    )


def vecmat(vectors: DataFrame, cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute u^T S for each row-indexed vector u, with one entry per matrix column."""
    return _multiply_along_axis(cells, vectors, by, summed="row_id", remaining="col_id")


def matvec(cells: DataFrame, vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute S z for each column-indexed vector z, with one entry per matrix row."""
    return _multiply_along_axis(cells, vectors, by, summed="col_id", remaining="row_id")


def encode(
    cells: DataFrame,
    atoms: DataFrame,
    r: int | None = None,
    by: Sequence[str] = (),
    fraction: float | None = None,
) -> DataFrame:
    """Compute each atom u's sparse code, the `top_r` entries of u^T S, without normalizing u."""
    return top_r(vecmat(atoms, cells, by), r, by, fraction, computed=True).drop("rank")


def outer_products(
    atoms: DataFrame, codes: DataFrame, by: Sequence[str] = ("atom",)
) -> DataFrame:
    """Return the unaggregated cells of u z^T for each atom u and code z, joined on `by`."""
    if not by:
        raise ValueError("atoms and codes need a column that pairs them")
    weights = codes.selectExpr(*by, "idx AS col_id", "value AS weight")
    return many_to_many_join(atoms, weights, by).selectExpr(
        "idx AS row_id", "col_id", "value * weight AS value"
    )


def deflate(
    cells: DataFrame, atoms: DataFrame, codes: DataFrame, by: Sequence[str] = ("atom",)
) -> DataFrame:
    """Subtract the `outer_products` of atoms and codes from the matrix S.

    The result has a cell wherever S or a product has one, so it grows with atom length times the
    number of code entries. The learner itself never materializes these products.
    """
    negated_products = outer_products(atoms, codes, by).withColumn(
        "value", expr("-value")
    )
    return sum_by_key(
        _select_finite_cells(cells).unionByName(negated_products), CELL_KEYS
    )


def deflate_top_r(
    cells: DataFrame,
    atoms: DataFrame,
    codes: DataFrame,
    r: int,
    by: Sequence[str] = ("atom",),
) -> DataFrame:
    """Run `deflate` on raw vector records, truncating each code to its `r` largest stored entries.

    Entries outside the matrix are dropped first. The selected columns become dense.
    """
    rows, columns = (matrix_index(cells, axis) for axis in CELL_KEYS)
    keys = [*by, "idx"]
    atoms = checkpoint_frame(sum_by_key(atoms, keys).join(rows, "idx", "left_semi"))
    codes = sum_by_key(codes, keys).join(columns, "idx", "left_semi")
    zeros = expand_shared_index(rows, atoms, by).withColumn("value", lit(0.0))
    return deflate(cells, atoms.unionByName(zeros), top_r(codes, r, by), by)


def axis_norms(cells: DataFrame) -> DataFrame:
    """Compute `n_cells`, `total` and `norm` for every row and column, keyed by `axis` and `idx`."""
    axis_entries = sum_by_key(cells, CELL_KEYS).selectExpr(
        "inline(array(named_struct('axis', 'row', 'idx', row_id),"
        " named_struct('axis', 'col', 'idx', col_id)))",
        "value",
    )
    return vector_norm(axis_entries, ["axis", "idx"]).withColumnRenamed(
        "n_entries", "n_cells"
    )


def profile_matrix(records: DataFrame) -> DataFrame:
    """Return one row of exact counts, density and sum of squares, using a count and one scan.

    Most cells have one record, so map-side aggregation would hold a whole file split in memory
    for little gain. Records are repartitioned first, with a partition count based on their number.
    """
    spark = records.sparkSession
    n_partitions = math.ceil(records.count() / GROUPED_RECORDS.of(spark))
    repartitioned = records.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *CELL_KEYS
    )
    finite_value = expr(f"if({is_finite('value')}, value, NULL)")
    cells = repartitioned.groupBy(*CELL_KEYS).agg(
        count("*").alias("n_all"),
        count(finite_value).alias("n_used"),
        F.sum(finite_value).alias("cell"),
    )
    return cells.selectExpr(
        "coalesce(sum(n_all), 0) AS n_records",
        "coalesce(sum(n_all - n_used), 0) AS n_dropped",
        "count(DISTINCT if(n_used > 0, row_id, NULL)) AS n_rows",
        "count(DISTINCT if(n_used > 0, col_id, NULL)) AS n_cols",
        "count(cell) AS n_cells",
        "count_if(cell != 0) AS n_nonzero",
        "coalesce(sum(cell * cell), 0D) AS sum_squares",
    ).selectExpr(
        "* EXCEPT (sum_squares)",
        "try_divide(n_nonzero, double(n_rows) * n_cols) AS density",
        "sum_squares",
    )


def estimate_growth(records: DataFrame, day: Column) -> DataFrame:
    """Return cumulative record counts and approximate row, column and cell counts by `day`.

    One scan builds three fixed-size HyperLogLog sketches per day. The unpartitioned window only
    processes these daily aggregates, so its size depends on the number of days, not data volume.
    """
    ids = {
        "n_rows": col("row_id"),
        "n_cols": col("col_id"),
        "n_cells": xxhash64(*CELL_KEYS),
    }
    sketches = [
        hll_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in ids.items()
    ]
    by_day = filter_finite_records(records).groupBy(day.alias("day"))
    daily = by_day.agg(count("*").alias("n"), *sketches)
    window = Window.orderBy("day")
    return daily.select(
        "day",
        F.sum("n").over(window).alias("n_records"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(name)
            for name in ids
        ),
    )


def _select_finite_cells(cells: DataFrame) -> DataFrame:
    return filter_finite_records(cells.select(*CELL_KEYS, "value"))


def _multiply_along_axis(
    cells: DataFrame, vectors: DataFrame, by: Sequence[str], summed: str, remaining: str
) -> DataFrame:
    """Multiply the matrix by each vector, reducing over the `summed` axis.

    The product is linear, so duplicate cells are summed without a separate shuffle.
    """
    records = _select_finite_cells(cells).selectExpr(
        f"{summed} AS idx", f"{remaining} AS other", "value"
    )
    key_cols = by or ["_name"]
    entries = filter_finite_records(vectors).selectExpr(
        *(by or ["0 AS _name"]), "idx", "value"
    )
    literal_keys = collect_literal_keys(entries, key_cols)
    if literal_keys and literal_keys.size:
        return _multiply_pivoted(records, entries, key_cols, literal_keys).select(
            *by, "idx", "value"
        )

    weights = checkpoint_with_size(
        sum_by_key(entries, [*key_cols, "idx"]).withColumnRenamed("value", "weight")
    )
    terms = many_to_many_join(records, weights, ["idx"]).selectExpr(
        *by, "other AS idx", "value * weight AS value"
    )
    return zero_fill(
        terms,
        expand_shared_index(matrix_index(records, "other"), weights.frame, by),
        by,
    )


def _multiply_pivoted(
    records: DataFrame,
    entries: DataFrame,
    by: Sequence[str],
    literal_keys: LiteralVectorKeys,
) -> DataFrame:
    """Multiply with the vectors pivoted to columns, so each cell is joined and grouped once."""
    slots = range(1, literal_keys.size + 1)
    weights = (
        entries.withColumn("_slot", array_position(literal_keys.listed, struct(*by)))
        .groupBy("idx")
        .agg(
            *(
                expr(f"sum(value) FILTER (WHERE _slot = {k}) AS weight_{k}")
                for k in slots
            )
        )
    )
    sums = double_array(f"coalesce(sum(value * weight_{k}), 0D)" for k in slots)
    return (
        lookup_join(records, weights, ["idx"], "left")
        .groupBy("other")
        .agg(expr(f"{sums} AS value"))
        .select("other", inline(arrays_zip(literal_keys.listed.alias("name"), "value")))
        .selectExpr("name.*", "other AS idx", "value")
    )
