"""Select and build a layout based on the shape of the matrix."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from sparseatoms.functions.numbers import is_finite
from sparseatoms.learning.by_columns import ColumnLayout
from sparseatoms.learning.by_joins import JoinLayout
from sparseatoms.learning.by_rows import RowLayout, summarize
from sparseatoms.learning.by_segments import SegmentLayout, count_blocks
from sparseatoms.learning.layout import Layout
from sparseatoms.learning.starts import VectorSource, attach_vectors, count_vectors
from sparseatoms.operators.matrix import CELL_KEYS, explode_cells, matrix_index
from sparseatoms.operators.vectors import filter_finite_records, sum_by_key
from sparseatoms.plans.arrow import lists_to_matrix
from sparseatoms.plans.blocks import Blocks
from sparseatoms.plans.limits import (
    FETCHED_COLUMNS,
    MODEL_VALUES,
    SUMMARY_WIDTH,
    WIDE_RATIO,
    fetch_at_most,
)

Sources = Sequence[VectorSource]


class ShortAxis(NamedTuple):
    """The sorted ids of an axis, and one row of `vectors` for each vector attached to it."""

    ids: np.ndarray
    vectors: np.ndarray


def prepare_matrix(
    matrix: DataFrame,
    starts: Sources = (),
    codes: Sources = (),
    n_cols: int | None = None,
) -> Layout:
    """Dispatch to `prepare_rows` if the input has a `vals` column, otherwise to `prepare_cells`."""
    if "vals" in matrix.columns:
        return prepare_rows(matrix, starts, codes, n_cols)
    return prepare_cells(matrix, starts, codes)


def prepare_cells(
    records: DataFrame, starts: Sources = (), codes: Sources = ()
) -> Layout:
    """Build a layout from `row_id`, `col_id` and `value` records, attaching vectors to both axes.

    Records with a null id or a null or non-finite value are dropped, and duplicates are summed.
    Approximate distinct counts identify the short axis, whose ids are collected to the driver only
    if they fit in `MODEL_VALUES`. Columns stay distributed if there are more than
    `FETCHED_COLUMNS`. Cell-level joins are the fallback for a matrix that has no short axis and
    contains a row too long for one task.
    """
    spark = records.sparkSession
    records = filter_valid_records(records)
    cells = sum_by_key(records, CELL_KEYS)
    cardinality_exprs = (
        f"hll_sketch_estimate(hll_sketch_agg({key}))" for key in CELL_KEYS
    )
    n_records, n_rows, n_cols = records.selectExpr(
        "count(*)", *cardinality_exprs
    ).first()
    max_length = _max_short_axis_length(spark, starts, codes)
    has_long_codes = n_cols > FETCHED_COLUMNS.of(spark)
    wide_ratio = (
        min(WIDE_RATIO.of(spark), 1) if has_long_codes else WIDE_RATIO.of(spark)
    )
    is_wide = n_cols > max(wide_ratio * n_rows, SUMMARY_WIDTH.of(spark))

    @cache
    def try_segment_layout() -> SegmentLayout | None:
        n_blocks = count_blocks(records, n_records, count_vectors([*starts, *codes]))
        return SegmentLayout(records, n_blocks, starts, codes) if n_blocks else None

    if has_long_codes and not is_wide and (layout := try_segment_layout()):
        return layout
    if n_cols <= max_length and not is_wide:
        columns = _fetch_axis(matrix_index(records, "col_id"), codes, max_length)
        if columns is not None:
            lines = attach_vectors(
                _group_cells_by_line(cells, "row_id", "col_id"), starts
            )
            return _build_row_layout(
                Blocks.of_sparse(lines, columns.ids).stored(), starts, columns
            )
    if n_rows <= max_length:
        rows = _fetch_axis(matrix_index(records, "row_id"), starts, max_length)
        if rows is not None:
            lines = attach_vectors(
                _group_cells_by_line(cells, "col_id", "row_id"), codes
            )
            blocks = Blocks.of_sparse(
                lines.sortWithinPartitions(xxhash64("idx")), rows.ids
            )
            return ColumnLayout(
                blocks.stored(), rows.ids, rows.vectors, count_vectors(codes)
            )
    return try_segment_layout() or JoinLayout(cells, starts, codes)


def prepare_for_joins(
    records: DataFrame, starts: Sources = (), codes: Sources = ()
) -> Layout:
    """Like `prepare_cells`, but build a `JoinLayout` for a matrix known to have no short axis."""
    return JoinLayout(
        sum_by_key(filter_valid_records(records), CELL_KEYS), starts, codes
    )


def prepare_rows(
    rows: DataFrame,
    starts: Sources = (),
    codes: Sources = (),
    n_cols: int | None = None,
    few_products: bool = False,
) -> Layout:
    """Build a layout from rows of unique `row_id` and `vals`. Only very wide input is shuffled.

    Pass `n_cols` if every row is known to have that many finite values. Otherwise rows may be
    ragged, and non-finite elements are treated as absent cells. A narrow matrix is not copied:
    it is scanned once now and once per result table. Set `few_products` when there are too few
    multiplications to justify a summary or a copy; each multiplication then scans the rows.
    """
    spark = rows.sparkSession
    rows = rows.selectExpr(
        "bigint(row_id) AS row_id", "CAST(vals AS ARRAY<DOUBLE>) AS vals"
    )
    max_length = _max_short_axis_length(spark, starts, codes)
    if n_cols is None:
        columns = _fetch_axis(
            matrix_index(explode_cells(rows), "col_id"), codes, max_length
        )
    elif n_cols > max_length:
        columns = None
    elif codes:
        columns = _fetch_axis(spark.range(n_cols).toDF("idx"), codes, max_length)
    else:
        columns = ShortAxis(np.arange(n_cols), np.zeros((0, n_cols)))
    if columns is None:
        return prepare_cells(explode_cells(rows), starts, codes)

    lines = rows.withColumnRenamed("row_id", "idx")
    if n_cols is None:
        blocks = Blocks.of_sparse(
            attach_vectors(_filter_finite_elements(lines), starts), columns.ids
        )
    else:
        blocks = Blocks.of_dense(attach_vectors(lines, starts), n_cols)
    if few_products:
        summary = summarize(
            blocks, len(columns.ids), count_vectors(starts), narrow=False
        )
        return RowLayout(blocks, columns.ids, summary, columns.vectors)
    is_narrow = _is_narrow(spark, starts, columns)
    return _build_row_layout(blocks if is_narrow else blocks.stored(), starts, columns)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return `row_id`, `col_id` and `value` for records with non-null ids and a finite value."""
    id_exprs = (f"bigint({key}) AS {key}" for key in CELL_KEYS)
    return filter_finite_records(
        records.selectExpr(*id_exprs, "double(value) AS value")
    ).dropna()


def _max_short_axis_length(spark: SparkSession, starts: Sources, codes: Sources) -> int:
    """Return the maximum short-axis length that fits in `MODEL_VALUES`.

    A model holds roughly one short-axis vector per vector attached to its matrix.
    """
    return MODEL_VALUES.of(spark) // (1 + count_vectors(starts) + count_vectors(codes))


def _is_narrow(spark: SparkSession, starts: Sources, columns: ShortAxis) -> bool:
    return len(columns.ids) + count_vectors(starts) <= SUMMARY_WIDTH.of(spark)


def _fetch_axis(
    index: DataFrame, sources: Sources, max_length: int
) -> ShortAxis | None:
    axis_table = fetch_at_most(attach_vectors(index, sources), max_length)
    if axis_table is None:
        return None
    axis_table = axis_table.sort_by("idx")
    vectors = lists_to_matrix(axis_table["extras"], count_vectors(sources)).T
    return ShortAxis(axis_table["idx"].to_numpy(), vectors)


def _group_cells_by_line(
    cells: DataFrame, long_axis: str, short_axis: str
) -> DataFrame:
    """Aggregate cells into one record of `keys` and `vals` per long-axis id.

    Cells are unique, so the list length is bounded by the short axis. The two lists stay aligned
    because they are collected in the same aggregation from non-null values.
    """
    agg_exprs = expr(f"collect_list({short_axis}) AS keys"), expr(
        "collect_list(value) AS vals"
    )
    return (
        cells.withColumnRenamed(long_axis, "idx")
        .repartition("idx")
        .groupBy("idx")
        .agg(*agg_exprs)
    )


def _filter_finite_elements(lines: DataFrame) -> DataFrame:
    return lines.where(f"exists(vals, x -> {is_finite('x')})").selectExpr(
        "idx",
        f"array_compact(transform(vals, (x, place) -> if({is_finite('x')}, place, NULL))) AS keys",
        f"filter(vals, x -> {is_finite('x')}) AS vals",
    )


def _build_row_layout(blocks: Blocks, starts: Sources, columns: ShortAxis) -> RowLayout:
    is_narrow = _is_narrow(blocks.frame.sparkSession, starts, columns)
    summary = summarize(blocks, len(columns.ids), count_vectors(starts), is_narrow)
    return RowLayout(blocks, columns.ids, summary, columns.vectors)
