"""Operators on dense rows. Each row is processed within its partition, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sparseatoms.functions.arrays import standardize
from sparseatoms.operators.vectors import sum_by_key
from sparseatoms.plans.arrow import (
    Batches,
    lists_to_matrix,
    map_batches,
    matrix_to_lists,
)
from sparseatoms.plans.limits import MODEL_VALUES
from sparseatoms.plans.lineage import checkpoint_frame

PROJECTION_SCHEMA = (
    "code_id bigint, weight double, explained_ss double, residual_ss double"
)


class CodePage(NamedTuple):
    """Consecutive codes as the rows of a dense matrix small enough to send to every task."""

    ids: np.ndarray
    weights: np.ndarray


def whiten_rows(rows: DataFrame) -> DataFrame:
    """Normalize each row's `vals` to zero mean and unit norm. Constant rows get null `vals`."""
    return rows.withColumn("vals", expr(standardize("vals")))


def drop_constant_rows(rows: DataFrame) -> DataFrame:
    """Drop rows whose values are all equal."""
    return rows.where("array_min(vals) < array_max(vals)")


def iter_code_pages(codes: DataFrame, n_cols: int) -> Iterator[CodePage]:
    """Yield (`code_id`, `idx`, `value`) records as one or more pages, ordered by `code_id`.

    Indices outside [0, `n_cols`) and all-zero codes are dropped.
    """
    page_size = max(1, MODEL_VALUES.of(codes.sparkSession) // n_cols)
    remaining = (
        sum_by_key(codes.where(col("idx").between(0, n_cols - 1)), ["code_id", "idx"])
        .where("value != 0")
        .groupBy("code_id")
        .agg(expr("collect_list(struct(idx, value)) AS entries"))
    )
    while True:
        page = remaining.orderBy("code_id").limit(page_size).toArrow()
        ids, entries = page["code_id"].to_numpy(), page["entries"].combine_chunks()
        positions, values = (field.to_numpy() for field in entries.flatten().flatten())
        weights = np.zeros((len(ids), n_cols))
        weights[entries.value_parent_indices().to_numpy(), positions] = values
        yield CodePage(ids.astype(np.int64), weights)
        if len(ids) < page_size:
            return
        remaining = remaining.where(col("code_id") > int(ids[-1]))


def project_rows(
    rows: DataFrame, pages: Iterable[CodePage], in_turn: bool = True
) -> DataFrame:
    """Project each row x onto each code z, passing through the other columns of `rows`.

    `weight` is (x @ z) / (z @ z), `explained_ss` is the sum of squares of weight * z, and
    `residual_ss` is the residual sum of squares. With `in_turn`, codes are applied sequentially,
    each to the residual of the previous codes.
    """
    projections, previous_page = [], None
    for page in pages:
        if in_turn and previous_page is not None:
            rows = checkpoint_frame(_compute_residuals(rows, previous_page))
        projections.append(_project_onto_page(rows, page, in_turn))
        previous_page = page
    return reduce(DataFrame.unionByName, projections)


def _project_onto_page(rows: DataFrame, page: CodePage, in_turn: bool) -> DataFrame:
    def project_batches(batches: Batches) -> Batches:
        for batch in batches:
            matrix = lists_to_matrix(batch["vals"], page.weights.shape[1])
            passthrough_cols = {
                name: batch[name] for name in batch.schema.names if name != "vals"
            }
            for code_id, code in zip(*page, strict=True):
                weight, residual = _project_onto_code(matrix, code)
                projection_cols = {
                    "code_id": np.full(len(batch), code_id),
                    "weight": weight,
                    "explained_ss": weight**2 * (code @ code),
                    "residual_ss": np.einsum("ij,ij->i", residual, residual),
                }
                yield pa.record_batch(passthrough_cols | projection_cols)
                if in_turn:
                    matrix = residual

    passthrough_schema = rows.drop("vals").schema.toNullable().toDDL()
    return map_batches(
        rows,
        project_batches,
        ", ".join(filter(None, [passthrough_schema, PROJECTION_SCHEMA])),
    )


def _compute_residuals(rows: DataFrame, page: CodePage) -> DataFrame:
    def deflate_batches(batches: Batches) -> Batches:
        for batch in batches:
            matrix = lists_to_matrix(batch["vals"], page.weights.shape[1])
            for code in page.weights:
                _, matrix = _project_onto_code(matrix, code)
            vals_idx = batch.schema.get_field_index("vals")
            yield batch.set_column(vals_idx, "vals", matrix_to_lists(matrix))

    return map_batches(rows, deflate_batches, rows.schema.toNullable().toDDL())


def _project_onto_code(
    matrix: np.ndarray, code: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's projection weight on `code` and the residual matrix."""
    weight = matrix @ code / (code @ code)
    return weight, matrix - np.outer(weight, code)
