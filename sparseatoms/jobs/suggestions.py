"""Suggest the top-k unobserved columns for each row of a sparse matrix.

The score matrix `D.T @ Z` is never materialized. Only columns with a nonzero entry in some code are
candidates. They are scored in pages of bounded size, in descending order of norm, and a row is
finalized as soon as no remaining column can enter its top k. Within a page, `ColumnBoxIndex` prunes
most of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr

from sparseatoms.functions.arrays import squared_norm
from sparseatoms.functions.numbers import double_literal
from sparseatoms.learning.boxes import BOUND_SLACK, TopKColumns, ColumnBoxIndex
from sparseatoms.learning.dictionary import Dictionary, learn_dictionary
from sparseatoms.learning.prepare import filter_valid_records
from sparseatoms.learning.settings import FitSettings
from sparseatoms.plans.arrow import (
    Batches,
    lists_to_matrix,
    map_batches,
    matrix_to_lists,
)
from sparseatoms.plans.blocks import DENSE_CELLS
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.limits import MODEL_VALUES, shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_size
from sparseatoms.plans.ordering import with_offsets
from sparseatoms.plans.selection import with_ties_equal
from sparseatoms.sources.tables import union_pages

ROW_SCHEMA = (
    "row_id bigint, weights array<double>, ids array<bigint>, scores array<double>"
)


def suggest_columns(
    records: DataFrame,
    n_atoms: int,
    settings: FitSettings,
    seed: int | None = None,
    top: int = 5,
    min_score: float = 1e-9,
) -> DataFrame:
    """Return up to `top` suggestions per `row_id`, with `col_id`, `score` and a 1-based `rank`.

    A score is the model's reconstructed value for that cell. Any cell without a finite record is a
    candidate if it scores above `min_score`; an explicit zero counts as observed. Ties are broken
    by the lowest `col_id`.
    """
    if top < 1 or not min_score >= 0:
        raise ValueError("top must be at least 1, and min_score must not be negative")
    model = learn_dictionary(records, n_atoms, settings, seed)
    pages = _iter_top_suggestions(model, filter_valid_records(records), top, min_score)
    return union_pages({"ranked": _rank_suggestions(rows)} for rows in pages)["ranked"]


def _iter_top_suggestions(
    model: Dictionary, records: DataFrame, top: int, min_score: float
) -> Iterator[DataFrame]:
    atoms, codes = zip(*model.pairs, strict=True)
    rows = model.matrix.row_table(atoms).selectExpr(
        "idx AS row_id",
        "entries AS weights",
        f"array_repeat(0L, {top:d}) AS ids",
        f"array_repeat(double('-inf'), {top:d}) AS scores",
    )
    candidates = (
        model.matrix.column_table(codes)
        .selectExpr("idx AS col_id", "transform(entries, x -> nanvl(x, 0D)) AS point")
        .selectExpr("*", f"sqrt({squared_norm('point')}) AS norm")
        .where("norm > 0")
    )
    ranked_candidates = with_offsets(candidates, [desc("norm"), "col_id"], place=None)
    page_size = max(MODEL_VALUES.of(records.sparkSession) // (len(codes) + 2), top)
    for offset in range(0, ranked_candidates.n_rows, page_size):
        page = ranked_candidates.frame.where(
            col("place").between(offset, offset + page_size - 1)
        )
        arrow_page = page.select("col_id", "point").toArrow().sort_by("col_id")
        if offset:
            max_norm = double_literal(
                (1 + BOUND_SLACK) * page.agg(F.max("norm")).first()[0]
            )
            threshold = f"greatest(array_min(scores), {double_literal(min_score)})"
            can_improve = expr(
                f"sqrt({squared_norm('weights')}) * {max_norm} >= {threshold}"
            )
            rows = checkpoint_with_size(rows).frame
            if rows.where(can_improve).isEmpty():
                break
            yield rows.where(~can_improve)
            rows = rows.where(can_improve)
        observed = lookup_join(records, page.select("col_id"), ["col_id"], "left_semi")
        rows = _update_top_suggestions(
            rows, observed, arrow_page, (len(codes), top), min_score
        )
    yield rows


def _update_top_suggestions(
    rows: DataFrame,
    observed: DataFrame,
    page: pa.Table,
    widths: tuple[int, int],
    min_score: float,
) -> DataFrame:
    """Merge a page of columns into each row's top k. `observed` must be limited to that page."""
    n_atoms, top = widths
    points = np.apply_along_axis(
        with_ties_equal, 0, lists_to_matrix(page["point"], n_atoms)
    )
    box_index = ColumnBoxIndex(page["col_id"].to_numpy(), points)
    chunk_size = max(DENSE_CELLS // (4 * box_index.n_boxes + top), 1)

    def score_batches(batches: Batches) -> Batches:
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            top_k = TopKColumns(
                *(
                    lists_to_matrix(chunk[name], top).copy()
                    for name in TopKColumns._fields
                )
            )
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["seen"].value_lengths().fill_null(0)
            )
            excluded = row_indices, chunk["seen"].flatten().to_numpy()
            box_index.improve(
                top_k, lists_to_matrix(chunk["weights"], n_atoms), excluded, min_score
            )
            columns = [chunk["row_id"], chunk["weights"], *map(matrix_to_lists, top_k)]
            yield pa.record_batch(columns, ["row_id", "weights", *TopKColumns._fields])

    observed_by_row = observed.groupBy("row_id").agg(
        collect_set("col_id").alias("seen")
    )
    repartitioned = rows.repartition(shuffle_partitions(rows.sparkSession), "row_id")
    return map_batches(
        repartitioned.join(observed_by_row.hint("merge"), "row_id", "left"),
        score_batches,
        ROW_SCHEMA,
    )


def _rank_suggestions(rows: DataFrame) -> DataFrame:
    exploded = rows.selectExpr(
        "row_id", "posexplode(arrays_zip(ids, scores)) AS (place, best)"
    )
    return exploded.where("best.scores > 0").selectExpr(
        "row_id", "place + 1 AS rank", "best.ids AS col_id", "best.scores AS score"
    )
