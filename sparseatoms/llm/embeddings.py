"""Vector validation filters shared by the embedding operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, size

from sparseatoms.functions.numbers import is_finite


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` is non-empty and has no null, NaN or infinite components."""
    return vectors.where(
        f"size(embedding) > 0 AND forall(embedding, x -> {is_finite('x')})"
    )


def filter_to_modal_width(
    vectors: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Keep rows whose `embedding` has the most common length, preferring the longest on ties.

    Also return a dict with that `width`, the row count `n_rows` and the given SQL `aggregates` over
    those rows. All values are 0 if the input is empty.
    """
    agg_exprs = (
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    by_width = vectors.groupBy(size("embedding").alias("width"))
    width_stats = by_width.agg(count("*").alias("n_rows"), *agg_exprs)
    modal_row = width_stats.orderBy(desc("n_rows"), desc("width")).first()
    stats = modal_row.asDict() if modal_row else dict.fromkeys(width_stats.columns, 0)
    return vectors.where(size("embedding") == stats["width"]), stats
