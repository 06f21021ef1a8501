"""Vector algebra on DataFrames. With `by=()`, the DataFrame is treated as a single vector.

Only `assemble_dense`, which returns one row per vector, requires a vector to fit in one task.
All operators except `sum_by_key` and `zero_fill` expect one finite entry per position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit

from sparseatoms.functions.numbers import is_finite
from sparseatoms.plans.joins import lookup_join, many_to_many_join, with_group_totals
from sparseatoms.plans.lineage import checkpoint_frame, checkpoint_with_size

# Number of entries per intermediate array when assembling a dense vector.
ENTRIES_PER_CHUNK = 65_536


def filter_finite_records(records: DataFrame) -> DataFrame:
    """Drop invalid records, whose `value` is null, NaN or infinite."""
    return records.where(is_finite("value"))


def sum_by_key(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the finite values for each key. Records are not deduplicated."""
    return (
        filter_finite_records(records).groupBy(*keys).agg(expr("sum(value) AS value"))
    )


def zero_fill(
    records: DataFrame, positions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one entry for each of `positions`: the sum of its finite values, or 0 if it has none.

    Records at other positions are dropped. Requires only one shuffle.
    """
    keys = [*by, "idx"]
    return (
        filter_finite_records(records)
        .selectExpr(*keys, "value", "false AS wanted")
        .unionByName(positions.selectExpr(*keys, "0D AS value", "true AS wanted"))
        .groupBy(*keys)
        .agg(expr("sum(value) AS value"), expr("max(wanted) AS wanted"))
        .where("wanted")
        .drop("wanted")
    )


def sum_in_bounds_entries(
    records: DataFrame, headers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum records by position, keeping indices within the `length` in each vector's header."""
    entries = lookup_join(
        sum_by_key(records, [*by, "idx"]), headers.select(*by, "length"), by
    )
    return entries.where("idx >= 0 AND idx < length").drop("length")


def vector_mean(
    vectors: DataFrame, length: int | DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each vector's `n_entries` and `mean` (sum / length, or null unless length > 0).

    `length` is a constant, a DataFrame of `by` and `length` that also lists vectors without
    entries, or None to use the entry count.
    """
    totals = vectors.groupBy(*by).agg(
        expr("count(*) AS n"), expr("sum(value) AS total")
    )
    if isinstance(length, DataFrame):
        totals = length.join(totals, list(by), "left")
    else:
        totals = totals.withColumn(
            "length", col("n") if length is None else lit(length)
        )
    return totals.selectExpr(
        *by,
        "coalesce(n, 0) AS n_entries",
        "CASE WHEN length > 0 THEN coalesce(total, 0D) / length END AS mean",
    )


def vector_norm(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_entries`, `total` and the Euclidean `norm` for each vector."""
    return vectors.groupBy(*by).agg(
        expr("count(*) AS n_entries"),
        expr("coalesce(sum(value), 0D) AS total"),
        expr("sqrt(coalesce(sum(value * value), 0D)) AS norm"),
    )


def vector_distance(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Euclidean `distance` between vectors with the same key. Either may be sparse."""
    keys = [*by, "idx"]
    signed = left.select(*keys, "value").unionByName(
        right.selectExpr(*keys, "-value AS value")
    )
    return vector_norm(sum_by_key(signed, keys), by).selectExpr(*by, "norm AS distance")


def version_distances(
    records: DataFrame, headers: DataFrame, latest_only: bool = False
) -> DataFrame:
    """Return `vector_id`, `previous_id` and the `distance` between the two versions.

    `headers` has `vector_id`, `length` and `previous_id`. Vectors whose previous version is
    unknown are omitted. With `latest_only`, superseded vectors are omitted too.
    """
    links = headers.select("vector_id", "previous_id").dropna()
    if latest_only:
        superseded_ids = links.selectExpr("previous_id AS vector_id").distinct()
        links = links.join(superseded_ids, "vector_id", "left_anti")
    known_ids = headers.selectExpr("vector_id AS previous_id")
    pairs = checkpoint_with_size(
        lookup_join(links, known_ids, ["previous_id"], "left_semi")
    )

    entries = sum_in_bounds_entries(records, headers, ["vector_id"])
    current = lookup_join(entries, pairs, ["vector_id"], "left_semi")
    previous = many_to_many_join(
        entries.withColumnRenamed("vector_id", "previous_id"), pairs, ["previous_id"]
    )
    distances = vector_distance(current, previous, ["vector_id"])
    return pairs.frame.join(distances, "vector_id", "left").selectExpr(
        "vector_id", "previous_id", "coalesce(distance, 0D) AS distance"
    )


def filter_unconverged(distances: DataFrame, epsilon: float) -> DataFrame:
    """Keep the vectors whose `distance` is strictly greater than `epsilon`."""
    return distances.where(col("distance") > epsilon)


def assemble_dense(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each vector's values into the array `vals`, ordered by `idx`.

    Entries are sorted and collected in bounded chunks, so the final task only concatenates arrays.
    """
    chunk_id = floor(col("idx") / ENTRIES_PER_CHUNK).alias("piece")
    return (
        vectors.groupBy(*by, chunk_id)
        .agg(expr("sort_array(collect_list(struct(idx, value))).value AS vals"))
        .groupBy(*by)
        .agg(
            expr("flatten(sort_array(collect_list(struct(piece, vals))).vals) AS vals")
        )
    )


def normalize_centered(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalize each dense vector to mean 0 and norm 1. A constant vector becomes all null.

    Each vector's minimum is subtracted first to avoid losing precision to a large offset.
    """
    shifted = with_group_totals(checkpoint_frame(vectors), by, _lowest="min(value)")
    shifted = shifted.withColumn("value", expr("value - _lowest"))
    return _center_and_scale(shifted, by, "sqrt(count(*) * var_pop(value))").select(
        vectors.columns
    )


def normalize_raw(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Center each dense vector and divide it by its uncentered norm.

    The result has mean 0 and a norm of at most 1. A zero vector becomes all null.
    """
    return _center_and_scale(
        checkpoint_frame(vectors), by, "sqrt(sum(value * value))"
    ).select(vectors.columns)


def _center_and_scale(
    vectors: DataFrame, by: Sequence[str], scale_sql: str
) -> DataFrame:
    with_stats = with_group_totals(vectors, by, _mean="avg(value)", _scale=scale_sql)
    return with_stats.withColumn("value", expr("try_divide(value - _mean, _scale)"))
