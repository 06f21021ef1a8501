"""Rank vector entries and select the largest.

Entries are ordered by descending signed value, so 1 ranks above -9. Ties go to the lower `idx`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, row_number

from sparseatoms.functions.numbers import top_k_count, quantized_sort_key
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import checkpoint_frame
from sparseatoms.plans.ordering import rank_within

# For r up to this threshold, each task limits every vector to r entries before the shuffle.
SMALL_R = 128

# The rank error of an estimated cutoff is at most the vector length divided by this value.
CUTOFF_ACCURACY = 10_000

# Monotonic log-scale histogram bins: 32 per power of two, symmetric around 0.
HISTOGRAM_BIN_SQL = "coalesce(signum(value) * floor(32 * (log2(abs(value)) + 1075)), 0)"


def sort_entries(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each entry's one-based `rank` within its vector, in descending order of value."""
    return rank_within(vectors, by, _descending_order("value")).drop("size")


def top_r(
    vectors: DataFrame,
    r: int | None = None,
    by: Sequence[str] = (),
    fraction: float | None = None,
    computed: bool = False,
) -> DataFrame:
    """Return the top `r` entries, or top `fraction` of entries, of each vector with their `rank`.

    A histogram prunes the candidates before sorting. Set `computed` for floating-point sums, so
    values that differ only by rounding error from the summation order are treated as ties.
    """
    if not by:
        keyed = vectors.withColumn("_name", lit(0))
        return top_r(keyed, r, ["_name"], fraction, computed).drop("_name")

    top_count = _top_count_sql(r, fraction, length="_length")
    is_small_r = r is not None and r <= SMALL_R
    sort_key, lower_bound = (
        quantized_sort_key(name, "_typical") if computed else name
        for name in ("value", "_floor")
    )
    candidates = vectors
    if computed or not is_small_r:
        entries = checkpoint_frame(vectors)
        candidates = lookup_join(
            entries, _estimate_lower_bounds(entries, by, top_count), by
        )
        candidates = candidates.where(f"{sort_key} >= {lower_bound}")
    if is_small_r:
        window = Window.partitionBy(*by).orderBy(_descending_order(sort_key))
        ranked = candidates.withColumn("rank", row_number().over(window))
    else:
        ranked = rank_within(candidates, by, _descending_order(sort_key))
    return ranked.where(f"rank <= {top_count}").selectExpr(
        *vectors.columns, "bigint(rank) AS rank"
    )


def sparsify(
    vectors: DataFrame,
    r: int | None = None,
    by: Sequence[str] = (),
    fraction: float | None = None,
) -> DataFrame:
    """Set all entries outside `top_r` to 0, and mark the others as `kept`."""
    is_top = f"rank <= {_top_count_sql(r, fraction, length='size')}"
    return rank_within(vectors, by, _descending_order("value")).selectExpr(
        *by, "idx", f"if({is_top}, value, 0D) AS value", f"{is_top} AS kept"
    )


def estimate_cutoffs(
    vectors: DataFrame, fractions: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the (1 - `fraction`) quantile of each vector for each of `fractions`.

    All fractions share one quantile sketch per vector, so `cutoff` is non-increasing in `fraction`.
    """
    cutoffs = percentile_approx(
        "value", [1.0 - frac for frac in fractions], CUTOFF_ACCURACY
    )
    return (
        vectors.groupBy(*by)
        .agg(count("*").alias("n_entries"), cutoffs.alias("cutoff"))
        .withColumn("fraction", lit([float(frac) for frac in fractions]))
        .selectExpr(*by, "n_entries", "inline(arrays_zip(fraction, cutoff))")
        .select(*by, "fraction", "n_entries", "cutoff")
    )


def _descending_order(sort_key: str) -> list[Column]:
    return [expr(sort_key).desc(), col("idx")]


def _estimate_lower_bounds(
    vectors: DataFrame, by: Sequence[str], top_count: str
) -> DataFrame:
    """Compute a lower bound (`_floor`) on the `top_count` largest entries of each vector.

    Also return each vector's `_length` and mean absolute value (`_typical`).
    """
    bins = vectors.groupBy(*by, expr(f"{HISTOGRAM_BIN_SQL} AS _bin")).agg(
        expr("count(*) AS _n"),
        expr("min(value) AS _lowest"),
        expr("sum(abs(value)) AS _size"),
    )
    partition_clause = f"PARTITION BY {', '.join(by)}"
    cumulative_bins = bins.selectExpr(
        "*",
        f"sum(_n) OVER ({partition_clause}) AS _length",
        f"sum(_n) OVER ({partition_clause} ORDER BY _bin DESC) - _n AS _above",
    )
    return cumulative_bins.groupBy(*by, "_length").agg(
        expr("sum(_size) / _length AS _typical"),
        expr(f"min(_lowest) FILTER (WHERE _above < {top_count}) AS _floor"),
    )


def _top_count_sql(r: int | None, fraction: float | None, length: str) -> str:
    if (r is None) == (fraction is None):
        raise ValueError("give either r or fraction")
    if r is not None:
        if r < 1:
            raise ValueError(f"r must be at least 1, not {r}")
        return f"{r:d}"
    if not fraction > 0:
        raise ValueError(f"fraction must be positive, not {fraction}")
    return top_k_count(length, min(fraction, 1.0))
