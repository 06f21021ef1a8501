"""Top-r selection for local and distributed vectors, with consistent tie-breaking.

An entry ties with the r-th largest if they are equal within floating-point tolerance. Entries above
that range are always selected, and ties are broken by lowest index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from sparseatoms.functions.arrays import array_literal
from sparseatoms.plans.limits import SELECTION_VALUES

# Rounding tolerances: one relative to the sum, one relative to its terms to allow for cancellation.
SUM_TOLERANCE = 1e-12
TERM_TOLERANCE = 1e-13

# Below this limit, the sample is too small to narrow down a vector's candidates.
MIN_CANDIDATES = 40

Entries = TypeVar("Entries", Column, np.ndarray)


class SelectionRequest(NamedTuple):
    """A request for the top `r` entries of a vector, each a sum of terms of roughly size `scale`."""

    r: int
    scale: float

    def ties_of(self, value: float) -> tuple[float, float]:
        """Return the lower and upper bounds of the values that tie with `value`."""
        tolerance = SUM_TOLERANCE * abs(value) + TERM_TOLERANCE * self.scale
        return float(value - tolerance), float(value + tolerance)


class Cutoff(NamedTuple):
    """A threshold selecting all entries above `high`, and those in [`low`, `high`] up to index `idx`."""

    low: float
    high: float
    idx: int

    def keeps(self, value: Entries, idx: Entries) -> Entries:
        return (value > self.high) | ((value >= self.low) & (idx <= self.idx))


KEEP_ALL = Cutoff(-math.inf, -math.inf, 0)
KEEP_NONE = Cutoff(math.inf, math.inf, 0)


class Selection(NamedTuple):
    """A vector's top-r cutoff and the Euclidean norm of its selected entries."""

    cutoff: Cutoff
    norm: float


def compute_local_cutoff(
    values: np.ndarray, ids: np.ndarray, request: SelectionRequest
) -> Cutoff:
    """Compute the top-r cutoff of an in-memory vector."""
    low, high = request.ties_of(np.partition(values, -request.r)[-request.r])
    is_above = values > high
    tie_pos = request.r - np.count_nonzero(is_above) - 1
    return Cutoff(
        low, high, int(np.partition(ids[(values >= low) ^ is_above], tie_pos)[tie_pos])
    )


def with_ties_equal(values: np.ndarray) -> np.ndarray:
    """Return the vector with each group of tied values replaced by the group's minimum."""
    distinct, inverse = np.unique(values, return_inverse=True)
    tolerance = SUM_TOLERANCE * np.abs(distinct) + TERM_TOLERANCE * math.sqrt(
        np.square(values).mean()
    )
    is_group_start = np.diff(distinct, prepend=-math.inf) > tolerance
    return distinct[is_group_start][np.cumsum(is_group_start) - 1][inverse]


def select_largest(
    vectors: DataFrame, requests: Sequence[SelectionRequest], length: int
) -> list[Selection]:
    """Compute the top-r selection for each column of `vectors` after `idx`.

    `vectors` must have `length` rows with unique `idx` values. All vectors are processed in the
    same passes, collecting at most about `SELECTION_VALUES` entries to the driver at a time.
    """
    vector_cols = vectors.columns[1:]
    limit = max(
        SELECTION_VALUES.of(vectors.sparkSession) // len(vector_cols), MIN_CANDIDATES
    )
    if length <= limit:
        ids, *local_vectors = (
            column.to_numpy() for column in vectors.toArrow().columns
        )
        cutoffs = [
            compute_local_cutoff(values, ids, req)
            for values, req in zip(local_vectors, requests, strict=True)
        ]
        return [
            Selection(
                cutoff, math.sqrt(np.square(values[cutoff.keeps(values, ids)]).sum())
            )
            for cutoff, values in zip(cutoffs, local_vectors, strict=True)
        ]
    vectors.persist()
    try:
        entries = vectors.select(
            "idx", posexplode(array(*vector_cols)).alias("vector", "value")
        )
        return _select_distributed(entries, requests, length, limit)
    finally:
        vectors.unpersist()


def _select_distributed(
    entries: DataFrame, requests: Sequence[SelectionRequest], length: int, limit: int
) -> list[Selection]:
    """Find each vector's r-th largest value, then the index cutoff that breaks its ties."""
    ranks = np.array([req.r for req in requests])
    value = col("value")
    rth_values = _find_entries_at_rank(
        entries, ranks, np.full(len(ranks), length), limit
    )["value"].to_numpy()
    lows, highs = zip(*map(SelectionRequest.ties_of, requests, rth_values), strict=True)
    is_above = value > _lookup_by_vector(highs)
    candidates = entries.where(value >= _lookup_by_vector(lows))
    stats = candidates.groupBy("vector").agg(
        count_if(is_above),
        count_if(~is_above),
        F.sum(when(is_above, value * value).otherwise(0.0)),
        F.max(when(~is_above, col("idx"))),
    )
    _, n_above, n_tied, sum_squares, ids = map(
        np.array, zip(*sorted(stats.collect()), strict=True)
    )
    if np.any(n_above + n_tied > ranks):
        tied = candidates.where(~is_above).withColumn("value", lit(0.0))
        ids = _find_entries_at_rank(tied, ranks - n_above, n_tied, limit)["idx"]
    norms = np.sqrt(sum_squares + (ranks - n_above) * rth_values**2)
    return list(map(Selection, map(Cutoff, lows, highs, ids.tolist()), norms.tolist()))


def _find_entries_at_rank(
    entries: DataFrame, ranks: np.ndarray, lengths: np.ndarray, limit: int
) -> pd.DataFrame:
    """Return each vector's entry at the given rank, ordered by descending value and ascending index.

    Uses Floyd-Rivest selection: pivots drawn from a sample split the entries into buckets, and
    exact counts determine which bucket contains the target rank.
    """
    vector_ids = np.arange(len(ranks))
    value = col("value")
    idx = col("idx")
    for attempt in count():
        if lengths.max() <= limit:
            return _collect_descending(entries).iloc[
                np.cumsum(lengths) - lengths + ranks - 1
            ]
        sample_key = pmod(xxhash64(idx, lit(attempt)), _lookup_by_vector(lengths))
        sample = _collect_descending(entries.where(sample_key < limit // 2))
        sizes = np.bincount(sample["vector"], minlength=len(ranks))
        if not sizes.all():
            continue
        pivot_conditions = []
        for standard_errors in (-4, 4):
            positions = ranks / lengths * sizes + standard_errors * np.sqrt(sizes) / 2
            pivots = sample.iloc[
                np.cumsum(sizes) - sizes + positions.clip(0, sizes - 1).astype(int)
            ]
            pivot_value = _lookup_by_vector(pivots["value"])
            pivot_conditions.append(
                Cutoff(
                    pivot_value, pivot_value, _lookup_by_vector(pivots["idx"])
                ).keeps(value, idx)
            )
        bucket = when(pivot_conditions[0], 0).when(pivot_conditions[1], 1).otherwise(2)
        counts = np.zeros((len(ranks), 3), np.int64)
        for vector_id, bucket_id, size in (
            entries.groupBy("vector", bucket).count().collect()
        ):
            counts[vector_id, bucket_id] = size
        target_buckets = np.argmax(counts.cumsum(axis=1) >= ranks[:, None], axis=1)
        lengths = counts[vector_ids, target_buckets]
        ranks = ranks - counts.cumsum(axis=1)[vector_ids, target_buckets] + lengths
        entries = entries.where(bucket == _lookup_by_vector(target_buckets))


def _lookup_by_vector(values: Sequence[float]) -> Column:
    """Build an expression that indexes `values` by each row's `vector` column."""
    values = np.asarray(values)
    element_type = "double" if values.dtype.kind == "f" else "bigint"
    return expr(f"{array_literal(values.tolist(), element_type)}[vector]")


def _collect_descending(entries: DataFrame) -> pd.DataFrame:
    pdf = entries.toArrow().to_pandas()
    return pdf.iloc[np.lexsort((pdf["idx"], -pdf["value"], pdf["vector"]))]
