"""Blockwise inner product scoring that keeps a running top-k for each query."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from sparseatoms.plans.arrow import lists_to_matrix

SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"

ROWS_PER_BLOCK = 128

# Conservative bound on matrix multiplication error, relative to the product of the two norms.
DOT_PRODUCT_TOLERANCE = 1e-12

# Number of id buckets per requested neighbour. A query tracks its best product in each bucket.
BUCKETS_PER_NEIGHBOUR = 4

# Candidates are pruned once they exceed this many per requested neighbour.
CANDIDATES_PER_NEIGHBOUR = 6

# Number of vector components gathered at a time when computing exact scores.
VALUES_PER_GATHER = 1 << 17

# Candidates are stored as parallel arrays of query index, row index and inner product.
NO_CANDIDATES = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        matrix = lists_to_matrix(rows["embedding"], width).astype(np.float64)
        return cls(rows["vec_id"].to_numpy(), matrix)


class TopKRanker:
    """Track each query's top `k` rows by descending score and ascending id, excluding its own id.

    Matrix products only select candidates, as their rounding depends on a row's position in its
    block. A query's best products in `k` different buckets belong to `k` different ids, so they
    give a threshold that prunes most later candidates. The rest are rescored by summing in
    component order, so a pair gets the same score in every task.
    """

    def __init__(self, queries: Vectors, rows: Vectors, k: int):
        self._queries = queries
        self._rows = rows
        self._k = k
        self._ids, self._id_of_row = np.unique(rows.ids, return_inverse=True)
        max_norm = np.linalg.norm(rows.matrix, axis=1).max(initial=0)
        self._slack = (
            DOT_PRODUCT_TOLERANCE * max_norm * np.linalg.norm(queries.matrix, axis=1)
        )
        self._bar = np.full(len(queries.ids), -np.inf)
        self._tops = np.full((len(queries.ids), BUCKETS_PER_NEIGHBOUR * k), -np.inf)
        self._contenders = [NO_CANDIDATES]
        self._n_contenders = 0
        self._pairs = np.zeros(0, np.int64)
        self._scores = np.zeros(0)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score `queries` against `rows`, both given as arrays of indices."""
        query_matrix = self._queries.matrix[queries]
        max_candidates = CANDIDATES_PER_NEIGHBOUR * self._k * len(self._bar)
        for start in range(0, len(rows), ROWS_PER_BLOCK):
            block = rows[start : start + ROWS_PER_BLOCK]
            products = query_matrix @ self._rows.matrix[block].T
            flat_idx = np.flatnonzero(products >= self._bar[queries, None])
            query_idx, row_idx = np.divmod(flat_idx, len(block))
            self._add(queries[query_idx], block[row_idx], products.take(flat_idx))
            if self._n_contenders > max_candidates:
                self._sift()
                # Only ties and duplicates leave this many, and no threshold can separate them.
                if 2 * self._n_contenders > max_candidates:
                    self._settle()

    def table(self) -> pa.Table:
        self._sift()
        self._settle()
        query_idx, id_idx = np.divmod(self._pairs, len(self._ids))
        columns = [self._queries.ids[query_idx], self._ids[id_idx], self._scores]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _add(
        self, query_idx: np.ndarray, row_idx: np.ndarray, products: np.ndarray
    ) -> None:
        not_self = self._queries.ids[query_idx] != self._rows.ids[row_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        products = products[not_self]
        n_buckets = self._tops.shape[1]
        bucket = query_idx * n_buckets + self._id_of_row[row_idx] % n_buckets
        np.maximum.at(self._tops.ravel(), bucket, products)
        self._contenders.append((query_idx, row_idx, products))
        self._n_contenders += len(query_idx)

    def _sift(self) -> None:
        """Raise each query's threshold to its `k`th best bucket and prune candidates below it."""
        kth_best = np.partition(self._tops, -self._k, axis=1)[:, -self._k]
        self._bar = np.maximum(self._bar, kth_best - 2 * self._slack)
        query_idx, row_idx, products = map(
            np.concatenate, zip(*self._contenders, strict=True)
        )
        keep = np.flatnonzero(products >= self._bar[query_idx])
        self._contenders, self._n_contenders = [
            (query_idx[keep], row_idx[keep], products[keep])
        ], len(keep)

    def _exact_scores(
        self, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        step = VALUES_PER_GATHER // max(self._rows.matrix.shape[1], 1) + 1
        for block in (
            slice(start, start + step) for start in range(0, len(query_idx), step)
        ):
            terms = (
                self._queries.matrix[query_idx[block]]
                * self._rows.matrix[row_idx[block]]
            )
            yield terms.cumsum(axis=1)[:, -1] + 0.0

    def _settle(self) -> None:
        """Rescore the candidates left after pruning and update each query's top-k and threshold."""
        [(query_idx, row_idx, _)] = self._contenders
        self._contenders, self._n_contenders = [NO_CANDIDATES], 0
        pairs = np.append(
            self._pairs, query_idx * len(self._ids) + self._id_of_row[row_idx]
        )
        scores = np.concatenate([self._scores, *self._exact_scores(query_idx, row_idx)])
        order = np.argsort(pairs)
        starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        pairs = pairs[order[starts]]
        scores = np.maximum.reduceat(scores[order], starts)
        query_idx = pairs // max(len(self._ids), 1)
        order = np.lexsort((-scores, query_idx))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        kth_idx = order[rank == self._k - 1]
        top_k_idx = order[rank < self._k]
        self._bar[query_idx[kth_idx]] = (
            scores[kth_idx] - self._slack[query_idx[kth_idx]]
        )
        self._pairs, self._scores = pairs[top_k_idx], scores[top_k_idx]


def merge_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Merge partial rankings into a top `k` per query: `query_id`, `rank`, `vec_id` and `score`.

    Each task keeps only its local top `k` per query before the shuffle that combines them.
    """
    deduplicated_df = scored_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(col("rank") <= k)
