"""Tune the distance ratio by measuring recall against a brute-force search.

How many lists a query must probe depends on the data: few if the vectors are clustered, and most of
them if they are spread evenly over many dimensions. The ratio is therefore chosen empirically.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode

from sparseatoms.llm.batches import map_texts
from sparseatoms.llm.neighbours.index import VectorIndex, collect_sample, select_lists
from sparseatoms.llm.neighbours.scoring import (
    SCORED_SCHEMA,
    TopKRanker,
    Vectors,
    merge_top_k,
)
from sparseatoms.plans.arrow import Batches

# Search grid for the ratio. The last value probes every list, which guarantees full recall.
CANDIDATE_RATIOS = (*(1 + np.geomspace(0.001, 30, 127)).tolist(), math.inf)


class Tuning(NamedTuple):
    """The selected ratio and the recall it achieves on the sampled queries."""

    ratio: float
    recall: float


def tune_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 256,
) -> Tuning:
    """Find the smallest candidate ratio that reaches `target_recall` on a sample of `queries`.

    Computing the ground truth requires a full scan of the postings.
    """
    valid_df = index.usable_queries(queries)
    sample = Vectors.of(
        collect_sample(valid_df, valid_df.count(), sample_size, seed=1), index.width
    )
    ground_truth = _find_exact_neighbours(index, sample, k)
    if not len(ground_truth):
        return Tuning(CANDIDATE_RATIOS[0], 1.0)
    lists = ground_truth["lists"].combine_chunks()
    neighbour_idx = lists.value_parent_indices().to_numpy()
    list_ids = lists.flatten().to_numpy()
    order = np.argsort(sample.ids)
    query_idx = order[
        np.searchsorted(sample.ids, ground_truth["query_id"], sorter=order)
    ][neighbour_idx]

    @cache
    def compute_recall(ratio: float) -> float:
        is_probed = np.zeros((len(sample.ids), len(index.list_lengths)), bool)
        is_probed[select_lists(index.graph, sample.matrix, k, ratio)] = True
        return len(np.unique(neighbour_idx[is_probed[query_idx, list_ids]])) / len(
            ground_truth
        )

    ratio = CANDIDATE_RATIOS[
        bisect_left(CANDIDATE_RATIOS, min(target_recall, 1), key=compute_recall)
    ]
    return Tuning(ratio, compute_recall(ratio))


def _find_exact_neighbours(index: VectorIndex, queries: Vectors, k: int) -> pa.Table:
    """Return the exact top `k` neighbours of each `query_id`, with the `lists` containing them."""
    width = index.width

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            ranker = TopKRanker(queries, Vectors.of(batch, width), k)
            ranker.compare(np.arange(len(queries.ids)), np.arange(len(batch)))
            yield from ranker.table().to_batches()

    top_k_df = merge_top_k(
        map_texts(index.postings.drop("lists"), score_batches, SCORED_SCHEMA), k
    )
    # top_k_df is safe to broadcast: it has at most k rows per sampled query.
    assignments_df = index.postings.select("vec_id", explode("lists").alias("list"))
    grouped = assignments_df.join(broadcast(top_k_df), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    return grouped.agg(collect_set("list").alias("lists")).toArrow()
