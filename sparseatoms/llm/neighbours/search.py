"""Batch search of the index for a DataFrame of queries.

Each query is routed to its posting lists through the centroid graph. Consecutive lists are grouped
into task-sized bundles, so a vector is shuffled once per bundle rather than once per list. If a
bundle has too many postings or queries, they are split into slices, and each pair of a posting
slice and a query slice forms a tile of bounded size. Lists are never truncated.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparseatoms.functions.arrays import array_literal
from sparseatoms.llm.batches import slice_batches, map_texts
from sparseatoms.llm.neighbours.index import (
    IndexSettings,
    VectorIndex,
    build_index,
    select_lists,
)
from sparseatoms.llm.neighbours.scoring import (
    SCORED_SCHEMA,
    TopKRanker,
    Vectors,
    merge_top_k,
)
from sparseatoms.llm.neighbours.tuning import tune_ratio
from sparseatoms.llm.words import run_starts
from sparseatoms.plans.arrow import Batches
from sparseatoms.plans.limits import Limit, shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_frame

# Vector components in a tile's postings, within a factor of two. Its queries get an eighth as many.
TILE_VALUES = Limit("spark.sparseatoms.tileValues", 1 << 21)
POSTINGS_PER_QUERY = 8

QUERIES_PER_BATCH = 128

TILE_KEYS = ["bundle", "posting_slice", "query_slice"]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index `vectors`, tune the search to `target_recall`, and run `search_index` on `queries`."""
    index = build_index(vectors, replace(settings, max_neighbours=k))
    return search_index(
        index, queries, k, tune_ratio(index, queries, k, target_recall).ratio
    )


def search_index(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float
) -> DataFrame:
    """Return the top `k` inner products found per query: `query_id`, `rank`, `vec_id`, `score`.

    A query probes the lists whose centroids are at most `ratio` times as far as its nearest few.
    These always contain `k` other vectors if the index does. Scores are computed in double
    precision from the original vectors, ranks start at 1, and ties go to the smaller id. A query
    never matches its own id.

    `queries` must have `vec_id` and `embedding`; invalid rows are dropped as in `build_index`. If
    either side has duplicate ids, each pair of ids appears once, with its best score. The result
    is empty if either side is empty.
    """
    max_k = index.settings.max_neighbours
    if not 1 <= k <= max_k or not ratio >= 1:
        raise ValueError(f"need 1 <= k <= {max_k}, and a ratio of at least 1")
    spark, width = queries.sparkSession, index.width
    postings_per_tile = max(TILE_VALUES.of(spark) // max(width, k), POSTINGS_PER_QUERY)
    list_to_bundle = np.unique(
        run_starts(index.list_lengths) // postings_per_tile, return_inverse=True
    )[1]
    probes = _explode_by_bundle(
        checkpoint_frame(_route_queries(index, queries, k, ratio)), list_to_bundle
    )

    bundle_sizes = np.bincount(list_to_bundle, index.list_lengths).astype(np.int64)
    n_probes = np.zeros_like(bundle_sizes)
    for bundle, count in probes.groupBy("bundle").count().collect():
        n_probes[bundle] = count
    n_slices = {
        "posting": np.maximum(bundle_sizes // postings_per_tile, 1),
        "query": -(-n_probes * POSTINGS_PER_QUERY // postings_per_tile),
    }

    def search_tile(postings: pa.Table, probes: pa.Table) -> pa.Table:
        ranker = TopKRanker(Vectors.of(probes, width), Vectors.of(postings, width), k)
        postings_by_list = _group_by_list(postings)
        probes_by_list = _group_by_list(probes)
        for list_id in sorted(postings_by_list.keys() & probes_by_list.keys()):
            ranker.compare(probes_by_list[list_id], postings_by_list[list_id])
        return ranker.table()

    tiled_postings = _replicate_across_tiles(
        _explode_by_bundle(index.postings, list_to_bundle), n_slices, "posting", "query"
    )
    tiled_probes = _replicate_across_tiles(probes, n_slices, "query", "posting")
    tiles = tiled_postings.groupBy(TILE_KEYS).cogroup(tiled_probes.groupBy(TILE_KEYS))
    return merge_top_k(tiles.applyInArrow(search_tile, SCORED_SCHEMA), k)


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float
) -> DataFrame:
    """Return the valid queries with a `lists` column of the posting lists to probe."""
    graph = index.graph
    width = index.width
    valid_df = index.usable_queries(queries)

    def route_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, QUERIES_PER_BATCH):
            query_idx, list_ids = select_lists(
                graph, Vectors.of(batch, width).matrix, k, ratio
            )
            offsets = np.searchsorted(query_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            lists = pa.ListArray.from_arrays(offsets, list_ids.astype(np.int32))
            yield batch.append_column("lists", lists)

    return map_texts(
        valid_df, route_batches, f"{valid_df.schema.toDDL()}, lists array<int>"
    )


def _explode_by_bundle(df: DataFrame, list_to_bundle: np.ndarray) -> DataFrame:
    """Emit each row once per `bundle` that its `lists` span, keeping only that bundle's lists."""

    def explode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, QUERIES_PER_BATCH):
            list_ids = batch["lists"].flatten().to_numpy()
            packed_keys = (
                batch["lists"].value_parent_indices().to_numpy() << 32
                | list_to_bundle[list_ids]
            )
            order = np.argsort(packed_keys, kind="stable")
            packed_keys, starts = np.unique(packed_keys[order], return_index=True)
            offsets = np.append(starts, len(list_ids)).astype(np.int32)
            rows = batch.drop_columns("lists").take(packed_keys >> 32)
            rows = rows.append_column(
                "lists", pa.ListArray.from_arrays(offsets, list_ids[order])
            )
            yield rows.append_column("bundle", pa.array(packed_keys.astype(np.int32)))

    return map_texts(df, explode_batches, f"{df.schema.toDDL()}, bundle int")


def _replicate_across_tiles(
    df: DataFrame, n_slices: dict[str, np.ndarray], own_side: str, other_side: str
) -> DataFrame:
    """Hash each row to one slice of `own_side` and replicate it to every slice of `other_side`.

    The hash includes the row's partition id in its stored table, so duplicate rows spread out too.
    """
    n_own, n_other = (
        f"{array_literal(n_slices[side].tolist(), 'int')}[bundle]"
        for side in (own_side, other_side)
    )
    tiled_df = df.where(f"{n_other} > 0").selectExpr(
        "*",
        f"pmod(hash(vec_id, spark_partition_id()), {n_own}) AS {own_side}_slice",
        f"explode(sequence(0, {n_other} - 1)) AS {other_side}_slice",
    )
    return tiled_df.repartition(shuffle_partitions(df.sparkSession), *TILE_KEYS)


def _group_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    """Map each posting list id to the indices of the rows that reference it."""
    lists = table["lists"].combine_chunks()
    order = np.argsort(lists.flatten().to_numpy(), kind="stable")
    list_ids, starts = np.unique(lists.flatten().to_numpy()[order], return_index=True)
    row_indices = np.split(lists.value_parent_indices().to_numpy()[order], starts)[1:]
    return dict(zip(list_ids.tolist(), row_indices, strict=True))
