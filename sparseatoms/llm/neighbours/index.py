"""A vector index of balanced posting lists, searched through a graph of their centroids.

The design follows Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor
search" (NeurIPS 2021). Only a bounded number of centroids is held in memory; the postings are
stored in a table. Vectors of any norm are mapped onto a unit sphere with one extra dimension before
clustering, as in Bachrach et al. (RecSys 2014), which turns inner products into distances.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from sparseatoms.functions.arrays import squared_norm
from sparseatoms.llm.batches import slice_batches, map_texts
from sparseatoms.llm.embeddings import filter_finite_vectors, filter_to_modal_width
from sparseatoms.llm.neighbours.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from sparseatoms.llm.neighbours.scoring import Vectors
from sparseatoms.plans.arrow import Batches
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_size, scratch_folder
from sparseatoms.sources.tables import save_tables

ROWS_PER_BATCH = 2_048

# Number of rows that a query's base distance must cover per requested neighbour.
BASE_ROWS_PER_NEIGHBOUR = 12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    Attributes:
        max_neighbours: Maximum number of neighbours that a search may request.
        list_size: Target number of vectors per centroid, up to `max_lists` centroids. Beyond that
            the lists grow and are searched in slices.
        sample_values: Maximum total number of vector components in the centroid training sample.
        max_replicas: Maximum number of posting lists per vector.
        boundary_ratio: A vector is only replicated to lists whose centroid is at most this many
            times as far as its nearest centroid.
    """

    max_neighbours: int = 20
    list_size: int = 64
    max_lists: int = 8_192
    sample_values: int = 1 << 22
    max_replicas: int = 4
    boundary_ratio: float = 1.06
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.max_neighbours, self.list_size, self.max_lists, self.sample_values
        if min(*sizes, self.max_replicas, self.boundary_ratio) < 1:
            raise ValueError("all sizes and the boundary ratio must be at least 1")


@dataclass(frozen=True)
class VectorIndex:
    """A postings table and the centroid graph used to search it.

    `postings` holds each `vec_id`, its `embedding` and its `lists`, nearest first. `radius` is the
    maximum vector norm at the time the centroids were fitted.
    """

    postings: DataFrame
    graph: CentroidGraph
    list_lengths: np.ndarray
    width: int
    radius: float
    settings: IndexSettings

    def usable_queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(size("embedding") == self.width)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index the `embedding` of every `vec_id`, writing the postings under the checkpoint folder.

    Rows are dropped if the id is null, or the vector is null, zero, not of the most common
    dimension or has a null or non-finite component. Other columns are ignored. Ties go to the
    smaller id, so duplicates of a vector beyond the first `max_neighbours + 1` can never appear in
    a result and are not indexed.
    """
    max_norm_expr = f"sqrt(max({squared_norm('CAST(embedding AS ARRAY<DOUBLE>)')}))"
    valid_df, stats = filter_to_modal_width(
        _filter_valid_vectors(vectors), radius=max_norm_expr
    )
    n_rows = stats["n_rows"]
    width = stats["width"]
    radius = stats["radius"]
    sample_size = settings.sample_values // max(width, 1)
    sample = Vectors.of(
        collect_sample(valid_df, n_rows, sample_size, settings.seed), width
    ).matrix
    points = (
        np.unique(lift_to_unit_sphere(sample, radius), axis=0)
        if width
        else np.ones((1, 1), np.float32)
    )
    n_lists = min(n_rows // settings.list_size, settings.max_lists, len(points) // 2)
    centroids = fit_balanced_centroids(
        points, n_lists, np.random.default_rng(settings.seed)
    )
    postings = _write_postings(valid_df, centroids, radius, settings)
    list_lengths, cluster_sizes = _list_sizes(postings, len(centroids))
    graph = CentroidGraph.of(centroids, cluster_sizes)
    return VectorIndex(postings, graph, list_lengths, width, radius, settings)


def add_vectors(index: VectorIndex, vectors: DataFrame) -> VectorIndex:
    """Return the index with `vectors` appended and assigned to the existing centroids.

    Existing postings are not read. Invalid rows are dropped as in `build_index`, as are vectors
    whose dimension differs from the index's. An id that is already indexed keeps both vectors.
    Lists become skewed if the new rows follow a different distribution, so retune the ratio. An
    empty index has no centroids and raises `ValueError`.
    """
    if not index.width:
        raise ValueError("an empty index cannot grow; build one from the new vectors")
    centroids = index.graph.centroids
    new_postings = _write_postings(
        index.usable_queries(vectors), centroids, index.radius, index.settings
    )
    list_lengths, cluster_sizes = _list_sizes(new_postings, len(centroids))
    return replace(
        index,
        postings=index.postings.unionByName(new_postings),
        graph=replace(index.graph, sizes=index.graph.sizes + cluster_sizes),
        list_lengths=index.list_lengths + list_lengths,
    )


def select_lists(
    graph: CentroidGraph, queries: np.ndarray, k: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, posting list) pairs to probe for a top-`k` search."""
    points = lift_to_unit_sphere(
        queries, np.linalg.norm(queries, axis=1, keepdims=True)
    )
    return graph.select(points, BASE_ROWS_PER_NEIGHBOUR * (k + 1), ratio)


def lift_to_unit_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    """Map vectors within `radius` onto the unit sphere by scaling and appending one component."""
    scaled = vectors / radius
    extra_component = np.sqrt(
        np.maximum(1 - np.square(scaled).sum(axis=1, keepdims=True), 0)
    )
    return np.hstack([scaled, extra_component]).astype(np.float32)


def collect_sample(df: DataFrame, n_rows: int, sample_size: int, seed: int) -> pa.Table:
    """Sample at most `sample_size` of the `n_rows` rows, independent of order and partitioning."""
    id_hash = pmod(xxhash64("vec_id", lit(seed)), lit(1 << 52))
    oversampled_df = df.where(id_hash / (1 << 52) * n_rows <= 2 * sample_size + 50)
    return (
        oversampled_df.orderBy(id_hash, "vec_id", "embedding")
        .limit(max(sample_size, 1))
        .toArrow()
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite_df = filter_finite_vectors(
        vectors.select(col("vec_id").cast("bigint"), "embedding")
    )
    return finite_df.where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")


def _write_postings(
    valid_df: DataFrame, centroids: np.ndarray, radius: float, settings: IndexSettings
) -> DataFrame:
    """Assign the vectors to their posting `lists`, then write and return the postings table."""

    def assign_lists(batches: Batches) -> Batches:
        for batch in slice_batches(batches, ROWS_PER_BATCH):
            points = lift_to_unit_sphere(
                Vectors.of(batch, centroids.shape[1] - 1).matrix, radius
            )
            nearest, assigned = assign_posting_lists(
                points, centroids, settings.max_replicas, settings.boundary_ratio
            )
            offsets = np.append(0, np.cumsum(assigned.sum(axis=1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                offsets, nearest[assigned].astype(np.int32)
            )
            yield batch.append_column("lists", lists)

    capped_df = _limit_duplicate_vectors(valid_df, settings.max_neighbours + 1)
    postings = map_texts(
        capped_df, assign_lists, f"{capped_df.schema.toDDL()}, lists array<int>"
    )
    return save_tables(
        scratch_folder(capped_df.sparkSession, "index"), postings=postings
    )["postings"]


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. Only digests and ids are shuffled."""
    digest = struct(*(xxhash64(lit(hash_seed), "embedding") for hash_seed in range(2)))
    hashed_df = df.withColumn("digest", digest)
    ids_df = hashed_df.select("digest", "vec_id").distinct()
    salt = pmod(
        xxhash64("vec_id"), lit(int(shuffle_partitions(df.sparkSession) ** 0.5))
    )
    for partition_keys in (["digest", salt], ["digest"]):
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy("vec_id"))
        ids_df = ids_df.withColumn("place", rank).where(col("place") <= max_copies + 1)
    cutoffs_df = ids_df.where(col("place") > max_copies).selectExpr(
        "digest", "vec_id AS first_surplus"
    )
    joined_df = lookup_join(
        hashed_df, checkpoint_with_size(cutoffs_df), ["digest"], "left"
    )
    return joined_df.where("first_surplus IS NULL OR vec_id < first_surplus").select(
        df.columns
    )


def _list_sizes(postings: DataFrame, n_lists: int) -> np.ndarray:
    """Return each list's length and the number of vectors for which it is the nearest list."""
    exploded_df = postings.select(posexplode("lists").alias("place", "list"))
    counts_df = exploded_df.groupBy("list").agg(count("*"), expr("count_if(place = 0)"))
    list_ids, *counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    sizes = np.zeros((2, n_lists), np.int64)
    sizes[:, list_ids] = counts
    return sizes
