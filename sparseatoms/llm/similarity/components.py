"""Connected components of an edge list, using alternating large-star and small-star operations.

The algorithm follows Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014).
Long chains converge in a logarithmic number of iterations. Neighbours are aggregated to their
minimum and joined back, never collected into lists, so a node may have any degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import SizedFrame, checkpoint_with_size, scratch_folder
from sparseatoms.sources.folders import ScratchFolder


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node id. Root nodes are omitted.

    `links` has two id columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    spark = links.sparkSession
    scratch = ScratchFolder(spark, scratch_folder(spark, "components"))
    edges = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    while True:
        # Unlike checkpointing, writing to Parquet also resets the size estimates inflated by joins.
        name = scratch.create("edges")
        edges = edges.where("node != component").distinct()
        edges.coalesce(spark.sparkContext.defaultParallelism).write.parquet(
            scratch.path_of(name)
        )
        edges = spark.read.schema(edges.schema).parquet(scratch.path_of(name))
        scratch.remove_created(except_for={name})

        endpoints = edges.selectExpr(
            "explode(array(node, component)) AS hub", "component"
        )
        node_stats = endpoints.groupBy("hub").agg(
            F.min("component").alias("lowest"), count("*").alias("n")
        )
        internal_nodes = node_stats.where("lowest < hub AND n > 1").selectExpr(
            "hub AS component", "lowest"
        )
        internal_nodes = checkpoint_with_size(internal_nodes)
        if internal_nodes.n_rows == 0:
            return edges
        edges = _small_star(_large_star(edges, internal_nodes))


def _large_star(edges: DataFrame, min_neighbours: SizedFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, min_neighbours, ["component"], "left")
    return joined.selectExpr("node", "coalesce(lowest, component) AS component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    return lookup_join(edges, min_neighbours, ["node"]).select(
        expr("if(component = lowest, node, component)").alias("node"),
        col("lowest").alias("component"),
    )
