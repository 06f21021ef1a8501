"""Persist an index across sessions as two Parquet tables and a JSON metadata file."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from sparseatoms.llm.neighbours.centroids import CentroidGraph
from sparseatoms.llm.neighbours.index import IndexSettings, VectorIndex
from sparseatoms.plans.arrow import lists_to_matrix, matrix_to_lists, create_model_df
from sparseatoms.sources.folders import Folder
from sparseatoms.sources.tables import save_tables

METADATA_FILE = "index.json"


def save_index(index: VectorIndex, path: str) -> None:
    """Write the index to a new folder. The metadata file is written last, as a commit marker."""
    spark = index.postings.sparkSession
    lists = {
        "list": np.arange(len(index.list_lengths)),
        "centroid": matrix_to_lists(index.graph.centroids),
        "n_postings": index.list_lengths,
        "n_nearest": index.graph.sizes,
    }
    save_tables(
        path,
        postings=index.postings,
        lists=create_model_df(spark, pa.record_batch(lists)),
    )
    metadata = {
        "width": index.width,
        "radius": index.radius,
        "settings": asdict(index.settings),
    }
    Folder(spark, path).write_text(METADATA_FILE, json.dumps(metadata))


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load a saved index. Only its centroids (at most `max_lists`) are collected to the driver."""
    folder = Folder(spark, path)
    if not folder.has(METADATA_FILE):
        raise FileNotFoundError(f"{path} holds no complete index")
    metadata = json.loads(folder.read_text(METADATA_FILE))
    lists = spark.read.parquet(folder.path_of("lists")).toArrow().sort_by("list")
    centroids = lists_to_matrix(lists["centroid"], metadata["width"] + 1)
    return VectorIndex(
        postings=spark.read.parquet(folder.path_of("postings")),
        graph=CentroidGraph.of(centroids, lists["n_nearest"].to_numpy()),
        list_lengths=lists["n_postings"].to_numpy(),
        width=metadata["width"],
        radius=metadata["radius"],
        settings=IndexSettings(**metadata["settings"]),
    )
