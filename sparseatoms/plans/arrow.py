"""Data conversion between Spark, Arrow and NumPy."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MODEL_BYTES_PER_TASK = 1 << 18

Batches = Iterator[pa.RecordBatch]


def ship_library_to_executors() -> None:
    """Register this library for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def map_batches(
    frame: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that may depend on this library."""
    ship_library_to_executors()
    return frame.mapInArrow(task, schema)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of `width` doubles to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    if lists.null_count or np.any(lists.value_lengths().to_numpy() != width):
        raise ValueError(f"every row must have {width} numbers")
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def create_model_df(spark: SparkSession, batch: pa.RecordBatch) -> DataFrame:
    """Create a DataFrame for a model's smaller dimension, coalesced according to its size."""
    frame = spark.createDataFrame(pa.Table.from_batches([batch]))
    return frame.coalesce(batch.nbytes // MODEL_BYTES_PER_TASK + 1)


def report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metrics, for example with one row per atom."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
