"""Run Python text processing on Arrow batches of similar byte size to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparseatoms.llm.columns import sanitize_text
from sparseatoms.llm.memory import (
    limit_arrow_batch_size,
    release_memory,
    enable_memory_reuse,
)
from sparseatoms.plans.arrow import Batches, ship_library_to_executors, map_batches

# Target bytes of text per batch. Intermediate arrays are roughly ten times larger.
BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, so that batches of very short texts are also bounded.
ROW_BYTES = 128

ArrayFunction = Callable[[pa.Array], pa.Array]
Rows = Iterator[dict]
Columns = dict[str, np.ndarray | pa.Array | list]


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return row slices of `texts` that each exceed `batch_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_batches(batches: Batches, max_rows: int) -> Batches:
    """Split batches into non-empty slices of at most `max_rows` rows."""
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `map_batches` with a limited Arrow batch size, and release memory afterwards."""
    limit_arrow_batch_size(df.sparkSession)
    return map_batches(
        df, lambda batches: _iter_and_release_memory(func(batches)), schema
    )


def apply_to_texts(
    spark: SparkSession,
    text: Column | str,
    func_factory: Callable[[], ArrayFunction],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute a `return_type` value per text with an Arrow UDF, treating null as an empty string.

    Each task calls `func_factory` once and applies the returned function to batches of texts.
    """

    def iter_results(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in arrays:
            for row_slice in slice_by_bytes(texts, batch_bytes):
                yield func(texts[row_slice])

    def process_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_and_release_memory(iter_results(arrays))

    limit_arrow_batch_size(spark)
    ship_library_to_executors()
    return arrow_udf(process_texts, return_type)(sanitize_text(text))


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Flat-map rows that have a `text` column. `func` returns the output columns keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return map_texts(
        df.withColumn("text", sanitize_text("text")), process_partition, schema
    )


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through `func`, which consumes and yields rows as dicts."""
    return map_batches_to_rows(df, lambda batches: func(iter_rows(batches)), schema)


def map_batches_to_rows(
    df: DataFrame, func: Callable[[Batches], Rows], schema: str
) -> DataFrame:
    """Run `map_texts` with a function that yields rows as dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        rows, size = [], 0
        for row in func(batches):
            rows.append(row)
            size += ROW_BYTES + sum(
                len(v) for v in row.values() if isinstance(v, (str, bytes))
            )
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_texts(df, process_partition, schema)


def iter_rows(batches: Batches) -> Rows:
    """Yield rows as dicts, materializing one chunk at a time to bound memory usage."""
    for batch in batches:
        chunk_size = max(len(batch) * BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _iter_and_release_memory(results: Iterator) -> Iterator:
    enable_memory_reuse()
    yield from results
    release_memory()
