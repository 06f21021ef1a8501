"""Utilities for limiting Python worker memory overhead outside the executor heap."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# glibc `mallopt` parameters and the values used in Python workers.
M_TRIM_THRESHOLD, KEPT_BYTES = -1, 96 << 20
M_MMAP_THRESHOLD = -3
LARGEST_KEPT_ARRAY = 32 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, which adds up at Spark's 64 MB default.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def enable_memory_reuse() -> None:
    """Retain freed memory in the worker between batches to avoid repeated page faults."""
    _call_allocator("mallopt", M_TRIM_THRESHOLD, KEPT_BYTES)
    _call_allocator("mallopt", M_MMAP_THRESHOLD, LARGEST_KEPT_ARRAY)


def release_memory() -> None:
    """Release freed memory to the OS so that idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    _call_allocator("malloc_trim", 0)


def _call_allocator(func_name: str, *args: int) -> None:
    """Call a glibc allocator function, or do nothing if it is unavailable."""
    if sys.platform == "linux" and (
        func := getattr(ctypes.CDLL(None), func_name, None)
    ):
        func(*args)
