"""Parquet readers and writers for query input tables and result tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.plans.parallel import run_concurrently

READINGS_SCHEMA = "row_id bigint, col_id bigint, value double, observed_at timestamp_ntz, loaded_at timestamp_ntz"

# Columns used by the queries. Explicit schemas avoid a footer scan and are required for streaming.
SCHEMAS = {
    "tall_lines": "file_name string, byte_offset bigint, line string, written_at timestamp_ntz",
    "tall_templates": "template_id bigint, idx bigint, value double",
    "batch_lines": "matrix_id bigint, byte_offset bigint, line string",
    "fit_requests": (
        "request_id bigint, matrix_id bigint, n_rows bigint, n_cols bigint,"
        " nonzero_fraction double, n_atoms int, epsilon double, random_state bigint,"
        " prefix string, submitted_at timestamp_ntz"
    ),
    "triple_lines": "file_name string, byte_offset bigint, line string",
    "sparse_cells": READINGS_SCHEMA,
    "row_vectors": "atom_id bigint, row_id bigint, value double",
    "col_vectors": "atom_id bigint, col_id bigint, value double",
    "wide_cells": "row_id bigint, col_id bigint, value double",
    "wide_signals": "signal_id bigint, row_id bigint, value double",
    "vector_headers": "vector_id bigint, length bigint, previous_id bigint",
    "vector_entries": "vector_id bigint, idx bigint, value double",
    "embeddings": "vec_id bigint, embedding array<float>",
    "events": "ts timestamp_ntz, user_id bigint, value double",
    "lineitem": "l_suppkey bigint, l_partkey bigint, l_quantity double",
}

# Approximate input size of each micro-batch when a stream processes a backlog.
BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` in `tables_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the existing and new files of `<name>.parquet` in `tables_dir`."""
    # A file stream requires a directory or a glob. A glob also matches a single-file table.
    escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", tables_dir)
    return stream_files(spark, f"{escaped_dir}/{{{name}.parquet}}", like=name)


def stream_files(spark: SparkSession, path: str, like: str) -> DataFrame:
    """Stream Parquet files from `path` using the schema of the table named by `like`."""
    reader = spark.readStream.schema(SCHEMAS[like])
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)


def save_tables(path: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to a new Parquet directory `<path>/<name>` and return the saved tables."""
    spark = next(iter(tables.values())).sparkSession

    def write_and_reload(name: str) -> DataFrame:
        tables[name].write.parquet(f"{path}/{name}")
        return spark.read.schema(tables[name].schema).parquet(f"{path}/{name}")

    saved_dfs = run_concurrently(
        spark, *(partial(write_and_reload, name) for name in tables)
    )
    return dict(zip(tables, saved_dfs, strict=True))


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write a new Parquet table partitioned by `columns`, rebalancing for even file sizes."""
    (df.hint("rebalance", *columns) if columns else df).write.parquet(
        path, partitionBy=list(columns)
    )


def union_pages(pages: Iterator[dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Union the tables of the same name across one or more pages of results.

    Multiple pages are written out incrementally so that their data and plans do not accumulate.
    """
    first, second = next(pages), next(pages, None)
    if second is None:
        return first
    spark = next(iter(first.values())).sparkSession
    scratch_dir = scratch_folder(spark, "pages")
    for page_number, page in enumerate(chain([first, second], pages)):
        save_tables(
            scratch_dir,
            **{f"{name}/page={page_number}": df for name, df in page.items()},
        )
    return {
        name: spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}").drop("page")
        for name, df in first.items()
    }
