"""Read text files with line numbers and byte offsets."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from sparseatoms.operators.lines import LINE_KEYS, number_lines
from sparseatoms.plans.arrow import Batches, map_batches
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import checkpoint_frame
from sparseatoms.plans.ordering import with_offsets

# A path to a text file or directory, or a DataFrame of lines.
TextSource = str | DataFrame

SCANNED_SCHEMA = (
    "file_name string, file_size bigint, split_start bigint, serial bigint, line string"
)

COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"


def read_lines(spark: SparkSession, source: TextSource) -> DataFrame:
    """Return `file_name`, `byte_offset` and `line` (without its line feed) for each input line."""
    lines = source if isinstance(source, DataFrame) else _read_files(spark, source)
    return lines.select(*LINE_KEYS, "line")


def read_indexed_lines(spark: SparkSession, source: TextSource) -> DataFrame:
    """Return deduplicated lines with a zero-based `row_id` in file name and byte offset order."""
    if isinstance(source, DataFrame):
        return number_lines(read_lines(spark, source))
    return _read_files(spark, source)


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, deriving row IDs and byte offsets from per-split line and byte counts.

    The text is scanned once and checkpointed, because a second scan might use different splits.
    """
    scanned = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    lines_with_offsets = checkpoint_frame(
        map_batches(
            scanned,
            _add_split_offsets,
            f"{SCANNED_SCHEMA}, split bigint, offset bigint",
        )
    )
    split_sizes = lines_with_offsets.groupBy(
        "file_name", "file_size", "split_start", "split"
    ).agg(expr("count(*) AS n_lines"), expr("sum(octet_length(line) + 1) AS n_bytes"))
    row_offsets = with_offsets(
        split_sizes, ["file_name", "split_start"], first_row="n_lines"
    )
    # The reader strips the BOM, so an uncompressed file with one is larger than its lines' total.
    has_extra_bytes = expr("file_size > sum(n_bytes) OVER (PARTITION BY file_name)")
    is_uncompressed = ~col("file_name").rlike(COMPRESSED_FILE_PATTERN)
    bom_size = when(has_extra_bytes & is_uncompressed, len(BOM_UTF8)).otherwise(0)
    split_offsets = row_offsets.frame.withColumn("mark", bom_size).selectExpr(
        "split",
        "first_row",
        "sum(n_bytes) OVER (PARTITION BY file_name ORDER BY split_start) - n_bytes AS first_byte",
        "mark",
    )
    return lookup_join(lines_with_offsets, split_offsets, ["split"]).selectExpr(
        "first_row + serial - split AS row_id",
        "file_name",
        "if(first_byte + offset = 0, 0, mark + first_byte + offset) AS byte_offset",
        "line",
    )


def _add_split_offsets(batches: Batches) -> Batches:
    """Add `split` (the `serial` of the split's first line) and the byte `offset` from that line."""
    first_serials, bytes_seen = {}, defaultdict(int)
    for batch in filter(len, batches):
        file_ids = pc.dictionary_encode(batch["file_name"]).indices.to_numpy()
        bounds = (
            np.flatnonzero(np.diff(file_ids) | np.diff(batch["split_start"].to_numpy()))
            + 1
        )
        for start, end in pairwise([0, *bounds, len(batch)]):
            lines = batch.slice(start, end - start)
            key = lines["file_name"][0].as_py(), lines["split_start"][0].as_py()
            split_id = first_serials.setdefault(key, lines["serial"][0].as_py())
            line_sizes = pc.binary_length(lines["line"]).to_numpy().astype(np.int64) + 1
            offsets = bytes_seen[key] + line_sizes.cumsum() - line_sizes
            bytes_seen[key] += line_sizes.sum()
            lines = lines.append_column("split", np.full(len(lines), split_id))
            yield lines.append_column("offset", offsets)
