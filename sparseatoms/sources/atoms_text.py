"""Vector text format: one line per vector, each value with six decimals and a trailing space.

An output is a folder of part files, each containing complete lines of any length. Concatenating
them in name order, as in `cat OUTPUT/part-*`, gives the full text. Tasks format chunks of a line in
parallel, and the chunks are concatenated in storage, so no task or driver ever holds a full line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, when

from sparseatoms.functions.text import format_six_decimals
from sparseatoms.plans.joins import with_group_totals
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_metrics
from sparseatoms.plans.ordering import with_offsets
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.file_pieces import ConcatSpec, concat_chunks
from sparseatoms.sources.folders import Folder
from sparseatoms.sources.linked_outputs import STAGED_PART_NAME, AtomicOutputGroup

# Spark part file names contain the task's partition ID and a per-task file counter.
CHUNK_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.txt")

# A separate chunk is not worth the overhead for fewer values than this.
VALUES_PER_CHUNK = 1 << 15


def write_atoms_text(vectors: DataFrame, path: str, by: str = "atom") -> None:
    """Atomically append one line per dense vector, ordered by `by`."""
    entries, metrics = checkpoint_with_metrics(
        vectors.select(by, "idx", "value"),
        n="count(*)",
        name=f"min({by})",
        idx="min(idx)",
    )
    if not metrics["n"]:
        Folder(vectors.sparkSession, path).make()
        return
    needs_newline = (col("idx") == metrics["idx"]) & (col(by) != metrics["name"])
    token = concat(
        when(needs_newline, "\n").otherwise(""), expr(format_six_decimals("value"))
    )
    _append_tokens({path: entries.orderBy(by, "idx").select(token)})


def append_lines(
    vectors: Mapping[str, DataFrame], ends: Sequence[int] | None = None
) -> None:
    """Append one dense vector to each output in a single `AtomicOutputGroup` commit.

    `ends` optionally gives the exclusive upper bound of each vector's zero-based `idx`. This allows
    range partitioning without a sampling pass, so each vector is computed only once.
    """
    sorted_vectors = map(
        _partition_and_sort, vectors.values(), ends or [None] * len(vectors)
    )
    tokens = (
        vector.selectExpr(format_six_decimals("value")) for vector in sorted_vectors
    )
    _append_tokens(dict(zip(vectors, tokens, strict=True)))


def read_atoms_text(spark: SparkSession, path: str) -> DataFrame:
    """Read each `value` in a vector text file or folder with its zero-based `line_no` and `idx`."""
    entries = read_tokens(spark, path).where("value IS NOT NULL")
    entries = with_group_totals(entries, ["line_no"], line_start="min(numbers_before)")
    return entries.selectExpr("line_no", "numbers_before - line_start AS idx", "value")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read text split on spaces instead of newlines, so that long lines are read in parallel.

    Each token has the `line_no` it ends on, a `numbers_before` count and a nullable `value`.
    """
    tokens = spark.read.text(path, lineSep=" ", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        r"length(value) - length(replace(value, '\n')) AS n_line_ends",
        "try_cast(value AS DOUBLE) AS value",
    )
    indexed_tokens = with_offsets(
        tokens,
        ["file", "split", "serial"],
        lines_before="n_line_ends",
        numbers_before="int(value IS NOT NULL)",
    )
    line_no_expr = "lines_before + n_line_ends AS line_no"
    return indexed_tokens.frame.selectExpr(line_no_expr, "numbers_before", "value")


def _partition_and_sort(vector: DataFrame, end: int | None) -> DataFrame:
    if not end:
        return vector.orderBy("idx")
    n_partitions = min(
        -(-end // VALUES_PER_CHUNK), shuffle_partitions(vector.sparkSession)
    )
    partition_id = expr(f"int(idx div {-(-end // n_partitions)})")
    return vector.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "idx"
    )


def _append_tokens(tokens: Mapping[str, DataFrame]) -> None:
    spark = next(iter(tokens.values())).sparkSession
    with AtomicOutputGroup(spark, list(tokens)).adding() as staging_folders:
        write_args = zip(tokens.values(), staging_folders, strict=True)
        writes = (partial(_write_chunks, *args) for args in write_args)
        concat_chunks(spark, run_concurrently(spark, *writes))


def _write_chunks(tokens: DataFrame, pieces: Folder) -> ConcatSpec:
    tokens.write.text(pieces.path, compression="none", lineSep=" ")
    matches = filter(None, map(CHUNK_FILE_PATTERN.fullmatch, pieces.names()))
    names = [
        match[0]
        for match in sorted(matches, key=lambda match: [*map(int, match.groups())])
    ]
    return ConcatSpec(pieces, names, "\n", STAGED_PART_NAME)
