"""Fit each group of matrix rows independently, initialized from codes shared by all rows.

Each atom is initialized as the product of the group's current residual and the shared code, so
atoms with the same index correspond to the same pattern across groups.

A narrow matrix is not shuffled. Each task computes partial summaries per group, the summaries are
merged, and the fit iterates on the merged summary regardless of the group's row count. For a wider
matrix, groups are fitted sequentially, each using the whole cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from sparseatoms.functions.arrays import dot
from sparseatoms.learning.by_rows import (
    RowModel,
    RowSummary,
    merge_summaries,
    summary_of,
)
from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import Fit, Residual, learn_atom
from sparseatoms.learning.layout import ExpansionRequest, Layout
from sparseatoms.learning.prepare import prepare_rows
from sparseatoms.learning.settings import ROUNDING, FitSettings
from sparseatoms.learning.starts import GivenVectors
from sparseatoms.plans.arrow import (
    Batches,
    lists_to_matrix,
    map_batches,
    matrix_to_lists,
)
from sparseatoms.plans.blocks import PACKED_SCHEMA, Block, pack_arrays, unpack_arrays
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.limits import SUMMARY_WIDTH, shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_size, scratch_folder
from sparseatoms.plans.ordering import key_positions
from sparseatoms.sources.tables import union_pages, write_partitioned

FIT_SCHEMA = (
    "name string, atom int, code array<double>, weights array<double>, offset double"
)


def fit_groups(
    rows: DataFrame, codes_df: DataFrame, shape: tuple[int, int], settings: FitSettings
) -> dict[str, DataFrame]:
    """Fit all groups and return `atoms` and `codes` tables of `name`, `atom`, `idx` and `value`.

    `rows` contains the group key `name` (a string), `row_id` and finite `vals`. `codes_df` contains
    the shared codes as `atom`, `idx` and `value`, and `shape` is (number of codes, code length).
    """
    if shape[1] <= SUMMARY_WIDTH.of(rows.sparkSession) or rows.isEmpty():
        return _fit_summaries(rows, codes_df, shape, settings)
    return union_pages(_fit_groups_sequentially(rows, codes_df, shape, settings))


def fit_atoms_from_codes(
    matrix: Layout | RowModel, settings: FitSettings
) -> Iterator[Fit]:
    """Fit one atom per code in `matrix.given_codes`, each to the residual of the previous fits."""
    residual = Residual((), matrix.sum_squares, matrix.sum_squares)
    for code in matrix.given_codes:
        [start] = matrix.expand([ExpansionRequest(code, residual.removed)])
        if start.norm <= ROUNDING * code.norm * math.sqrt(matrix.sum_squares):
            start = start._replace(norm=0.0)
        fit = learn_atom(matrix, settings, start, residual)
        residual = fit.residual
        yield fit


def _fit_summaries(
    rows: DataFrame, codes_df: DataFrame, shape: tuple[int, int], settings: FitSettings
) -> dict[str, DataFrame]:
    n_atoms, n_cols = shape
    atom, idx, value = map(
        np.array, codes_df.select("atom", "idx", "value").toArrow().columns
    )
    shared_codes = np.zeros(shape)
    shared_codes[atom, idx] = value

    def fit_partition(batches: Batches) -> Batches:
        for name, summary in _merged(batches):
            model = RowModel(summary, shared_codes)
            fits = list(fit_atoms_from_codes(model, settings))
            weights, offsets = model.recipes([fit.atom for fit in fits])
            codes = np.array([fit.code.values for fit in fits])
            arrays = np.arange(n_atoms, dtype=np.int32), *map(
                matrix_to_lists, (codes, weights)
            )
            columns = [pa.repeat(name, n_atoms), *arrays, offsets]
            yield pa.record_batch(
                columns, ["name", "atom", "code", "weights", "offset"]
            )

    fits = checkpoint_with_size(
        map_batches(_summarize_groups(rows, n_cols), fit_partition, FIT_SCHEMA)
    )
    value_expr = f"{dot('vals', 'weights')} - offset + 0D AS value"
    atoms = lookup_join(rows, fits, ["name"]).selectExpr(
        "name", "atom", "row_id AS idx", value_expr
    )
    codes = fits.frame.selectExpr("name", "atom", "posexplode(code) AS (idx, value)")
    return {"atoms": atoms, "codes": codes.withColumn("idx", col("idx").cast("bigint"))}


def _summarize_groups(rows: DataFrame, n_cols: int) -> DataFrame:
    """Return a few partial summaries per group, partitioned and sorted by group name.

    Salting lets large groups merge in two stages.
    """

    def summarize_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            names = pc.dictionary_encode(batch["name"])
            order = np.argsort(names.indices.to_numpy(), kind="stable")
            split_indices = np.cumsum(np.bincount(names.indices.to_numpy()))[:-1]
            groups = np.split(
                lists_to_matrix(batch["vals"], n_cols)[order], split_indices
            )
            for name, dense in zip(names.dictionary.to_pylist(), groups, strict=True):
                block = Block.of_matrix(np.arange(len(dense)), dense, dense[:, :0])
                yield _pack_summary(name, summary_of(block, n_cols, narrow=True))

    def merge(batches: Batches) -> Batches:
        return (_pack_summary(name, summary) for name, summary in _merged(batches))

    n_partitions = shuffle_partitions(rows.sparkSession)
    schema = f"{PACKED_SCHEMA}, name string"
    partial_df = map_batches(
        rows.select("name", "vals"),
        lambda batches: merge(summarize_batches(batches)),
        schema,
    )
    salted_df = partial_df.repartition(
        "name", spark_partition_id() % math.isqrt(n_partitions)
    )
    merged_df = map_batches(salted_df.sortWithinPartitions("name"), merge, schema)
    return merged_df.repartition(n_partitions, "name").sortWithinPartitions("name")


def _pack_summary(name: str, summary: RowSummary) -> pa.RecordBatch:
    return pack_arrays(summary).append_column("name", pa.array([name]))


def _merged(batches: Batches) -> Iterator[tuple[str, RowSummary]]:
    keyed_summaries = (
        pair
        for batch in batches
        for pair in zip(batch["name"].to_pylist(), unpack_arrays(batch), strict=True)
    )
    for name, pairs in groupby(keyed_summaries, itemgetter(0)):
        yield name, RowSummary(*reduce(merge_summaries, map(itemgetter(1), pairs)))


def _fit_groups_sequentially(
    rows: DataFrame, codes_df: DataFrame, shape: tuple[int, int], settings: FitSettings
) -> Iterator[dict[str, DataFrame]]:
    """Write the rows partitioned by group, then fit each group by reading only its partition."""
    spark, (n_atoms, n_cols) = rows.sparkSession, shape
    folder = scratch_folder(spark, "groups")
    group_ids = key_positions(rows, "name", "number")
    write_partitioned(
        lookup_join(rows, group_ids, ["name"]).drop("name"), folder, ["number"]
    )
    code_sources = [GivenVectors(codes_df, "atom", range(n_atoms))]
    for name, group_id in group_ids.frame.toLocalIterator():
        group_df = spark.read.parquet(f"{folder}/number={group_id}")
        with prepare_rows(group_df, codes=code_sources, n_cols=n_cols) as matrix:
            learned = Dictionary(matrix, list(fit_atoms_from_codes(matrix, settings)))
        tables = {"atoms": learned.atoms(), "codes": learned.codes()}
        yield {
            key: table.select(lit(name).alias("name"), "*")
            for key, table in tables.items()
        }
