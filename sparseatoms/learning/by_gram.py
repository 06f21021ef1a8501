"""Model for any number of rows that stores only their Gram matrix, as a DataFrame of tiles.

Used for streams whose rows are too wide for a QR summary. With A as defined in `by_rows`, the
DataFrame holds A^T A, so its size depends only on the number of columns. New rows are accumulated
tile by tile, and each iteration of a fit is a single pass over the tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from sparseatoms.learning.by_rows import RowModel, RowSummary
from sparseatoms.plans.arrow import Batches, map_batches
from sparseatoms.plans.blocks import (
    PACKED_SCHEMA,
    Arrays,
    Block,
    Blocks,
    merge_partials,
    pack_arrays,
    unpack_arrays,
)
from sparseatoms.plans.limits import shuffle_partitions

# A tile is a submatrix starting at row `top` and column `left`. Only tiles on or above the
# diagonal are stored.
TILE_SCHEMA = f"{PACKED_SCHEMA}, top bigint, left bigint"

MIN_TILE_SIDE = 8


def compute_tile_side(max_model_values: int) -> int:
    """Return a tile side length small enough for a task to hold a few tiles at once."""
    return max(math.isqrt(max_model_values) // 2, MIN_TILE_SIDE)


def update_gram_tiles(
    tiles: DataFrame,
    prev_summary: RowSummary,
    batch_blocks: Blocks,
    batch_summary: RowSummary,
    tile_side: int,
) -> DataFrame:
    """Add a batch of rows to the Gram tiles, centring the result on the combined means.

    The new rows are centred on their own means. The difference from the previous means is handled
    by a rank-one correction (the outer product of one extra row), as in Chan, Golub and LeVeque's
    variance update.
    """
    spark = tiles.sparkSession
    means = batch_summary.means
    n_cols = len(batch_summary.column_sums)
    tile_offsets = list(
        combinations_with_replacement(range(0, len(means), tile_side), 2)
    )
    weight = (
        prev_summary.n_rows
        / max(prev_summary.n_rows + batch_summary.n_rows, 1)
        * batch_summary.n_rows
    )
    correction = math.sqrt(weight) * (means - prev_summary.means)

    def pack_factors(centered: np.ndarray) -> Batches:
        for top, left in tile_offsets:
            yield _pack_tile(
                [
                    centered[:, top : top + tile_side],
                    centered[:, left : left + tile_side],
                ],
                top,
                left,
            )

    def pack_block_factors(block: Block) -> Batches:
        for row_slice, dense in block.dense_slices(n_cols):
            yield from pack_factors(np.hstack([block.extras[row_slice], dense]) - means)

    correction_df = map_batches(
        spark.range(1).coalesce(1),
        lambda _: pack_factors(correction[None]),
        TILE_SCHEMA,
    )
    n_salts = -(-shuffle_partitions(spark) // len(tile_offsets))
    products_df = _sum_tile_terms(
        batch_blocks.transform(pack_block_factors, TILE_SCHEMA).union(correction_df),
        n_salts,
    )
    return _sum_tile_terms(tiles.union(products_df), 1)


class GramModel(RowModel):
    """Fits atoms using only a row summary and the Gram matrix tiles."""

    def __init__(self, summary: RowSummary, tiles: DataFrame):
        super().__init__(summary)
        self._tiles = tiles
        self._n_partitions = tiles.select(spark_partition_id()).distinct().count()

    def _products(self, weights: np.ndarray) -> np.ndarray:
        def compute_partials(batches: Batches) -> Iterator[Arrays]:
            products = np.zeros_like(weights)
            for top, left, (tile,) in _unpack_tiles(batches):
                rows = slice(top, top + len(tile))
                columns = slice(left, left + tile.shape[1])
                products[:, columns] += weights[:, rows] @ tile
                if top != left:
                    products[:, rows] += weights[:, columns] @ tile.T
            yield [products]

        zero = [np.zeros_like(weights)]
        return merge_partials(self._tiles, self._n_partitions, compute_partials, zero)[
            0
        ]


def _pack_tile(arrays: list[np.ndarray], top: int, left: int) -> pa.RecordBatch:
    return pack_arrays(arrays).append_column("top", [top]).append_column("left", [left])


def _unpack_tiles(batches: Batches) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for batch in batches:
        tile_offsets = batch["top"].to_pylist(), batch["left"].to_pylist()
        yield from zip(*tile_offsets, unpack_arrays(batch), strict=True)


def _sum_tile_terms(terms_df: DataFrame, n_salts: int) -> DataFrame:
    """Aggregate the terms into at most `n_salts` partial sums per tile.

    Each term is either a tile or a pair of factors whose product is a tile.
    """

    def sum_partition(batches: Batches) -> Batches:
        for tile_offset, group in groupby(
            _unpack_tiles(batches), lambda record: record[:2]
        ):
            values = (
                term[0] if len(term) == 1 else term[0].T @ term[1] for *_, term in group
            )
            yield _pack_tile([sum(values)], *tile_offset)

    partitioned_df = terms_df.repartition("top", "left", spark_partition_id() % n_salts)
    return map_batches(
        partitioned_df.sortWithinPartitions("top", "left"), sum_partition, TILE_SCHEMA
    )
