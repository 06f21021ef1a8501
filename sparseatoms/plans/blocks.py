"""A matrix stored as a DataFrame of blocks, for multiplication without a shuffle.

A *line* is a full row or column, whichever the matrix has more of. A block holds many lines in
compressed sparse format, so a pass costs one Arrow transfer and one vectorized product per block.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import chain, pairwise
from pathlib import Path
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparseatoms.functions.arrays import double_array
from sparseatoms.plans.arrow import Batches, lists_to_matrix, map_batches
from sparseatoms.plans.lineage import checkpoint_with_size, checkpoint_with_metrics

# Maximum number of partial results, and of values, that one tree aggregation node receives.
MAX_FAN_IN = 256
MAX_MERGED_VALUES = 1 << 25

# Multiple partial results are collected to the driver only if they total at most this many values.
MAX_FETCHED_VALUES = 1 << 18

# Target number of values per stored block, large enough to amortize the per-block overhead.
STORED_VALUES = 1 << 20

# Below this fraction of a block's lines, gathering them is faster than scanning the whole block.
GATHERED_SHARE = 0.4

# Number of cells of a block to convert to dense format at a time.
DENSE_CELLS = 1 << 20

# Number of cells of a dense block to multiply at a time, so the products stay in the CPU cache.
CACHED_CELLS = 1 << 15

PACKED_SCHEMA = "arrays binary"

# Byte alignment of serialized arrays, which allows zero-copy reads.
ALIGNMENT = 8

Arrays = Sequence[np.ndarray]
MergeFunction = Callable[[Arrays, Arrays], Arrays]


class Block(NamedTuple):
    """Lines `ids` with `sizes` entries each, stored contiguously in `positions` and `values`.

    `extras` has one row per line and one column per vector attached to the matrix. Sums are
    computed in position order, so identical lines give bitwise identical results.
    """

    ids: np.ndarray
    sizes: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    extras: np.ndarray

    @classmethod
    def of_matrix(cls, ids: np.ndarray, dense: np.ndarray, extras: np.ndarray) -> Block:
        n_lines, width = dense.shape
        positions = np.tile(np.arange(width, dtype=np.min_scalar_type(width)), n_lines)
        return cls(
            ids, np.full(n_lines, width, np.int32), positions, dense.ravel(), extras
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each line with `vector`."""
        if len(self.values) == len(self.ids) * len(vector):
            dense = self.values.reshape(-1, len(vector))
            slices = np.array_split(dense, math.ceil(dense.size / CACHED_CELLS) or 1)
            return np.concatenate(
                [np.add.reduceat(s * vector, [0], axis=1)[:, 0] for s in slices]
            )
        return self._line_sums(self.values * vector.take(self.positions))

    def line_squares(self) -> np.ndarray:
        """Return the sum of squares of each line."""
        return self._line_sums(np.square(self.values))

    def position_squares(self, width: int) -> np.ndarray:
        """Return the sum of squares at each position."""
        return np.bincount(self.positions, np.square(self.values), width)

    def weighted_sum(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of lines. If few weights are nonzero, read only those lines."""
        nonzero = np.flatnonzero(weights)
        if len(self.values) == len(self.ids) * width:
            dense = self.values.reshape(len(self.ids), width)
            return np.einsum("l,lp->p", weights[nonzero], dense[nonzero], dtype=float)
        if len(nonzero) < GATHERED_SHARE * len(weights):
            return self.lines(nonzero).weighted_sum(weights[nonzero], width)
        terms = np.repeat(weights, self.sizes) * self.values
        return np.bincount(self.positions, terms, width).astype(float, copy=False)

    def lines(self, indices: np.ndarray) -> Block:
        """Return a block of the lines at `indices`, without reading the other lines' entries."""
        sizes = self.sizes[indices]
        offsets = np.cumsum(self.sizes)[indices] - np.cumsum(sizes)
        entry_indices = np.repeat(offsets, sizes) + np.arange(sizes.sum())
        positions = self.positions[entry_indices]
        values = self.values[entry_indices]
        return Block(self.ids[indices], sizes, positions, values, self.extras[indices])

    def dense_slices(self, width: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the lines as dense matrices of bounded size, each with its slice of the block."""
        offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        step = max(1, DENSE_CELLS // width)
        for start in range(0, len(self.ids), step):
            lines = slice(start, min(start + step, len(self.ids)))
            entries = slice(offsets[lines.start], offsets[lines.stop])
            dense = np.zeros((lines.stop - lines.start, width))
            row_indices = np.repeat(np.arange(len(dense)), self.sizes[lines])
            dense[row_indices, self.positions[entries]] = self.values[entries]
            yield lines, dense

    def dense_lines(self, indices: np.ndarray, width: int) -> np.ndarray:
        """Return the lines at `indices` as a dense matrix."""
        subset = self.lines(indices)
        dense = np.zeros((len(indices), width))
        dense[np.repeat(np.arange(len(indices)), subset.sizes), subset.positions] = (
            subset.values
        )
        return dense

    def _line_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, np.cumsum(self.sizes) - self.sizes)


def add_arrays(left: Arrays, right: Arrays) -> Arrays:
    return [a + b for a, b in zip(left, right, strict=True)]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame, a decoder from its Arrow batches to blocks, and its partition count if known."""

    frame: DataFrame
    decode: Callable[[pa.RecordBatch], Iterable[Block]]
    n_partitions: int | None = None

    @classmethod
    def of_dense(cls, lines: DataFrame, width: int) -> Blocks:
        """Build from `idx`, `vals` and `extras`. Each `vals` must have `width` finite values."""

        def decode(batch: pa.RecordBatch) -> Iterator[Block]:
            yield Block.of_matrix(
                batch["idx"].to_numpy(),
                lists_to_matrix(batch["vals"], width),
                _reshape_by_line(batch["extras"].flatten().to_numpy(), len(batch)),
            )

        return cls(lines.select("idx", "vals", "extras"), decode)

    @classmethod
    def of_sparse(cls, lines: DataFrame, sorted_keys: np.ndarray) -> Blocks:
        """Build from `idx`, `keys` (a non-empty subset of `sorted_keys`), `vals` and `extras`."""
        width = len(sorted_keys)

        def decode(batch: pa.RecordBatch) -> Iterator[Block]:
            sizes = batch["keys"].value_lengths().to_numpy()
            positions = np.searchsorted(sorted_keys, batch["keys"].flatten().to_numpy())
            order = np.argsort(
                np.repeat(np.arange(len(batch)) * width, sizes) + positions
            )
            yield Block(
                batch["idx"].to_numpy(),
                sizes,
                positions[order].astype(np.min_scalar_type(width)),
                batch["vals"].flatten().to_numpy()[order],
                _reshape_by_line(batch["extras"].flatten().to_numpy(), len(batch)),
            )

        return cls(lines.select("idx", "keys", "vals", "extras"), decode)

    def stored(
        self, map_fn: Callable[[Block], Iterable[Block]] = lambda block: [block]
    ) -> Blocks:
        """Return a serialized, checkpointed copy for repeated passes, cached until `release`."""
        read = self._reader()

        def serialize_blocks(batches: Batches) -> Batches:
            for *matrix, extras in _coalesce_blocks(
                chain.from_iterable(map(map_fn, read(batches)))
            ):
                yield pack_arrays(matrix).append_column(
                    "extras", pa.array([extras.tobytes()])
                )

        packed = map_batches(
            self.frame, serialize_blocks, f"{PACKED_SCHEMA}, extras binary"
        )
        return _cache_blocks(packed, _decode_stored)

    def mapped(self, folder: str, map_fn: Callable[[Block], Iterable[Block]]) -> Blocks:
        """Write a copy for highly iterative jobs to `folder`, which every executor must mount.

        The DataFrame holds only file paths. Tasks memory-map the files, which avoids copying the
        matrix from the JVM to Python on each pass. The blocks are valid while the folder exists.
        """
        read = self._reader()

        def write_blocks(batches: Batches) -> Batches:
            Path(folder).mkdir(parents=True, exist_ok=True)
            for block in _coalesce_blocks(
                chain.from_iterable(map(map_fn, read(batches)))
            ):
                path = Path(folder, uuid.uuid4().hex)
                with path.open("xb") as file:
                    _write_arrays(file, block)
                yield pa.record_batch({"path": [str(path)]})

        return _cache_blocks(
            map_batches(self.frame, write_blocks, "path string"), _decode_mapped
        )

    def release(self) -> None:
        """Unpersist the cached copy. The blocks remain readable."""
        self.frame.unpersist()

    @cached_property
    def without_extras(self) -> Blocks:
        """The same lines with empty `extras`, to avoid reading or computing them when unused."""
        empty_sql = "X''" if self.decode is _decode_stored else double_array()
        return replace(self, frame=self.frame.withColumn("extras", expr(empty_sql)))

    def transform(
        self, map_fn: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `map_fn` to each block and return the resulting rows as a DataFrame."""
        read = self._reader()

        def transform_partition(batches: Batches) -> Batches:
            for block in read(batches):
                yield from map_fn(block)

        return map_batches(self.frame, transform_partition, schema)

    def aggregate(
        self,
        zero: Arrays,
        map_fn: Callable[[Block], Arrays],
        merge: MergeFunction = add_arrays,
        n_values: int | None = None,
        finish: Callable[[Arrays], Arrays] = list,
    ) -> Arrays:
        """Apply `map_fn` to each block and combine the results with `merge_partials`."""
        read = self._reader()

        def compute_partials(batches: Batches) -> Iterator[Arrays]:
            return map(map_fn, read(batches))

        frame = self.frame
        n_partitions = self.n_partitions
        return merge_partials(
            frame, n_partitions, compute_partials, zero, merge, n_values, finish
        )

    def _reader(self) -> Callable[[Batches], Iterator[Block]]:
        decode = self.decode
        return lambda batches: (
            block for batch in batches if len(batch) for block in decode(batch)
        )


def merge_partials(
    frame: DataFrame,
    n_partitions: int | None,
    compute_partials: Callable[[Batches], Iterator[Arrays]],
    zero: Arrays,
    merge: MergeFunction = add_arrays,
    n_values: int | None = None,
    finish: Callable[[Arrays], Arrays] = list,
    fetch_one: bool = False,
) -> Arrays:
    """Merge partial results within each partition, then across partitions by tree aggregation.

    `n_values` is the maximum number of values in a result, if larger than in `zero`. If the tree
    ends in a single task, `finish` may drop state that only further merges would need.
    `fetch_one` forces a single final task, however small the partial results are.
    """

    def reduce_partitions(
        rows: DataFrame, read: Callable[[Batches], Iterator[Arrays]]
    ) -> DataFrame:
        finalize = finish if n_partials == 1 else list

        def reduce_batches(batches: Batches) -> Batches:
            results = read(batches)
            if (first := next(results, None)) is not None:
                yield pack_arrays(finalize(reduce(merge, results, first)))

        return map_batches(rows, reduce_batches, PACKED_SCHEMA)

    def unpack_partials(batches: Batches) -> Iterator[Arrays]:
        return (arrays for batch in batches for arrays in unpack_arrays(batch))

    n_partials = n_partitions
    partials = reduce_partitions(frame, compute_partials)
    if n_partials is None:
        partials, n_partials, _ = checkpoint_with_size(partials)
    n_values = n_values or max(sum(np.size(array) for array in zero), 1)
    fan_in = np.clip(MAX_MERGED_VALUES // n_values, 2, MAX_FAN_IN)
    fetch_limit = (
        1 if fetch_one else np.clip(MAX_FETCHED_VALUES // n_values, 1, MAX_FAN_IN)
    )
    while n_partials > fetch_limit:
        n_partials = math.ceil(n_partials / fan_in)
        partials = reduce_partitions(partials.repartition(n_partials), unpack_partials)
    return reduce(merge, unpack_arrays(partials.toArrow()), zero)


def _cache_blocks(
    frame: DataFrame, decode: Callable[[pa.RecordBatch], Iterable[Block]]
) -> Blocks:
    tagged = frame.selectExpr("*", "spark_partition_id() AS part")
    checkpointed, metrics = checkpoint_with_metrics(
        tagged, n_partitions="coalesce(max(part) + 1, 0)"
    )
    return Blocks(checkpointed.persist(), decode, **metrics)


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate consecutive blocks until each group reaches `STORED_VALUES` values."""
    block_iter = iter(blocks)
    for first in block_iter:
        group = [first]
        while (
            sum(block.values.size + block.extras.size for block in group)
            < STORED_VALUES
        ):
            if (next_block := next(block_iter, None)) is None:
                break
            group.append(next_block)
        yield _concat_blocks(group)


def _concat_blocks(blocks: Iterable[Block]) -> Block:
    return Block(*map(np.concatenate, zip(*blocks, strict=True)))


def _decode_stored(batch: pa.RecordBatch) -> Iterator[Block]:
    for (ids, *entries), extras in zip(
        unpack_arrays(batch), batch["extras"], strict=True
    ):
        yield Block(
            ids, *entries, _reshape_by_line(np.frombuffer(extras.as_py()), len(ids))
        )


def _decode_mapped(batch: pa.RecordBatch) -> Iterator[Block]:
    for path in batch["path"].to_pylist():
        with pa.memory_map(path) as file:
            content = file.read_buffer()
        yield Block(*_iter_array_views(pa.BufferReader(content)))


def _reshape_by_line(values: np.ndarray, n_lines: int) -> np.ndarray:
    return values.reshape(n_lines, len(values) // n_lines)


def pack_arrays(arrays: Arrays) -> pa.RecordBatch:
    """Serialize the arrays consecutively into a single record, in NumPy's `.npy` format."""
    buffer = io.BytesIO()
    _write_arrays(buffer, arrays)
    return pa.record_batch({"arrays": pa.array([buffer.getvalue()], pa.binary())})


def unpack_arrays(packed: pa.RecordBatch | pa.Table) -> Iterator[Arrays]:
    """Yield each record's arrays as read-only views of its bytes."""
    for chunk in pa.chunked_array(packed["arrays"].cast(pa.large_binary())).chunks:
        if len(chunk):
            _, offsets, content = chunk.buffers()
            bounds = np.frombuffer(offsets, np.int64)[chunk.offset :][: len(chunk) + 1]
            for start, end in pairwise(bounds.tolist()):
                yield list(_iter_array_views(pa.BufferReader(content[start:end])))


def _write_arrays(file: BinaryIO, arrays: Arrays) -> None:
    for array in arrays:
        np.save(file, array, allow_pickle=False)
        file.write(bytes(-file.tell() % ALIGNMENT))


def _iter_array_views(reader: pa.BufferReader) -> Iterator[np.ndarray]:
    while reader.tell() < reader.size():
        np.lib.format.read_magic(reader)
        shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(reader)
        content = memoryview(
            reader.read_buffer(math.prod(shape) * dtype.itemsize)
        ).toreadonly()
        reader.read(-reader.tell() % ALIGNMENT)
        yield np.frombuffer(content, dtype).reshape(
            shape, order="F" if fortran_order else "C"
        )
