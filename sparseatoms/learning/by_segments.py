"""Layout for sparse matrices that are both very tall and very wide.

As in the row layout, an atom is represented implicitly as A·a, where A holds the centred initial
vectors and columns. Here a and AᵀA·a are also distributed, in `Segments`. As in MLlib's ALS, each
segment tracks which of its columns each row block uses and sends it only those entries; the block
returns its partial product. A step therefore shuffles at most two values per cell and vector, and
only two per block for a column that appears in every row. The matrix itself is not reshuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sparseatoms.learning.by_joins import CellLayout
from sparseatoms.learning.by_rows import summarize
from sparseatoms.learning.dense import (
    STORED_SCHEMA,
    axis_records,
    stack,
    stored_records,
)
from sparseatoms.learning.layout import (
    AXIS_SCHEMA,
    CenteredVector,
    EncodingRequest,
    ExpansionRequest,
    FactorPair,
)
from sparseatoms.learning.segments import (
    Segment,
    SegmentCode,
    Segments,
    WeightedSum,
    Term,
)
from sparseatoms.learning.starts import VectorSource, attach_vectors, count_vectors
from sparseatoms.plans.arrow import Batches, map_batches, matrix_to_lists
from sparseatoms.plans.blocks import (
    MAX_MERGED_VALUES,
    PACKED_SCHEMA,
    Arrays,
    Block,
    Blocks,
    pack_arrays,
)
from sparseatoms.plans.limits import MODEL_VALUES
from sparseatoms.plans.lineage import checkpoint_with_metrics
from sparseatoms.plans.parts import (
    PART_SCHEMA,
    Part,
    group_messages_by_part,
    pack_message,
    map_parts,
    partition_and_sort_parts,
    side_by_side,
)
from sparseatoms.plans.selection import KEEP_ALL, KEEP_NONE

BLOCK_SCHEMA = f"{PACKED_SCHEMA}, row_ids array<bigint>, n_used bigint"
INDEX_SCHEMA = "idx bigint, part int"

# Builds record batches from a block id, the block, its column ids, atom entries and code entries.
BlockRecords = Callable[
    [int, Block, np.ndarray, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]
]


@dataclass(frozen=True, eq=False)
class SegmentVector:
    """A vector u: the centred initial vectors times `on_starts`, plus S·`weights` - `offset`.

    `products` holds uᵀS. `overlaps` caches dot products with other vectors; the cache is
    preserved by scalar multiplication and dropped by addition.
    """

    on_starts: np.ndarray
    weights: WeightedSum
    offset: float
    products: WeightedSum
    overlaps: dict[SegmentVector, float] = field(default_factory=dict)

    def __add__(self, other: SegmentVector) -> SegmentVector:
        return SegmentVector(
            *(a + b for a, b in zip(self._recipe, other._recipe, strict=True))
        )

    def __mul__(self, factor: float) -> SegmentVector:
        overlaps = {other: overlap * factor for other, overlap in self.overlaps.items()}
        return SegmentVector(
            *(component * factor for component in self._recipe), overlaps
        )

    @property
    def _recipe(self) -> tuple[np.ndarray, WeightedSum, float, WeightedSum]:
        return self.on_starts, self.weights, self.offset, self.products


def count_blocks(records: DataFrame, n_records: int, n_vectors: int) -> int | None:
    """Return the number of row blocks, or None if a long row pushes a block over `MODEL_VALUES`."""
    max_values = MODEL_VALUES.of(records.sparkSession)
    target_size = min(max_values // 2, MAX_MERGED_VALUES // (1 + n_vectors))
    if not target_size:
        return None
    n_blocks = _round_up_to_parallelism(records.sparkSession, n_records / target_size)
    block_sizes = records.groupBy(expr(_block_id_expr(n_blocks))).count()
    return n_blocks if block_sizes.where(col("count") > max_values).isEmpty() else None


class SegmentLayout(CellLayout):
    def __init__(
        self,
        records: DataFrame,
        n_blocks: int,
        starts: Sequence[VectorSource],
        codes: Sequence[VectorSource],
    ):
        """Partition `records` into `n_blocks` row blocks, as computed by `count_blocks`.

        Values must be finite. Duplicate cells are allowed.
        """
        self.spark = records.sparkSession
        self._sources = (starts, codes)
        self._n_blocks = n_blocks
        partitioned = records.repartitionById(n_blocks, expr(_block_id_expr(n_blocks)))
        packed = map_batches(partitioned, pack_rows, BLOCK_SCHEMA)
        with_part_id = packed.selectExpr("*", "spark_partition_id() AS part")
        checkpointed, metrics = checkpoint_with_metrics(
            with_part_id, n_used="sum(n_used)"
        )
        self._rows = partition_and_sort_parts(checkpointed, n_blocks).persist()
        rows = side_by_side(rows=self._rows)
        self._cells = map_parts(
            rows, _cell_records, "row_id bigint, col_id bigint, value double"
        )

        n_shuffled = metrics["n_used"] * (
            1 + count_vectors(starts) + count_vectors(codes)
        )
        n_segments = _round_up_to_parallelism(
            self.spark, n_shuffled / MODEL_VALUES.of(self.spark)
        )

        def emit_column_stats(part: Part) -> Iterator[pa.RecordBatch]:
            block, col_ids = _build_block(part)
            sums = np.bincount(block.positions, block.values)
            column_stats = col_ids, sums, block.position_squares(len(col_ids))
            header = np.array(part["part"]), np.array(len(block.ids))
            return _build_segment_messages(
                part["part"], col_ids, n_segments, header, column_stats
            )

        self._n_segments = n_segments
        self._columns = Segments(map_parts(rows, emit_column_stats), n_segments)
        self.n_cols = self._columns.length
        self.sum_squares = self.column_table([]).agg(F.sum("sum_squares")).first()[0]
        self.empty_code = SegmentCode(WeightedSum(), KEEP_NONE, 0.0)
        self._attach_starts(
            checkpointed.selectExpr("explode(row_ids) AS idx", "part"), starts
        )
        self.given_codes = self._given_codes(codes) if count_vectors(codes) else []

    def encode(self, requests: Sequence[EncodingRequest]) -> list[SegmentCode]:
        pairs = [(u, req.atom) for req in requests for u, _ in req.removed]
        dots = _get_dot_products(pairs, self._dots)
        scores = [
            sum(
                (WeightedSum.of(z) * -next(dots) for _, z in req.removed),
                req.atom.products,
            )
            for req in requests
        ]
        dot_operands = [self._met_by_code(req.removed) for req in requests]
        return self._columns.select(
            scores, [req.wanted for req in requests], dot_operands
        )

    def expand(self, requests: Sequence[ExpansionRequest]) -> list[CenteredVector]:
        def compute_dots(terms: Sequence[tuple[Term, Term]]) -> np.ndarray:
            return self._columns.dots(
                [(WeightedSum.of(left), WeightedSum.of(right)) for left, right in terms]
            )

        terms = [
            (other, z)
            for z, removed in requests
            for other in self._met_by_code(removed)
        ]
        code_dots, means, projections = _get_dot_products(terms, compute_dots), [], []
        for code, removed in requests:
            means.append(next(code_dots))
            projection = SegmentVector(
                np.zeros(len(self.starts)),
                WeightedSum.of(code),
                means[-1],
                WeightedSum(),
            )
            projections.append(
                sum((atom * -next(code_dots) for atom, _ in removed), projection)
            )
        projections = self._with_reserved_products(projections)
        removed_pairs = {
            v: req.removed for v, req in zip(projections, requests, strict=True)
        }
        pairs = [(v, v) for v in projections] + [
            (u, v) for v in projections for u, _ in removed_pairs[v]
        ]
        dots = self._dots(pairs, partial(self._store_products, projections))
        dot_by_pair = dict(zip(pairs, dots.tolist(), strict=True))
        vectors = [
            replace(v, overlaps={u: dot_by_pair[u, v] for u, _ in removed_pairs[v]})
            for v in projections
        ]
        return _centered(vectors, means, [dot_by_pair[v, v] for v in projections])

    def gram(self, vectors: Sequence[SegmentVector]) -> np.ndarray:
        return self._dots(list(product(vectors, vectors))).reshape(
            len(vectors), len(vectors)
        )

    def row_table(self, vectors: Sequence[SegmentVector]) -> DataFrame:
        def emit(block_id, block, col_ids, atoms, codes) -> Iterator[pa.RecordBatch]:
            yield axis_records(block.ids, block.line_squares(), atoms.T)

        return self._on_blocks(vectors, [], emit, AXIS_SCHEMA)

    def column_table(self, codes: Sequence[SegmentCode]) -> DataFrame:
        def emit(segment: Segment) -> Iterator[pa.RecordBatch]:
            entries = stack(
                [segment.entries(code, np.nan) for code in codes], len(segment.ids)
            )
            yield axis_records(segment.ids, segment.squares, entries.T)

        return self._columns.transform(
            [code.scores for code in codes], emit, AXIS_SCHEMA
        )

    def stored_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        def emit(block_id, block, col_ids, atoms, codes) -> Iterator[pa.RecordBatch]:
            return stored_records(block, atoms, codes, col_ids)

        cells = self._on_blocks(*zip(*pairs, strict=True), emit, STORED_SCHEMA)
        return cells.toDF("row_id", "col_id", "value", "atoms", "codes")

    def close(self) -> None:
        self._rows.unpersist()
        self._columns.release()

    def _attach_starts(self, index: DataFrame, sources: Sequence[VectorSource]) -> None:
        """Attach the initial vectors to the row `index` and compute their statistics.

        The index is built in the JVM so that no task needs a second Python worker.
        """
        n_starts = count_vectors(sources)
        entries = _attach_vectors(index, sources).stored()
        entries.release()
        summary = summarize(entries, 1, n_starts, narrow=False)
        centered = summary.triangle[1:, 1:]
        self.n_rows, self._start_letters = int(summary.n_rows), _route_to_owners(
            entries
        )
        self._start_means, self._start_gram = summary.start_means, centered.T @ centered
        starts = [
            SegmentVector(unit, WeightedSum(), 0.0, WeightedSum())
            for unit in np.eye(n_starts)
        ]
        if starts := self._with_reserved_products(starts):
            self._store_products(starts, [])
        self.starts = _centered(starts, self._start_means, self._start_gram.diagonal())

    def _given_codes(self, sources: Sequence[VectorSource]) -> list[SegmentCode]:
        def emit_index(segment: Segment) -> Iterator[pa.RecordBatch]:
            part_ids = np.full(len(segment.ids), segment.part["part"], np.int32)
            yield pa.record_batch({"idx": segment.ids, "part": part_ids})

        def read_codes(segment: Segment, messages: list[Arrays]) -> Arrays:
            return list(_assemble_vectors(messages))

        messages = _route_to_owners(
            _attach_vectors(
                self._columns.transform([], emit_index, INDEX_SCHEMA), sources
            )
        )
        codes = self._columns.reserve(count_vectors(sources))
        squared_norms = self._columns.receive(
            messages, codes, read_codes, [(code, code) for code in codes]
        )
        norms = np.sqrt(squared_norms).tolist()
        return [
            SegmentCode(code, KEEP_ALL, norm)
            for code, norm in zip(codes, norms, strict=True)
        ]

    def _met_by_code(self, removed: Sequence[FactorPair]) -> list[Term]:
        """Return the terms that `expand` multiplies a code by: column means and removed codes."""
        return [*self._columns.means.weights, *(z for _, z in removed)]

    def _dots(
        self,
        pairs: Sequence[tuple[SegmentVector, SegmentVector]],
        dot_fn: (
            Callable[[Sequence[tuple[WeightedSum, WeightedSum]]], np.ndarray] | None
        ) = None,
    ) -> np.ndarray:
        """Derive each pair's dot product from dot products over columns, via `dot_fn` if given."""
        dot_fn = dot_fn or self._columns.dots
        products = [start.vector.products for start in self.starts]
        start_terms = {
            u: sum(map(WeightedSum.__mul__, products, u.on_starts), WeightedSum())
            for u, _ in pairs
        }
        terms = [(u.weights, v.products) for u, v in pairs]
        terms += [(start_terms[u], v.weights) for u, v in pairs]
        start_dots = [u.on_starts @ self._start_gram @ v.on_starts for u, v in pairs]
        return dot_fn(terms).reshape(2, len(pairs)).sum(axis=0) + start_dots

    def _with_reserved_products(
        self, vectors: Sequence[SegmentVector]
    ) -> list[SegmentVector]:
        slots = self._columns.reserve(len(vectors))
        return [
            replace(u, products=slot) for u, slot in zip(vectors, slots, strict=True)
        ]

    def _store_products(
        self,
        vectors: Sequence[SegmentVector],
        pairs: Sequence[tuple[WeightedSum, WeightedSum]],
    ) -> np.ndarray:
        """Store each vector-matrix product and return each pair's dot product, in a single pass.

        Any nonzero mean left in a vector by rounding error is subtracted.
        """
        n_segments = self._n_segments

        def emit_partials(
            block_id, block, col_ids, atoms, codes
        ) -> Iterator[pa.RecordBatch]:
            partials = stack(
                [block.weighted_sum(atom, len(col_ids)) for atom in atoms], len(col_ids)
            )
            return _build_segment_messages(
                block_id, col_ids, n_segments, [atoms.sum(axis=1)], [partials]
            )

        def merge_partials(segment: Segment, messages: list[Arrays]) -> Arrays:
            sums, partials = zip(*messages, strict=True)
            return [
                np.bincount(segment.places, np.concatenate(terms))
                - total * segment.means
                for total, *terms in zip(sum(sums), *partials, strict=True)
            ]

        messages = self._on_blocks(vectors, [], emit_partials, PART_SCHEMA)
        return self._columns.receive(
            messages, [u.products for u in vectors], merge_partials, pairs
        )

    def _on_blocks(
        self,
        vectors: Sequence[SegmentVector],
        codes: Sequence[SegmentCode],
        build_records: BlockRecords,
        schema: str,
    ) -> DataFrame:
        """Apply `build_records` to each row block and its entries of `vectors` and `codes`.

        After its first step an atom depends only on columns, so most passes skip the initial vectors.
        """
        to_send = [*(vector.weights for vector in vectors), *map(WeightedSum.of, codes)]
        means = self._start_means
        offsets = [vector.offset for vector in vectors]
        start_weights = stack([vector.on_starts for vector in vectors], len(means))
        tables = {"rows": self._rows}
        n_sent = len(to_send)
        if any(weighted_sum.weights for weighted_sum in to_send):
            tables["sent"] = group_messages_by_part(
                self._columns.send(to_send), self._n_blocks
            )
        if start_weights.any():
            tables["starts"] = group_messages_by_part(
                self._start_letters, self._n_blocks
            )

        def emit(part: Part) -> Iterable[pa.RecordBatch]:
            block, col_ids = _build_block(part)
            messages = part.get("sent") or [[np.zeros((n_sent, len(col_ids)))]]
            weights, entries = np.split(
                np.hstack([payload for (payload,) in messages]), [len(offsets)]
            )
            atoms = [
                block.times(row) - offset
                for row, offset in zip(weights, offsets, strict=True)
            ]
            atoms = stack(atoms, len(block.ids))
            if "starts" in part:
                atoms += start_weights @ (
                    _assemble_vectors(part["starts"]) - means[:, None]
                )
            return build_records(part["part"], block, col_ids, atoms, entries)

        return map_parts(side_by_side(**tables), emit, schema)


def _round_up_to_parallelism(spark: SparkSession, n_tasks: float) -> int:
    """Round up to a multiple of the default parallelism so no core idles in a stage's last wave."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_tasks / n_cores), 1)


def _block_id_expr(n_blocks: int) -> str:
    return f"int(pmod(xxhash64(row_id), {n_blocks}))"


def pack_rows(batches: Batches) -> Batches:
    """Pack a partition into one block, sorting rows by id and columns by hash and summing duplicates.

    This is a task's peak memory usage, so each input column is freed as soon as it is consumed.
    """
    chunks = defaultdict(list)
    for batch in filter(len, batches):
        for name in batch.schema.names:
            chunks[name].append(np.array(batch[name]))
    if not chunks:
        return
    cell_keys, row_ids = _factorize_ids(chunks.pop("row_id"), np.asarray)
    positions, col_ids = _factorize_ids(chunks.pop("col_id"), pd.util.hash_array)
    cell_keys *= len(col_ids)
    cell_keys += positions
    del positions
    values = np.concatenate(chunks.pop("value"))[np.argsort(cell_keys)]
    cell_keys.sort()
    is_first = np.append(True, cell_keys[1:] != cell_keys[:-1])
    values = np.add.reduceat(values, np.flatnonzero(is_first))
    cell_keys = cell_keys[is_first]
    sizes = np.bincount(cell_keys // len(col_ids)).astype(np.int32)
    positions = (cell_keys % len(col_ids)).astype(np.int32)
    del cell_keys
    packed = pack_arrays([row_ids, sizes, positions, values, col_ids])
    packed = packed.append_column("row_ids", matrix_to_lists(row_ids[None]))
    yield packed.append_column("n_used", pa.array([len(col_ids)]))


def _factorize_ids(
    chunks: list[np.ndarray], key: Callable[[np.ndarray], np.ndarray]
) -> Arrays:
    """Return each record's index into the distinct ids, and those ids sorted by `key`.

    Clears `chunks` in place.
    """
    indices = np.concatenate(chunks)
    chunks.clear()
    indices, ids = pd.factorize(indices, size_hint=1)
    order = np.argsort(key(ids))
    return np.argsort(order)[indices], ids[order]


def _build_block(part: Part) -> tuple[Block, np.ndarray]:
    """Return the partition's block and the column ids that its positions index into."""
    row_ids, *entries, col_ids = part["rows"]
    return Block(row_ids, *entries, np.zeros((len(row_ids), 0))), col_ids


def _cell_records(part: Part) -> Iterator[pa.RecordBatch]:
    block, col_ids = _build_block(part)
    ids = {
        "row_id": np.repeat(block.ids, block.sizes),
        "col_id": col_ids[block.positions],
    }
    yield pa.record_batch(ids | {"value": block.values})


def _build_segment_messages(
    sender: int, col_ids: np.ndarray, n_segments: int, header: Arrays, columns: Arrays
) -> Iterator[pa.RecordBatch]:
    """Build one message per segment, containing `header` and that segment's slice of `columns`."""
    bounds = np.array(
        [(segment_id << 64) // n_segments for segment_id in range(1, n_segments)],
        np.uint64,
    )
    split_points = np.searchsorted(pd.util.hash_array(col_ids), bounds)
    slices = zip(
        *(np.split(array, split_points, axis=-1) for array in columns), strict=True
    )
    return (
        pack_message(sender, segment_id, [*header, *payload])
        for segment_id, payload in enumerate(slices)
    )


def _attach_vectors(index: DataFrame, sources: Sequence[VectorSource]) -> Blocks:
    """Build blocks with vector entries as extras and the owning partition id as the only value."""
    return Blocks.of_dense(
        attach_vectors(index.selectExpr("idx", "array(double(part)) vals"), sources), 1
    )


def _route_to_owners(blocks: Blocks) -> DataFrame:
    def emit(block: Block) -> Iterator[pa.RecordBatch]:
        order = np.argsort(block.values, kind="stable")
        part_ids, offsets = np.unique(block.values[order], return_index=True)
        for part_id, indices in zip(
            part_ids, np.split(order, offsets[1:]), strict=True
        ):
            yield pack_message(
                0, int(part_id), [block.ids[indices], block.extras[indices]]
            )

    return blocks.transform(emit, PART_SCHEMA)


def _assemble_vectors(messages: list[Arrays]) -> np.ndarray:
    """Assemble messages from `_route_to_owners` into one row per vector, with entries sorted by id."""
    ids, entries = map(np.concatenate, zip(*messages, strict=True))
    return entries[np.argsort(ids)].T


def _get_dot_products(
    pairs: Sequence[tuple], dot_fn: Callable[[list], np.ndarray]
) -> Iterator[float]:
    """Yield each pair's dot product, computing it only if the right operand has not cached it."""
    computed = iter(
        dot_fn([(left, right) for left, right in pairs if left not in right.overlaps])
    )
    for left, right in pairs:
        yield float(right.overlaps[left] if left in right.overlaps else next(computed))


def _centered(
    vectors: Sequence[SegmentVector],
    means: Iterable[float],
    squared_norms: Iterable[float],
) -> list[CenteredVector]:
    return [
        CenteredVector(vector, float(mean), math.sqrt(max(squared_norm, 0.0)))
        for vector, mean, squared_norm in zip(
            vectors, means, squared_norms, strict=True
        )
    ]
