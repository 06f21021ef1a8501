"""High-dimensional vectors, partitioned by column into segments that are never collected.

Only products with the matrix are materialized. Every other vector is a lazy expression that each
task evaluates for its own segment. Columns are hash-partitioned by id, so each segment is a random
sample of the columns, as `Band` requires.

Every task sends a few kilobytes of metrics to the driver, regardless of its result size. To avoid
extra tasks, the passes that select or store a vector also compute its dot products.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparseatoms.learning.dense import dot, stack
from sparseatoms.plans.arrow import Batches, lists_to_matrix, matrix_to_lists
from sparseatoms.plans.bands import Band, unpack_bands, max_band_size
from sparseatoms.plans.blocks import Arrays, MergeFunction, add_arrays, merge_partials
from sparseatoms.plans.limits import SELECTION_VALUES
from sparseatoms.plans.lineage import checkpoint_frame
from sparseatoms.plans.parts import (
    PART_SCHEMA,
    Part,
    group_messages_by_part,
    pack_message,
    map_parts,
    pack_part,
    partition_and_sort_parts,
    read_parts,
    side_by_side,
)
from sparseatoms.plans.selection import (
    Cutoff,
    Selection,
    SelectionRequest,
    select_largest,
)


@dataclass(frozen=True, eq=False)
class StoredVector:
    """A handle to the vector at index `place` of a table. Live handles keep the table cached."""

    table: str
    place: int


@dataclass(frozen=True, eq=False)
class WeightedSum:
    """A weighted sum of stored vectors and codes."""

    weights: dict[StoredVector | SegmentCode, float] = field(default_factory=dict)

    @classmethod
    def of(cls, term: StoredVector | SegmentCode) -> WeightedSum:
        return cls({term: 1.0})

    def __add__(self, other: WeightedSum) -> WeightedSum:
        updated_weights = {
            term: self.weights.get(term, 0.0) + w for term, w in other.weights.items()
        }
        return WeightedSum(self.weights | updated_weights)

    def __mul__(self, factor: float) -> WeightedSum:
        return WeightedSum(
            {term: weight * factor for term, weight in self.weights.items() if factor}
        )


@dataclass(frozen=True, eq=False)
class SegmentCode:
    """A sparse code of the `scores` that pass `cutoff`. `overlaps` caches its dot products."""

    scores: WeightedSum
    cutoff: Cutoff
    norm: float
    overlaps: dict[Term, float] = field(default_factory=dict)


Term = StoredVector | SegmentCode


class Segment:
    """One task's columns. `places` holds the indices of the columns used by each of `blocks`."""

    def __init__(self, part: Part):
        self.means, self.squares, self.ids, self.blocks, self.sizes, self.places = part[
            "columns"
        ]
        self.part = part
        self._known: dict[SegmentCode, np.ndarray] = {}

    def entries(self, code: SegmentCode, fill_value: float) -> np.ndarray:
        scores = self.values(code.scores)
        return np.where(code.cutoff.keeps(scores, self.ids), scores, fill_value)

    def values(self, vector: WeightedSum) -> np.ndarray:
        terms = (weight * self._term(term) for term, weight in vector.weights.items())
        return sum(terms, np.zeros(len(self.ids)))

    def dots(self, pairs: Sequence[tuple[WeightedSum, WeightedSum]]) -> np.ndarray:
        values = {
            vector: self.values(vector) for vector in dict.fromkeys(chain(*pairs))
        }
        return np.array([dot(values[left], values[right]) for left, right in pairs])

    def band(
        self, vector: WeightedSum, share: float, overlap_terms: Sequence[Term]
    ) -> Band:
        """Build the vector's selection band for this segment.

        Each entry's payload is its square and its products with the entries of `overlap_terms`.
        """
        scores = self.values(vector)
        factors = [scores, *map(self._term, overlap_terms)]

        def compute_payloads(indices: np.ndarray) -> np.ndarray:
            return (
                np.array([factor[indices] for factor in factors]) * scores[indices]
            ).T

        return Band.of(
            self.ids,
            scores,
            share,
            lambda indices: compute_payloads(indices).sum(axis=0),
            compute_payloads,
        )

    def _term(self, term: StoredVector | SegmentCode) -> np.ndarray:
        if isinstance(term, StoredVector):
            return self.part[term.table][term.place]
        if term not in self._known:
            self._known[term] = self.entries(term, 0.0)
        return self._known[term]


class Segments:
    def __init__(self, letters: DataFrame, n_segments: int):
        """Build the segments from `letters`, which has a message from each block to each segment.

        A message contains the block's id, row count, column ids, column sums and sums of squares.
        """

        def merge_column_stats(part: Part) -> Iterator[pa.RecordBatch]:
            blocks, n_rows, block_col_ids, *partial_totals = zip(
                *part["letters"], strict=True
            )
            ids, indices = np.unique(np.concatenate(block_col_ids), return_inverse=True)
            if len(ids):
                sums, sum_squares = (
                    np.bincount(indices, np.concatenate(x)) for x in partial_totals
                )
                routing = (
                    np.array(blocks),
                    np.array(list(map(len, block_col_ids))),
                    indices.astype(np.int32),
                )
                yield pack_part(
                    part["part"], [sums / sum(n_rows), sum_squares, ids, *routing]
                )

        self._spark = letters.sparkSession
        self._n_segments = n_segments
        self._tables: dict[str, DataFrame] = {}
        self._handles: weakref.WeakSet[StoredVector] = weakref.WeakSet()
        self._numbers = count()
        columns = map_parts(
            side_by_side(letters=group_messages_by_part(letters, n_segments)),
            merge_column_stats,
        )
        [self.means] = self._handles_of("columns", 1)
        self._store("columns", columns)

    def transform(
        self,
        vectors: Iterable[WeightedSum],
        map_fn: Callable[[Segment], Iterable[pa.RecordBatch]],
        schema: str = PART_SCHEMA,
        **extra_tables: DataFrame,
    ) -> DataFrame:
        """Apply `map_fn` to each segment, with `vectors` available, and return the output rows."""
        parts = side_by_side(**self._tables_of(vectors), **extra_tables)
        return map_parts(parts, lambda part: map_fn(Segment(part)), schema)

    def send(self, vectors: Sequence[WeightedSum]) -> DataFrame:
        """Return messages for each block containing the vectors' entries at its columns."""

        def emit_messages(segment: Segment) -> Iterator[pa.RecordBatch]:
            entries = stack(
                [segment.values(vector) for vector in vectors], len(segment.ids)
            )
            indices_by_block = np.split(segment.places, np.cumsum(segment.sizes)[:-1])
            for block, indices in zip(
                segment.blocks.tolist(), indices_by_block, strict=True
            ):
                yield pack_message(
                    segment.part["part"], block, [entries.take(indices, axis=1)]
                )

        return self.transform(vectors, emit_messages)

    def reserve(self, n_vectors: int) -> list[WeightedSum]:
        """Allocate placeholder vectors, to be populated together by a single call to `receive`."""
        return self._handles_of(f"vectors_{next(self._numbers)}", n_vectors)

    def receive(
        self,
        letters: DataFrame,
        reserved: Sequence[WeightedSum],
        combine_fn: Callable[[Segment, list[Arrays]], Arrays],
        pairs: Sequence[tuple[WeightedSum, WeightedSum]],
    ) -> np.ndarray:
        """Populate the `reserved` vectors by applying `combine_fn` to each segment's messages.

        Return the dot products of `pairs`, computed in the same pass. The pairs may reference the
        reserved vectors.
        """
        [name] = {term.table for vector in reserved for term in vector.weights}

        def emit_vectors(part: Part) -> Iterator[pa.RecordBatch]:
            vectors = combine_fn(Segment(part), part["letters"])
            dots = matrix_to_lists(Segment(part | {name: vectors}).dots(pairs)[None])
            yield pack_part(part["part"], vectors).append_column("dots", dots)

        tables = self._tables_of(chain(*pairs), except_for=name)
        parts = side_by_side(
            **tables, letters=group_messages_by_part(letters, self._n_segments)
        )
        stored_df = self._store(
            name, map_parts(parts, emit_vectors, f"{PART_SCHEMA}, dots array<double>")
        )
        if not pairs:
            return np.zeros(0)
        return lists_to_matrix(
            stored_df.select("dots").toArrow()["dots"], len(pairs)
        ).sum(axis=0)

    def dots(self, pairs: Sequence[tuple[WeightedSum, WeightedSum]]) -> np.ndarray:
        """Compute the dot product of each pair in a single pass."""
        zero = np.zeros(len(pairs))
        if not pairs:
            return zero
        return self._aggregate(
            chain(*pairs), [zero], lambda segment: [segment.dots(pairs)]
        )[0]

    def select(
        self,
        scores: Sequence[WeightedSum],
        requests: Sequence[SelectionRequest],
        overlap_terms: Sequence[Sequence[Term]],
    ) -> list[SegmentCode]:
        """Select the largest entries of each vector.

        Try band-based selection first, which also computes each code's dot products with its
        `overlap_terms`. Fall back to table-based selection if any band misses its cutoff.
        """
        if codes := self._select_by_bands(scores, requests, overlap_terms):
            return codes
        selections = self._select_from_table(scores, requests)
        return [
            SegmentCode(vector, *selection)
            for vector, selection in zip(scores, selections, strict=True)
        ]

    @cached_property
    def length(self) -> int:
        return int(
            self._aggregate(
                [], [np.array(0)], lambda segment: [np.array(len(segment.ids))]
            )[0]
        )

    def release(self) -> None:
        """Unpersist the cached tables. All vectors remain readable."""
        for table in self._tables.values():
            table.unpersist()

    def _select_by_bands(
        self,
        scores: Sequence[WeightedSum],
        requests: Sequence[SelectionRequest],
        overlap_terms: Sequence[Sequence[Term]],
    ) -> list[SegmentCode]:
        """The bands are merged on the cluster, and only the ties of each cutoff are fetched."""
        fractions = [request.r / self.length for request in requests]
        n_entries = sum(max_band_size(self.length, fraction) for fraction in fractions)
        if n_entries > SELECTION_VALUES.of(self._spark):
            return []

        def compute_bands(segment: Segment) -> Arrays:
            return list(chain(*map(segment.band, scores, fractions, overlap_terms)))

        def merge_bands(left: Arrays, right: Arrays) -> Arrays:
            return list(
                chain(
                    *map(
                        Band.merged, unpack_bands(left), unpack_bands(right), fractions
                    )
                )
            )

        def narrow_bands(merged: Arrays) -> Arrays:
            return list(chain(*map(Band.narrowed, unpack_bands(merged), requests)))

        payload_sizes = [1 + len(terms) for terms in overlap_terms]
        zero = list(chain(*map(Band.empty, payload_sizes)))
        n_values = n_entries * (max(payload_sizes) + 2)
        merged = self._aggregate(
            scores,
            zero,
            compute_bands,
            merge_bands,
            n_values,
            narrow_bands,
            fetch_one=True,
        )
        selections = list(map(Band.selected, unpack_bands(merged), requests))
        if not all(selections):
            return []
        return [
            SegmentCode(
                vector,
                cutoff,
                math.sqrt(sum_squares),
                dict(zip(terms, overlaps, strict=True)),
            )
            for vector, terms, (cutoff, (sum_squares, *overlaps)) in zip(
                scores, overlap_terms, selections, strict=True
            )
        ]

    def _select_from_table(
        self, scores: Sequence[WeightedSum], requests: Sequence[SelectionRequest]
    ) -> list[Selection]:
        score_cols = [f"score_{i}" for i in range(len(scores))]

        def emit_scores(segment: Segment) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                [segment.ids, *map(segment.values, scores)], ["idx", *score_cols]
            )

        schema = ", ".join(["idx bigint", *(f"{name} double" for name in score_cols)])
        return select_largest(
            self.transform(scores, emit_scores, schema), requests, self.length
        )

    def _aggregate(
        self,
        vectors: Iterable[WeightedSum],
        zero: Arrays,
        map_fn: Callable[[Segment], Arrays],
        merge_fn: MergeFunction = add_arrays,
        n_values: int | None = None,
        finalize_fn: Callable[[Arrays], Arrays] = list,
        fetch_one: bool = False,
    ) -> Arrays:
        def compute_partials(batches: Batches) -> Iterator[Arrays]:
            return (map_fn(Segment(part)) for part in read_parts(batches))

        parts = side_by_side(**self._tables_of(vectors))
        return merge_partials(
            parts,
            self._n_segments,
            compute_partials,
            zero,
            merge_fn,
            n_values,
            finalize_fn,
            fetch_one,
        )

    def _handles_of(self, name: str, n_vectors: int) -> list[WeightedSum]:
        handles = [StoredVector(name, index) for index in range(n_vectors)]
        self._handles.update(handles)
        return list(map(WeightedSum.of, handles))

    def _store(self, name: str, table: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint_frame(table)
        for unused_name in self._tables.keys() - {
            handle.table for handle in self._handles
        }:
            self._tables.pop(unused_name).unpersist()
        self._tables[name] = partition_and_sort_parts(
            checkpointed_df, self._n_segments
        ).persist()
        return checkpointed_df

    def _tables_of(
        self, vectors: Iterable[WeightedSum], except_for: str = ""
    ) -> dict[str, DataFrame]:
        terms, pending = {}, [self.means, *vectors]
        while pending:
            new_terms = [term for term in pending.pop().weights if term not in terms]
            terms |= dict.fromkeys(new_terms)
            pending += (
                term.scores for term in new_terms if isinstance(term, SegmentCode)
            )
        names = (term.table for term in terms if isinstance(term, StoredVector))
        return {name: self._tables[name] for name in names if name != except_for}
