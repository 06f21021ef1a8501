"""Column-partitioned layout for matrices with a bounded row count and any number of columns.

Atoms are small enough to send to each task. A code has one entry per column, so it is represented
lazily by the atom it encodes and the cutoff for its selected entries. Each task uses these to
compute the entries for its own columns.

Each iteration is a single pass that does not shuffle the columns. Every block scores its columns,
aggregates those clearly above the cutoff, and emits a narrow `Band` of borderline candidates, which
is used to compute both the cutoff and S @ z. If the columns are too large to include in the band, a
second pass aggregates them. If the cutoff falls outside the band, selection falls back to a
DataFrame of all scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparseatoms.learning.dense import (
    ABSENT_SCHEMA,
    SPLIT_SCHEMA,
    STORED_SCHEMA,
    CellRecords,
    absent_records,
    axis_records,
    dot,
    subtract_mean,
    subtract_outer_product,
    split_cells,
    stack,
    stored_records,
)
from sparseatoms.learning.layout import (
    AXIS_SCHEMA,
    CenteredVector,
    EncodingRequest,
    ExpansionRequest,
    Layout,
    FactorPair,
)
from sparseatoms.plans.arrow import create_model_df
from sparseatoms.plans.bands import Band, unpack_bands, max_band_size
from sparseatoms.plans.blocks import Arrays, Block, Blocks
from sparseatoms.plans.limits import MODEL_VALUES, SELECTION_VALUES
from sparseatoms.plans.selection import (
    KEEP_ALL,
    KEEP_NONE,
    Cutoff,
    SelectionRequest,
    select_largest,
)

# Each pass recomputes the codes of earlier atoms. Once this many are pending, they are
# materialized with the blocks.
CODES_BEFORE_STORING = 8


@dataclass(eq=False)
class LongCode:
    """A distributed code, either evaluated lazily or materialized with the blocks.

    A lazy code is atom^T S - sum(weight * earlier), thresholded at `cutoff`. A materialized code
    is read from column `slot` of each block's extras.
    """

    atom: np.ndarray | None = None
    corrections: Sequence[tuple[float, LongCode]] = ()
    cutoff: Cutoff = KEEP_ALL
    slot: int | None = None
    norm: float = 0.0

    @property
    def earlier(self) -> list[LongCode]:
        return [code for _, code in self.corrections]


class CodeReader:
    """Evaluates codes on the columns of one block, caching the entries of each code."""

    def __init__(self, block: Block):
        self._block = block
        self._known: dict[LongCode, np.ndarray] = {}

    def scores(self, code: LongCode) -> np.ndarray:
        """Return the code's entries before the cutoff is applied."""
        scores = self._block.times(code.atom)
        for weight, earlier_code in code.corrections:
            scores -= weight * self.values(earlier_code)
        return scores

    def entries(self, code: LongCode) -> np.ndarray:
        """Return the code's entries, with NaN at unselected positions."""
        if code.slot is not None:
            return self._block.extras[:, code.slot]
        if code not in self._known:
            scores = self.scores(code)
            self._known[code] = np.where(
                code.cutoff.keeps(scores, self._block.ids), scores, np.nan
            )
        return self._known[code]

    def values(self, code: LongCode) -> np.ndarray:
        """Return the code's entries, with 0 at unselected positions."""
        entries = self.entries(code)
        return np.where(np.isnan(entries), 0.0, entries)

    def sums(
        self, values: np.ndarray, earlier_codes: Sequence[LongCode], n_rows: int
    ) -> np.ndarray:
        """Return S @ values, followed by the dot product of `values` with each earlier code."""
        dot_products = [values @ self.values(other) for other in earlier_codes]
        return np.concatenate([self._block.weighted_sum(values, n_rows), dot_products])

    def band(self, code: LongCode, share: float, n_rows: int | None) -> Band:
        """Build this block's band of cutoff candidates.

        Each entry's payload is its squared score, followed by its contribution to `sums` if
        `n_rows` is given.
        """
        block, scores = self._block, self.scores(code)

        def sum_payloads(indices: np.ndarray) -> np.ndarray:
            values = np.zeros_like(scores)
            values[indices] = scores[indices]
            sums = self.sums(values, code.earlier, n_rows) if n_rows else []
            return np.append(values @ values, sums)

        def build_payloads(indices: np.ndarray) -> np.ndarray:
            columns = [scores[indices]]
            if n_rows:
                columns.append(block.dense_lines(indices, n_rows))
                columns += (self.values(other)[indices] for other in code.earlier)
            return scores[indices, None] * np.column_stack(columns)

        return Band.of(block.ids, scores, share, sum_payloads, build_payloads)

    def side_by_side(self, codes: Sequence[LongCode]) -> np.ndarray:
        return stack([self.entries(code) for code in codes], len(self._block.ids)).T


class ColumnLayout(Layout):
    def __init__(
        self,
        blocks: Blocks,
        row_ids: np.ndarray,
        starts: np.ndarray,
        n_given_codes: int,
    ):
        """`blocks` must hold the columns in random order, with the given codes as extras."""
        self.spark = blocks.frame.sparkSession
        self.n_rows = n_rows = len(row_ids)

        def compute_stats(block: Block) -> Arrays:
            code_sum_squares = np.square(block.extras).sum(axis=0)
            return [
                np.array(len(block.ids)),
                block.position_squares(n_rows),
                code_sum_squares,
            ]

        zero = [np.array(0), np.zeros(n_rows), np.zeros(n_given_codes)]
        n_cols, self._row_squares, code_sum_squares = blocks.aggregate(
            zero, compute_stats
        )
        self.n_cols, self.sum_squares = int(n_cols), float(self._row_squares.sum())
        self.starts = [_centered(start) for start in starts]
        self.given_codes = [
            LongCode(slot=slot, norm=math.sqrt(total))
            for slot, total in enumerate(code_sum_squares)
        ]
        self.empty_code = LongCode(np.zeros(n_rows), cutoff=KEEP_NONE)
        self._blocks = blocks
        self._row_ids = row_ids
        self._n_slots = n_given_codes
        self._given_starts = starts
        self._last_sums: dict[tuple[LongCode, ...], np.ndarray] = {}

    def encode(self, requests: Sequence[EncodingRequest]) -> list[LongCode]:
        requests_by_code = {}
        for request in requests:
            self._store_if_many([pair.code for pair in request.removed])
            corrections = [(float(dot(u, request.atom)), z) for u, z in request.removed]
            requests_by_code[LongCode(request.atom, corrections)] = request.wanted
        if unresolved := self._select_by_bands(requests_by_code):
            self._select_from_scores(unresolved)
        return list(requests_by_code)

    def expand(self, requests: Sequence[ExpansionRequest]) -> list[CenteredVector]:
        n_rows, sums = self.n_rows, dict(self._last_sums)
        keys = [(code, *(pair.code for pair in removed)) for code, removed in requests]
        uncached_keys = [key for key in keys if key not in sums]

        def compute_sums(block: Block) -> Arrays:
            reader = CodeReader(block)
            return [
                reader.sums(reader.values(code), earlier, n_rows)
                for code, *earlier in uncached_keys
            ]

        if uncached_keys:
            zero = [np.zeros(n_rows + len(earlier)) for _, *earlier in uncached_keys]
            sums.update(
                zip(
                    uncached_keys,
                    self._blocks.aggregate(zero, compute_sums),
                    strict=True,
                )
            )
        vectors = []
        for key, request in zip(keys, requests, strict=True):
            atoms = stack([pair.atom for pair in request.removed], n_rows)
            vectors.append(
                _centered(sums[key][:n_rows] - dot(atoms.T, sums[key][n_rows:]))
            )
        return vectors

    def gram(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        stacked = stack(list(vectors), self.n_rows)
        return dot(stacked[:, None], stacked)

    def row_table(self, vectors: Sequence[np.ndarray]) -> DataFrame:
        entries = stack(list(vectors), self.n_rows).T
        records = axis_records(self._row_ids, self._row_squares, entries)
        return create_model_df(self.spark, records)

    def column_table(self, codes: Sequence[LongCode]) -> DataFrame:
        def to_batches(block: Block) -> Iterator[pa.RecordBatch]:
            entries = CodeReader(block).side_by_side(codes)
            yield axis_records(block.ids, block.line_squares(), entries)

        return self._blocks.transform(to_batches, AXIS_SCHEMA)

    def stored_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        cells = self._by_cell(pairs, stored_records, STORED_SCHEMA)
        return cells.toDF("col_id", "row_id", "value", "codes", "atoms")

    def cell_table(self, pairs: Sequence[FactorPair]) -> DataFrame:
        cells = self._by_cell(pairs, split_cells, SPLIT_SCHEMA)
        return cells.selectExpr(
            "other_id AS row_id", "line_id AS col_id", "fitted", "residual"
        )

    def absent_cells(self, pairs: Sequence[FactorPair]) -> DataFrame:
        cells = self._by_cell(pairs, absent_records, ABSENT_SCHEMA)
        return cells.selectExpr("other_id AS row_id", "line_id AS col_id", "fitted")

    def subtracted(self, pair: FactorPair, folder: str | None = None) -> ColumnLayout:
        n_given_codes = len(self.given_codes)

        def subtract(block: Block) -> Iterator[Block]:
            code = CodeReader(block).values(pair.code)
            return subtract_outer_product(
                block._replace(extras=block.extras[:, :n_given_codes]), code, pair.atom
            )

        blocks = (
            self._blocks.mapped(folder, subtract)
            if folder
            else self._blocks.stored(subtract)
        )
        return ColumnLayout(blocks, self._row_ids, self._given_starts, n_given_codes)

    def close(self) -> None:
        self._blocks.release()

    def _by_cell(
        self, pairs: Sequence[FactorPair], build_records: CellRecords, schema: str
    ) -> DataFrame:
        atoms = stack([pair.atom for pair in pairs], self.n_rows)
        row_ids = self._row_ids
        codes = [pair.code for pair in pairs]

        def to_batches(block: Block) -> Iterator[pa.RecordBatch]:
            values = np.nan_to_num(CodeReader(block).side_by_side(codes))
            return build_records(block, values.T, atoms, row_ids)

        return self._blocks.transform(to_batches, schema)

    def _select_by_bands(
        self, requests_by_code: dict[LongCode, SelectionRequest]
    ) -> dict[LongCode, SelectionRequest]:
        """Try to set each code's cutoff in a single pass, and return the unresolved requests."""
        shares = {
            code: request.r / self.n_cols for code, request in requests_by_code.items()
        }
        n_entries = sum(
            min(max_band_size(self.n_cols, share), self.n_cols)
            for share in shares.values()
        )
        if n_entries > SELECTION_VALUES.of(self.spark):
            return requests_by_code
        n_rows, payload_sizes = self.n_rows, [
            1 + self.n_rows + len(code.earlier) for code in requests_by_code
        ]
        if n_entries * max(payload_sizes) > MODEL_VALUES.of(self.spark):
            n_rows, payload_sizes = None, [1] * len(requests_by_code)

        def compute_bands(block: Block) -> Arrays:
            reader = CodeReader(block)
            return list(chain(*(reader.band(*item, n_rows) for item in shares.items())))

        def merge_bands(left: Arrays, right: Arrays) -> Arrays:
            return list(
                chain(
                    *map(
                        Band.merged,
                        unpack_bands(left),
                        unpack_bands(right),
                        shares.values(),
                    )
                )
            )

        def finalize_bands(merged: Arrays) -> Arrays:
            return list(
                chain(
                    *map(Band.narrowed, unpack_bands(merged), requests_by_code.values())
                )
            )

        zero = list(chain(*map(Band.empty, payload_sizes)))
        n_values = n_entries * (max(payload_sizes) + 2)
        bands = unpack_bands(
            self._blocks.aggregate(
                zero, compute_bands, merge_bands, n_values, finalize_bands
            )
        )
        unresolved, self._last_sums = {}, {}
        for (code, request), band in zip(requests_by_code.items(), bands, strict=True):
            if (selection := band.selected(request)) is None:
                unresolved[code] = request
                continue
            code.cutoff, payload_sum = selection
            code.norm = math.sqrt(payload_sum[0])
            if n_rows:
                self._last_sums[code, *code.earlier] = payload_sum[1:]
        return unresolved

    def _select_from_scores(
        self, requests_by_code: dict[LongCode, SelectionRequest]
    ) -> None:
        codes = {f"score_{i}": code for i, code in enumerate(requests_by_code)}

        def to_batches(block: Block) -> Iterator[pa.RecordBatch]:
            reader = CodeReader(block)
            scores = {name: reader.scores(code) for name, code in codes.items()}
            yield pa.record_batch({"idx": block.ids, **scores})

        schema = ", ".join(["idx bigint", *(f"{name} double" for name in codes)])
        scores_df = self._blocks.transform(to_batches, schema)
        selections = select_largest(
            scores_df, list(requests_by_code.values()), self.n_cols
        )
        for code, selection in zip(requests_by_code, selections, strict=True):
            code.cutoff, code.norm = selection

    def _store_if_many(self, codes: Sequence[LongCode]) -> None:
        pending = [code for code in dict.fromkeys(codes) if code.slot is None]
        if len(pending) < CODES_BEFORE_STORING:
            return

        def append_codes(block: Block) -> Iterator[Block]:
            entries = CodeReader(block).side_by_side(pending)
            yield block._replace(extras=np.hstack([block.extras, entries]))

        old_blocks, self._blocks = self._blocks, self._blocks.stored(append_codes)
        old_blocks.release()
        for code in pending:
            code.slot, code.atom, code.corrections = self._n_slots, None, ()
            self._n_slots += 1


def _centered(vector: np.ndarray) -> CenteredVector:
    centered = subtract_mean(vector)
    return CenteredVector(
        centered, float(vector.mean()), math.sqrt(dot(centered, centered))
    )
