"""Product quantization in exact integer arithmetic, trained on all rows.

A vector is cut into parts, and each part is replaced by the index of the nearest entry of that
part's codebook. Every round is one pass that shuffles no vector: each row carries its assignment
and its bounds from one table to the next, and only sums per entry are merged. What the tasks share
is the history of the codebooks, whose size does not depend on the rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, struct

from sparseatoms.functions.arrays import array_literal
from sparseatoms.llm.batches import slice_batches, map_texts
from sparseatoms.llm.embeddings import filter_finite_vectors, filter_to_modal_width
from sparseatoms.llm.quantization.bounds import (
    MAX_DISTANCE,
    Assignment,
    CodebookHistory,
)
from sparseatoms.plans.arrow import Batches, lists_to_matrix, matrix_to_lists
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.sources.folders import ScratchFolder

ROWS_PER_BATCH = 4_096

MAX_ABS_COMPONENT_SQL = (
    "max(greatest(double(array_max(embedding)), -double(array_min(embedding))))"
)


@dataclass(frozen=True)
class CodeSettings:
    """How vectors are coded.

    Attributes:
        n_parts: The parts of a vector, and so the bytes of its code.
        n_entries: The entries of each codebook.
        n_rounds: How often the entries are moved to the mean of their parts.
        scale: A component x is worked on as the integer floor(scale·x).
        group_size: The entries that share a lower bound. Smaller groups are rescanned less often
            and take more room; the result is the same.
    """

    n_parts: int = 16
    n_entries: int = 64
    n_rounds: int = 2
    scale: int = 256
    group_size: int = 16

    def __post_init__(self) -> None:
        if min(self.n_parts, self.scale, self.group_size, self.n_rounds + 1) < 1:
            raise ValueError(
                "sizes and the scale must be positive, and n_rounds not negative"
            )
        if not 1 <= self.n_entries <= 256:
            raise ValueError(
                f"an index is one byte, so it cannot name {self.n_entries} entries"
            )


@dataclass(frozen=True)
class Compressed:
    """The coded rows, and the `codebooks`: parts × entries × components, times `scale`."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def digest(self) -> str:
        """The SHA-256 of all the codebooks' numbers in order, joined by commas."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()

    def decoded(self, code: str = "code") -> Column:
        """The vector that a code stands for."""
        middles = (self.codebooks + 0.5) / self.scale
        entries = array_literal(middles.tolist(), "array<array<double>>")
        index = f"int(conv(hex(substring({code}, part + 1, 1)), 16, 10))"
        return expr(
            f"flatten(transform({entries}, (codebook, part) -> codebook[{index}]))"
        )


def compress_vectors(
    vectors: DataFrame, settings: CodeSettings = CodeSettings()
) -> Compressed:
    """Replace each `embedding` by its binary `code` and its `error`, the squared distance from it.

    Codebooks start as the parts of the vectors with the smallest `vec_id`, and have fewer entries
    if there are fewer vectors. A round gives every part its nearest entry, the lowest on a tie,
    and moves each entry that is used to the mean of its parts, rounded down.

    Rows are left out if their vector is null or empty, has a null or non-finite component, or is
    not of the commonest length. Every other row counts and gives one row, repeated or not, with
    its other columns except those named like the results. For the start, a null id comes last and
    equal ids go by their components. An empty table gives no rows and empty codebooks. Vectors
    that cannot be cut evenly, or whose squared distances outgrow 64 bits, are refused.
    """
    usable, found = filter_to_modal_width(
        filter_finite_vectors(vectors), largest=MAX_ABS_COMPONENT_SQL
    )
    width = found["width"]
    if width % settings.n_parts:
        raise ValueError(
            f"{width} components cannot be cut into {settings.n_parts} equal parts"
        )
    state = _scale_to_integers(
        usable, found["largest"], width // settings.n_parts, settings.scale
    )
    coder = _QuantizationRound(
        [_init_codebooks(state, width, settings)], settings.group_size
    )
    scratch = ScratchFolder(
        vectors.sparkSession, scratch_folder(vectors.sparkSession, "codes")
    )
    for _ in range(settings.n_rounds if width else 0):
        state = _checkpoint_state(coder.assigned(state), scratch)
        coder = _QuantizationRound(
            [*coder.history, coder.moved_entries(state)], settings.group_size
        )
    codes = coder.coded(state).select("row.*", "code", "error")
    return Compressed(codes, coder.history[-1], settings.scale)


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> DataFrame:
    """`code` and `error` under the codebooks of an earlier `compress_vectors`, which do not move.

    Vectors that arrive later thus get codes that mean the same, and a rising error tells when to
    train again. Odd rows count as in `compress_vectors`, but the length is that of the codebooks.
    """
    n_parts, n_entries, part_size = codebooks.shape
    fitting = filter_finite_vectors(vectors).where(
        F.size("embedding") == n_parts * part_size
    )
    usable, found = filter_to_modal_width(fitting, largest=MAX_ABS_COMPONENT_SQL)
    state = _scale_to_integers(usable, found["largest"], part_size, scale)
    return (
        _QuantizationRound([codebooks], n_entries)
        .coded(state)
        .select("row.*", "code", "error")
    )


def _scale_to_integers(
    usable: DataFrame, largest: float, part_size: int, scale: int
) -> DataFrame:
    """Each vector's `components`, and as `row` the columns that pass through."""
    if 2 * (largest * scale + 1) * math.sqrt(part_size) >= math.isqrt(MAX_DISTANCE):
        raise ValueError(f"a component of size {largest} needs a smaller scale")
    scaled = (
        f"transform(row.embedding, x -> floor(double(x) * {scale:d})) AS components"
    )
    row = col("row").dropFields("embedding", "code", "error").alias("row")
    return usable.select(struct("*").alias("row")).select(row, expr(scaled))


def _init_codebooks(state: DataFrame, width: int, settings: CodeSettings) -> np.ndarray:
    first = state.orderBy(asc_nulls_last("row.vec_id"), "components").limit(
        settings.n_entries
    )
    vectors = lists_to_matrix(first.select("components").toArrow()["components"], width)
    return vectors.reshape(
        len(vectors), settings.n_parts, width // settings.n_parts
    ).swapaxes(0, 1)


def _checkpoint_state(state: DataFrame, scratch: ScratchFolder) -> DataFrame:
    name = scratch.create("state")
    state.write.parquet(scratch.path_of(name))
    scratch.remove_created(except_for={name})
    return state.sparkSession.read.schema(state.schema).parquet(scratch.path_of(name))


@dataclass(frozen=True)
class _QuantizationRound:
    """The passes of one round over `row`, `components` and, after the first, an `Assignment`."""

    history: list[np.ndarray]
    group_size: int

    def assigned(self, state: DataFrame) -> DataFrame:
        """The rows with their assignment to the current codebooks."""

        def task(batches: Batches) -> Batches:
            for rows, _, assignment in self._assignments(batches):
                arrays = (
                    matrix_to_lists(each.reshape(len(rows), -1)) for each in assignment
                )
                columns = [rows["row"], rows["components"], *arrays]
                yield pa.record_batch(
                    columns, ["row", "components", *Assignment._fields]
                )

        fields = (
            f"{name} array<bigint>" for name in ("components", *Assignment._fields)
        )
        return map_texts(state, task, ", ".join([_row_field_ddl(state), *fields]))

    def moved_entries(self, state: DataFrame) -> np.ndarray:
        """The next codebooks. Each task sends one count and one sum per entry."""
        current = self.history[-1]
        n_parts, n_entries, size = current.shape

        def task(batches: Batches) -> Batches:
            totals = np.zeros((n_parts * n_entries, size + 1), np.int64)
            for batch in batches:
                entry = lists_to_matrix(
                    batch["entry"], n_parts
                ) + n_entries * np.arange(n_parts)
                parts = lists_to_matrix(batch["components"], n_parts * size).reshape(
                    -1, size
                )
                np.add.at(totals, entry.ravel(), np.insert(parts, size, 1, axis=1))
            places = np.flatnonzero(totals)
            yield pa.record_batch({"place": places, "total": totals.flat[places]})

        partial = map_texts(
            state.select("entry", "components"), task, "place bigint, total bigint"
        )
        places, values = partial.groupBy("place").sum("total").toArrow().columns
        totals = np.zeros((n_parts, n_entries, size + 1), np.int64)
        totals.flat[places.to_numpy()] = values.to_numpy()
        sums = totals[..., :size]
        counts = totals[..., size:]
        return np.where(counts > 0, sums // np.maximum(counts, 1), current)

    def coded(self, state: DataFrame) -> DataFrame:
        """`row`, `code` and `error` under the current codebooks."""
        current = self.history[-1]

        def task(batches: Batches) -> Batches:
            for rows, parts, assignment in self._assignments(batches):
                nearest = current[np.arange(len(current)), assignment.entry]
                codes = pa.array(
                    map(bytes, assignment.entry.astype(np.uint8)), pa.binary()
                )
                of_parts = np.square(parts - nearest).sum(axis=2).tolist()
                errors = pa.array(map(sum, of_parts), pa.int64())
                yield pa.record_batch(
                    {"row": rows["row"], "code": codes, "error": errors}
                )

        return map_texts(
            state, task, f"{_row_field_ddl(state)}, code binary, error bigint"
        )

    def _assignments(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Assignment]]:
        """Some rows at a time, with arrays that have them on one axis and the parts on the next."""
        for rows in slice_batches(batches, ROWS_PER_BATCH):
            books = [
                CodebookHistory(each, self.group_size)
                for each in np.stack(self.history, axis=1)
            ]
            parts = _split_subvectors(rows["components"], len(books))
            yield rows, parts, _get_assignment(rows, parts, books)


def _get_assignment(
    rows: pa.RecordBatch, parts: np.ndarray, books: list[CodebookHistory]
) -> Assignment:
    if "entry" not in rows.schema.names:
        fresh = [book.assign(parts[:, at]) for at, book in enumerate(books)]
        return Assignment(
            *(np.stack(arrays, axis=1) for arrays in zip(*fresh, strict=True))
        )
    *own, lower, lower_round = (
        _split_subvectors(rows[name], len(books)) for name in Assignment._fields
    )
    stored = Assignment(*(array[..., 0] for array in own), lower, lower_round)
    for at, book in enumerate(books):
        book.reassign(parts[:, at], Assignment(*(array[:, at] for array in stored)))
    return stored


def _split_subvectors(lists: pa.Array, n_parts: int) -> np.ndarray:
    return np.array(lists.flatten()).reshape(len(lists), n_parts, -1)


def _row_field_ddl(state: DataFrame) -> str:
    return state.select("row").schema.toDDL()
