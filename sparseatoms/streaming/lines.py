"""Streaming jobs for text lines. Each line counts once, however late it or a duplicate arrives."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from sparseatoms.functions.arrays import squared_norm
from sparseatoms.learning.by_gram import (
    TILE_SCHEMA,
    GramModel,
    compute_tile_side,
    update_gram_tiles,
)
from sparseatoms.learning.by_rows import (
    RowModel,
    RowSummary,
    merge_summaries,
    summarize,
)
from sparseatoms.learning.fit import fit_atoms_sequentially
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import HashedStarts, attach_vectors
from sparseatoms.operators.lines import LINE_KEYS, parse_rows, parse_valid_rows
from sparseatoms.operators.rows import iter_code_pages, project_rows
from sparseatoms.plans.arrow import create_model_df
from sparseatoms.plans.blocks import Blocks
from sparseatoms.plans.limits import MODEL_VALUES
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.batch_tables import (
    AppendOnlyTable,
    UpsertTable,
    OverwriteTable,
)
from sparseatoms.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Appends the numeric lines of multiple matrices to `rows` and the rest to `quarantine`."""

    identity = ("matrix_id", "byte_offset")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_schema = "matrix_id bigint, byte_offset bigint"
        self.rows = AppendOnlyTable(
            spark, f"{path}/rows", f"{key_schema}, vals array<double>"
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", f"{key_schema}, reason string, line string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_rows(stream).withColumn(
            "line", expr("if(reason IS NULL, NULL, line)")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(self.rows.append, batch_id, batch.where("reason IS NULL")),
            partial(
                self.quarantine.append, batch_id, batch.where("reason IS NOT NULL")
            ),
        )

    def current(self) -> DataFrame:
        """Return accepted and quarantined counts, value count and sum of squares per matrix."""
        accepted = self.rows.read().select("matrix_id", "vals")
        quarantined = self.quarantine.read().select("matrix_id")
        return (
            accepted.unionByName(quarantined, allowMissingColumns=True)
            .groupBy("matrix_id")
            .agg(
                expr("count(vals) AS n_accepted"),
                expr("count_if(vals IS NULL) AS n_quarantined"),
                expr("coalesce(sum(array_size(vals)), 0) AS n_values"),
                expr(f"coalesce(sum({squared_norm('vals')}), 0D) AS sum_squares"),
            )
        )


class CodeDrift(StreamJob):
    """Tracks the fraction of each day's sum of squares explained by each fixed code.

    A drop indicates drift and a need to retrain. `codes` has columns `code_id`, `idx` and `value`.
    Lines are grouped by the date of `written_at`.
    """

    identity = LINE_KEYS

    def __init__(self, spark: SparkSession, path: str, codes: DataFrame, n_cols: int):
        super().__init__(spark, path)
        self._codes, self._n_cols = codes, n_cols
        self.totals = UpsertTable(
            spark,
            f"{path}/totals",
            "day date, code_id bigint, n_rows bigint, explained_ss double, residual_ss double",
            merge={"n_rows": F.sum, "explained_ss": F.sum, "residual_ss": F.sum},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_valid_rows(stream, self._n_cols).selectExpr(
            "date(written_at) AS day", "vals"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        projected = project_rows(
            batch, iter_code_pages(self._codes, self._n_cols), in_turn=False
        )
        self.totals.upsert(batch_id, projected.withColumn("n_rows", expr("1L")))

    def current(self) -> DataFrame:
        explained_ratio = (
            "try_divide(explained_ss, explained_ss + residual_ss) AS explained"
        )
        return self.totals.read().selectExpr(
            "day", "code_id", "n_rows", explained_ratio
        )


class OnlineDictionary(StreamJob):
    """Incrementally fits sparse codes to all rows seen so far, without rereading earlier rows.

    The model holds a mergeable summary of the rows, whose size depends only on `n_cols`. Each
    batch is summarized on the cluster and merged in, and the codes are refitted to the result.
    The codes match those of a single batch run over all rows, regardless of row order or batch
    boundaries.

    If the summary would exceed `MODEL_VALUES`, most of it is stored as a table of Gram matrix
    tiles. The codes are the same, but each fitting step then scans that table.
    """

    identity = LINE_KEYS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_cols: int,
        n_atoms: int,
        settings: FitSettings,
        seed: int,
    ):
        super().__init__(spark, path)
        self._is_narrow = (n_cols + n_atoms) ** 2 <= MODEL_VALUES.of(spark)
        self._gram = OverwriteTable(spark, f"{path}/gram", TILE_SCHEMA)
        self._n_cols, self._settings = n_cols, settings
        self._starts = HashedStarts(seed, range(n_atoms))
        self._parameters = {
            "n_cols": n_cols,
            "n_atoms": n_atoms,
            "seed": seed,
            **asdict(settings),
        }
        self.model = OverwriteTable(
            spark,
            f"{path}/model",
            "atom int, col_id bigint, value double, explained double, n_rows bigint",
        )
        metadata = self.model.notes()
        if metadata and metadata["parameters"] != self._parameters:
            raise ValueError(
                f"the model in {path} was learned with {metadata['parameters']}"
            )
        if metadata:
            self._is_narrow = "summary" in metadata
        if metadata and not self._is_narrow and not self._gram.notes():
            raise ValueError(
                f"the model in {path} has no summary of its rows to go on from"
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Lines can arrive out of order, so seed random draws from the line key, not a row number.
        return parse_valid_rows(stream, self._n_cols).select(
            xxhash64(*LINE_KEYS).alias("idx"), "vals"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        metadata = {"parameters": self._parameters}
        blocks = Blocks.of_dense(attach_vectors(batch, [self._starts]), self._n_cols)
        batch_summary = summarize(
            blocks, self._n_cols, len(self._starts), self._is_narrow
        )
        if self._is_narrow:
            summary = merge_summaries(
                _load_summary(self.model.notes(), batch_summary), batch_summary
            )
            matrix, metadata["summary"] = RowModel(summary), [
                array.tolist() for array in summary
            ]
        else:
            matrix = self._with_tiles(blocks, batch_summary, batch_id)
        fits = list(fit_atoms_sequentially(matrix, self._settings, matrix.starts))

        atom_ids, col_ids = np.divmod(np.arange(len(fits) * self._n_cols), self._n_cols)
        entries = {
            "atom": atom_ids.astype(np.int32),
            "col_id": col_ids,
            "value": np.concatenate([fit.code.values for fit in fits]) + 0.0,
            "explained": np.array([fit.residual.explained for fit in fits])[atom_ids],
            "n_rows": np.full(len(atom_ids), matrix.n_rows),
        }
        self.model.replace(
            batch_id, create_model_df(self.spark, pa.record_batch(entries)), **metadata
        )

    def current(self) -> DataFrame:
        """Return all code entries with each atom's cumulative `explained` ratio and row count."""
        return self.model.read()

    def _with_tiles(
        self, blocks: Blocks, batch_summary: RowSummary, batch_id: int
    ) -> GramModel:
        """Merge a batch into the Gram tiles and return the updated model.

        The summary is committed with the tiles, so a replayed batch is not counted twice.
        """
        metadata = self._gram.notes()
        prev_summary = _load_summary(metadata, batch_summary)
        tile_side = metadata.get("side") or compute_tile_side(
            MODEL_VALUES.of(self.spark)
        )
        summary = [
            array.tolist() for array in merge_summaries(prev_summary, batch_summary)
        ]
        tiles = update_gram_tiles(
            self._gram.read(), prev_summary, blocks, batch_summary, tile_side
        )
        self._gram.replace(batch_id, tiles, summary=summary, side=tile_side)
        return GramModel(
            _load_summary(self._gram.notes(), batch_summary), self._gram.read()
        )


def _load_summary(metadata: dict, template: RowSummary) -> RowSummary:
    """Load the summary from table metadata, defaulting to zeros shaped like `template`."""
    return RowSummary(
        *map(np.array, metadata.get("summary") or map(np.zeros_like, template))
    )
