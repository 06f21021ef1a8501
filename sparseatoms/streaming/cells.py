"""Streaming jobs for cell readings. All records are processed, including duplicate or late ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparseatoms.functions.numbers import is_finite
from sparseatoms.operators.matrix import vecmat
from sparseatoms.operators.ranking import top_r
from sparseatoms.operators.vectors import filter_finite_records, sum_by_key
from sparseatoms.plans.joins import many_to_many_join
from sparseatoms.plans.lineage import checkpoint_with_size
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.batch_tables import (
    AppendOnlyTable,
    UpsertTable,
    OverwriteTable,
)
from sparseatoms.sources.tables import READINGS_SCHEMA
from sparseatoms.streaming.job import StreamJob, bucket_expr, affected_buckets_filter

TOTALS_SCHEMA = "signal_id bigint, idx bigint, value double, bucket int"


class RowScores(StreamJob):
    """Incrementally computes `S @ z` for fixed `codes` (`atom_id`, `col_id`, `value`).

    A row gets a score for a code only if it has a reading in one of that code's nonzero columns.
    """

    def __init__(self, spark: SparkSession, path: str, codes: DataFrame):
        super().__init__(spark, path)
        weights = sum_by_key(codes, ["atom_id", "col_id"]).where("value != 0")
        self._weights = checkpoint_with_size(
            weights.withColumnRenamed("value", "weight")
        )
        self.scores = UpsertTable(
            spark,
            f"{path}/scores",
            "atom_id bigint, row_id bigint, value double, n_records bigint",
            merge={"value": F.sum, "n_records": F.sum},
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        readings = filter_finite_records(batch).select("row_id", "col_id", "value")
        terms = many_to_many_join(readings, self._weights, ["col_id"]).selectExpr(
            "atom_id", "row_id", "value * weight AS value", "1L AS n_records"
        )
        self.scores.upsert(batch_id, terms)

    def current(self) -> DataFrame:
        return self.scores.read()


class SparseCodes(StreamJob):
    """Maintains the top `r` columns for each of the `signals` (`signal_id`, `row_id`, `value`).

    Totals are stored for all columns, because a column can re-enter the top `r`. Each batch
    re-ranks only the affected column buckets and reuses the stored `leaders` for the rest.
    """

    def __init__(self, spark: SparkSession, path: str, signals: DataFrame, r: int):
        super().__init__(spark, path)
        self._signals = signals.withColumnRenamed("row_id", "idx")
        self._r = r
        self.totals = UpsertTable(
            spark,
            f"{path}/totals",
            TOTALS_SCHEMA,
            {"value": F.sum},
            partition_by=["bucket"],
        )
        self.leaders = OverwriteTable(spark, f"{path}/leaders", TOTALS_SCHEMA)
        self.codes = OverwriteTable(
            spark,
            f"{path}/codes",
            "signal_id bigint, col_id bigint, value double, rank int",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deltas = vecmat(self._signals, batch, ["signal_id"])
        self.totals.upsert(batch_id, deltas.withColumn("bucket", bucket_expr("idx")))
        is_affected = affected_buckets_filter(batch, "col_id")
        reranked = top_r(
            self.totals.read(is_affected),
            self._r,
            ["signal_id", "bucket"],
            computed=True,
        )
        unaffected = self.leaders.read().where(~is_affected)
        self.leaders.replace(batch_id, unaffected.unionByName(reranked.drop("rank")))

        top_columns = top_r(self.leaders.read(), self._r, ["signal_id"], computed=True)
        codes = top_columns.selectExpr(
            "signal_id", "idx AS col_id", "value", "int(rank) AS rank"
        )
        self.codes.replace(batch_id, codes)

    def current(self) -> DataFrame:
        return self.codes.read()


class DailyColumnTotals(StreamJob):
    """Counts and sums each column's readings by the date of `observed_at`.

    A reading is late if it is loaded more than `late_after_hours` after it was observed; it still
    counts toward its observation date. Readings with a null `observed_at` go to `quarantine`.
    """

    def __init__(self, spark: SparkSession, path: str, late_after_hours: int = 24):
        super().__init__(spark, path)
        self._late_after_hours = late_after_hours
        self.totals = UpsertTable(
            spark,
            f"{path}/totals",
            "day date, col_id bigint,"
            " n_records bigint, n_failed bigint, n_late bigint, total double",
            merge={
                "n_records": F.sum,
                "n_failed": F.sum,
                "n_late": F.sum,
                "total": F.sum,
            },
        )
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine", READINGS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = is_finite("value")
        is_late = f"loaded_at > observed_at + INTERVAL {self._late_after_hours:d} HOURS"
        deltas = batch.where("observed_at IS NOT NULL").selectExpr(
            "date(observed_at) AS day",
            "col_id",
            "1L AS n_records",
            f"if({is_valid}, 0L, 1L) AS n_failed",
            f"if({is_late}, 1L, 0L) AS n_late",
            f"if({is_valid}, value, 0D) AS total",
        )
        run_concurrently(
            self.spark,
            partial(self.totals.upsert, batch_id, deltas),
            partial(
                self.quarantine.append, batch_id, batch.where("observed_at IS NULL")
            ),
        )

    def current(self) -> DataFrame:
        return self.totals.read()
