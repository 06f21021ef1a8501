"""Streaming jobs for factorization requests."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparseatoms.jobs.requests import (
    RESULT_SCHEMAS,
    filter_requested_lines,
    run_requests,
)
from sparseatoms.operators.generate import explode_declared_positions
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.batch_tables import AppendOnlyTable, UpsertTable
from sparseatoms.sources.tables import write_partitioned
from sparseatoms.streaming.job import StreamJob, bucket_expr, affected_buckets_filter


class RequestService(StreamJob):
    """Factorizes stored text matrices as requests for them arrive.

    `tables` holds each request's `atoms`, `codes` and `summary`, plus the `skipped` requests.
    Each run first buckets a copy of the lines by `matrix_id`, so a batch reads only the buckets
    it needs.
    """

    def __init__(self, spark: SparkSession, path: str, lines: DataFrame):
        super().__init__(spark, path)
        self._lines = lines
        self.tables = {
            name: AppendOnlyTable(spark, f"{path}/{name}", schema)
            for name, schema in RESULT_SCHEMAS.items()
        }

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        results = run_requests(batch, self.lines_for(batch))._asdict()
        appends = (
            partial(self.tables[name].append, batch_id, results[name])
            for name in results
        )
        run_concurrently(self.spark, *appends)

    def current(self) -> DataFrame:
        return self.tables["summary"].read()

    def lines_for(self, batch: DataFrame) -> DataFrame:
        return filter_requested_lines(
            batch, self._buckets.where(affected_buckets_filter(batch, "matrix_id"))
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        lines = self._lines.withColumn("bucket", bucket_expr("matrix_id"))
        path = scratch_folder(self.spark, "lines")
        write_partitioned(lines, path, ["bucket"])
        return self.spark.read.schema(lines.schema).parquet(path)


class OutputOwners(StreamJob):
    """Tracks which request owns each per-atom output, as reruns with the same prefix overwrite it.

    The request with the latest `submitted_at` is the owner, regardless of arrival order. Ties are
    broken by the highest `request_id`.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.owners = UpsertTable(
            spark,
            f"{path}/owners",
            "prefix string, atom int, n_claims bigint,"
            " owner struct<submitted_at timestamp_ntz, request_id bigint>",
            merge={"n_claims": F.sum, "owner": F.max},
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        claims = batch.selectExpr(
            "prefix", "struct(submitted_at, request_id) AS owner", "n_atoms"
        )
        exploded = explode_declared_positions(claims, length="n_atoms")
        self.owners.upsert(
            batch_id,
            exploded.selectExpr(
                "prefix", "int(idx) AS atom", "1L AS n_claims", "owner"
            ),
        )

    def current(self) -> DataFrame:
        """Return each output's owner, flagged `stale` if a later, smaller run overwrote atom 0."""
        owners = self.owners.read().select(
            "prefix", "atom", "owner.request_id", "n_claims"
        )
        latest_requests = owners.where("atom = 0").selectExpr(
            "prefix", "request_id AS newest_id"
        )
        return lookup_join(owners, latest_requests, ["prefix"]).selectExpr(
            *owners.columns, "request_id != newest_id AS stale"
        )
