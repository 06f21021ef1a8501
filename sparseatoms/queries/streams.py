"""Streaming queries that process all available data in a table and return the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.queries.inputs import (
    SEED,
    TALL_FIT_SETTINGS,
    TALL_WIDTH,
    read_tall_codes,
)
from sparseatoms.sources.tables import read_table, stream_table
from sparseatoms.streaming.cells import DailyColumnTotals, RowScores, SparseCodes
from sparseatoms.streaming.lines import CodeDrift, LineIngest, OnlineDictionary
from sparseatoms.streaming.requests import OutputOwners, RequestService


def stream_ingest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of lines and summarize the accepted and quarantined lines per matrix."""
    job = LineIngest(spark, scratch_folder(spark, "line-ingest"))
    return job.catch_up(stream_table(spark, sf_dir, "batch_lines"))


def stream_code_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fraction of each day's streamed data explained by each template."""
    job = CodeDrift(
        spark,
        scratch_folder(spark, "drift"),
        read_tall_codes(spark, sf_dir),
        TALL_WIDTH,
    )
    explained_fractions = job.catch_up(stream_table(spark, sf_dir, "tall_lines"))
    return explained_fractions.withColumnRenamed("code_id", "template_id")


def stream_online_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn three sparse codes online from a stream of the tall matrix's rows."""
    job = OnlineDictionary(
        spark, scratch_folder(spark, "online"), TALL_WIDTH, 3, TALL_FIT_SETTINGS, SEED
    )
    return job.catch_up(stream_table(spark, sf_dir, "tall_lines"))


def stream_row_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accumulate each row's dot product with each input code from streamed records."""
    codes = read_table(spark, sf_dir, "col_vectors")
    job = RowScores(spark, scratch_folder(spark, "row-scores"), codes)
    return job.catch_up(stream_table(spark, sf_dir, "sparse_cells"))


def stream_sparse_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the streamed wide matrix's top 100 columns by dot product with each known signal."""
    signals = read_table(spark, sf_dir, "wide_signals")
    job = SparseCodes(spark, scratch_folder(spark, "sparse-codes"), signals, r=100)
    return job.catch_up(stream_table(spark, sf_dir, "wide_cells"))


def stream_daily_column_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and sum streamed records by column and event date."""
    job = DailyColumnTotals(spark, scratch_folder(spark, "column-totals"))
    return job.catch_up(stream_table(spark, sf_dir, "sparse_cells"))


def stream_factorize_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each streamed request and return the residual sum of squares after each atom."""
    lines = read_table(spark, sf_dir, "batch_lines")
    job = RequestService(spark, scratch_folder(spark, "request-service"), lines)
    summary = job.catch_up(stream_table(spark, sf_dir, "fit_requests"))
    return summary.select("request_id", "atom", "residual_ss")


def stream_current_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track which streamed request owns each output and flag stale outputs from earlier runs."""
    job = OutputOwners(spark, scratch_folder(spark, "output-owners"))
    return job.catch_up(stream_table(spark, sf_dir, "fit_requests"))
