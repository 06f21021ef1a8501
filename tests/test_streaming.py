"""Streaming jobs with incremental, out-of-order input and recovery from mid-batch failures."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sparseatoms import FitSettings
from sparseatoms.plans import limits
from sparseatoms.queries import streams
from sparseatoms.sources.tables import stream_table
from sparseatoms.streaming.cells import DailyColumnTotals, RowScores, SparseCodes
from sparseatoms.streaming.job import STATE_STORE_SETTING
from sparseatoms.streaming.lines import CodeDrift, LineIngest, OnlineDictionary
from sparseatoms.streaming.requests import OutputOwners, RequestService
from tests.support import frames
from tests.support.answers import assert_query_result
from tests.support.compare import assert_same_rows, run_sql
from tests.support.odd_tables import write_table

STREAMS = [
    (streams.stream_ingest_lines, LineIngest, "batch_lines"),
    (streams.stream_code_drift, CodeDrift, "tall_lines"),
    (streams.stream_online_dictionary, OnlineDictionary, "tall_lines"),
    (streams.stream_row_scores, RowScores, "sparse_cells"),
    (streams.stream_sparse_codes, SparseCodes, "wide_cells"),
    (streams.stream_daily_column_totals, DailyColumnTotals, "sparse_cells"),
    (streams.stream_factorize_requests, RequestService, "fit_requests"),
    (streams.stream_current_outputs, OutputOwners, "fit_requests"),
]


class FileArrivalSimulator:
    """Copy the tables, leaving one empty so that its files can be delivered one at a time."""

    def __init__(self, tables_dir: str, folder: Path, table: str):
        self._waiting = sorted(Path(tables_dir, f"{table}.parquet").iterdir())
        self._inbox = folder / f"{table}.parquet"
        self.tables_dir = str(folder)
        shutil.copytree(
            tables_dir, folder, ignore=shutil.ignore_patterns(self._inbox.name)
        )
        self._inbox.mkdir()

    def deliver_next(self) -> None:
        part_file = self._waiting.pop()
        shutil.copy(part_file, self._inbox / "_incoming").rename(
            self._inbox / part_file.name
        )


@pytest.mark.parametrize(("query", "job", "table"), STREAMS)
def test_restart_preserves_exactly_once_semantics(
    spark, odd_tables, tmp_path, monkeypatch, query, job, table
):
    single_batch_result = query(spark, odd_tables).toArrow()
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: str(tmp_path / "job"))
    simulator = FileArrivalSimulator(odd_tables, tmp_path / "tables", table)
    original_apply = job.apply
    assert query(spark, simulator.tables_dir).isEmpty()

    simulator.deliver_next()
    assert not query(spark, simulator.tables_dir).isEmpty()

    def fail_before_checkpoint_commit(*args):
        original_apply(*args)
        raise RuntimeError("stopped")

    simulator.deliver_next()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job, "apply", fail_before_checkpoint_commit)
        query(spark, simulator.tables_dir)

    simulator.deliver_next()
    result_df = query(spark, simulator.tables_dir)
    assert_query_result(query, result_df, odd_tables)
    assert_same_rows(result_df, single_batch_result)


def test_running_stream_processes_new_files(spark, odd_tables, tmp_path):
    simulator = FileArrivalSimulator(
        odd_tables, tmp_path / "tables [1]", "sparse_cells"
    )
    job = DailyColumnTotals(spark, str(tmp_path / "job"))
    streaming_query = job.start(
        stream_table(spark, simulator.tables_dir, "sparse_cells"), "0 seconds"
    )
    try:
        for _ in range(3):
            simulator.deliver_next()
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_query_result(streams.stream_daily_column_totals, job.current(), odd_tables)
    null_timestamp_rows = run_sql(
        "FROM sparse_cells WHERE observed_at IS NULL", odd_tables
    )
    assert job.quarantine.read().count() == null_timestamp_rows.num_rows > 0


def test_deduplication_state_uses_rocksdb_without_changing_session_config(
    spark, odd_tables, tmp_path
):
    streaming_query = LineIngest(spark, str(tmp_path)).start(
        stream_table(spark, odd_tables, "batch_lines")
    )
    streaming_query.awaitTermination()
    (state_operator,) = streaming_query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_lines_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_table(
        tmp_path / "batch_lines.parquet", "batch_lines", [(1, 0, "1 2")] * 50_000
    )
    job = LineIngest(spark, str(tmp_path / "job"))
    streaming_query = job.start(stream_table(spark, str(tmp_path), "batch_lines"))
    streaming_query.awaitTermination()
    assert (
        streaming_query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]
        < 10
    )
    assert_same_rows(job.current(), [(1, 1, 0, 2, 5)])


def test_online_model_rejects_resume_with_different_parameters(
    spark, odd_tables, tmp_path
):
    job = OnlineDictionary(spark, str(tmp_path), 32, 2, FitSettings(r=8), seed=1)
    job.catch_up(stream_table(spark, odd_tables, "tall_lines"))
    with pytest.raises(ValueError, match="was learned with"):
        OnlineDictionary(spark, str(tmp_path), 32, 2, FitSettings(r=8), seed=2)


def test_wide_online_model_stores_gram_tiles_instead_of_rows(
    spark, configure, odd_tables, tmp_path, monkeypatch
):
    def make_job(name: str) -> OnlineDictionary:
        settings = FitSettings(r=8, max_steps=3)
        return OnlineDictionary(spark, str(tmp_path / name), 32, 2, settings, seed=1)

    def fail_write(*_, **__):
        raise RuntimeError("stopped")

    expected = (
        make_job("narrow")
        .catch_up(stream_table(spark, odd_tables, "tall_lines"))
        .toArrow()
    )
    configure({limits.MODEL_VALUES: 600})
    simulator = FileArrivalSimulator(odd_tables, tmp_path / "tables", "tall_lines")
    lines_df = stream_table(spark, simulator.tables_dir, "tall_lines")
    for batch_index in range(3):
        simulator.deliver_next()
        if batch_index == 1:
            failing_job = make_job("wide")
            monkeypatch.setattr(failing_job.model, "replace", fail_write)
            with pytest.raises(StreamingQueryException, match="stopped"):
                failing_job.catch_up(lines_df)
        actual_df = make_job("wide").catch_up(lines_df)
    assert_same_rows(actual_df, expected)
    assert {path.name for path in (tmp_path / "wide").iterdir()} == {
        "checkpoint",
        "gram",
        "model",
    }
    for version_dir in (tmp_path / "wide/gram").iterdir():
        assert spark.read.parquet(str(version_dir)).count() == 6


def test_request_prunes_line_partitions_by_bucket(spark, tmp_path):
    matrix_ids_df = spark.range(0, 5_000, 100)
    lines_df = matrix_ids_df.selectExpr(
        "id AS matrix_id", "0L AS byte_offset", "'1' AS line"
    )
    batch_df = spark.range(1_300, 1_301).toDF("matrix_id")
    actual_df = RequestService(spark, str(tmp_path), lines_df).lines_for(batch_df)
    assert [row.matrix_id for row in actual_df.collect()] == [1_300]
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+ = 5", frames.get_executed_plan(actual_df)
    )


def test_columns_in_unchanged_buckets_enter_top_r_when_other_scores_drop(
    spark, tmp_path
):
    signals_df = spark.sql("SELECT 1L AS signal_id, 0L AS row_id, 1D AS value")
    job = SparseCodes(spark, str(tmp_path), signals_df, r=2)
    job.apply(
        frames.records(spark, [(0, 1, 9), (0, 2, 8), (0, 3, 1), (0, 5_000, 7)]), 0
    )
    job.apply(frames.records(spark, [(0, 1, -9), (0, 2, -9)]), 1)
    assert_same_rows(job.current(), [(1, 5_000, 7, 1), (1, 3, 1, 2)])
