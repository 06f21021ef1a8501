"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Minimum number of bytes that justifies a separate task.
TASK_BYTES = 1 << 20


class SizedFrame(NamedTuple):
    """A DataFrame that is cheap to reread, with its measured size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if shared_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="sparseatoms-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the checkpoint directory."""
    return f"{parent or checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame`, so all later reads see the same rows."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_if_shuffled(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` if rereading it would repeat a shuffle. Return a plain scan unchanged."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return checkpoint_frame(frame) if re.search(r"\bExchange\b", plan) else frame


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `frame` and compute SQL aggregates over all its rows in the same pass."""
    observation = Observation()
    agg_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return checkpoint_frame(frame.observe(observation, *agg_exprs)), observation.get


def checkpoint_with_size(frame: DataFrame) -> SizedFrame:
    """Checkpoint and measure `frame`. If small, coalesce it to at most one partition per core."""
    checkpointed, metrics = checkpoint_with_metrics(
        frame, n_rows="count(*)", n_bytes=total_bytes_sql(frame)
    )
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return SizedFrame(
        checkpointed.coalesce(max(n_cores, metrics["n_bytes"] // TASK_BYTES)), **metrics
    )


def total_bytes_sql(frame: DataFrame) -> str:
    """Build a SQL aggregate for the total size in bytes. Nested values are measured as JSON."""
    size_exprs = []
    for field in frame.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json({field.name})), 0)")
    return (
        f"coalesce(sum({' + '.join([f'{8 * len(frame.columns)}L', *size_exprs])}), 0)"
    )
