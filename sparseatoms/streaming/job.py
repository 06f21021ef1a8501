"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from sparseatoms.plans.arrow import Batches, map_batches

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Stored rows are bucketed by ID range so that a batch reads only the affected buckets.
N_BUCKETS = 1_024
IDS_PER_RANGE = 256


def bucket_expr(key: str) -> Column:
    return expr(f"int(pmod({key} div {IDS_PER_RANGE}, {N_BUCKETS}))")


def affected_buckets_filter(batch: DataFrame, key: str) -> Column:
    """Return a predicate matching the buckets of the batch's keys (at most `N_BUCKETS`)."""
    buckets = batch.dropna(subset=key).select(bucket_expr(key)).distinct().collect()
    return col("bucket").isin([bucket for (bucket,) in buckets])


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables under `path`.

    Spark's checkpoint records each batch's input, and the tables track committed batches, so
    restarting a job on the same `path` neither loses nor duplicates data.

    Late records are always accepted, so there are no watermarks. Running totals are stored in the
    tables. Spark's state store holds only the deduplication keys (`identity`), for sources with
    at-least-once delivery.
    """

    identity: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Run per-record transformations before batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables idempotently: replaying a committed batch has no effect."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute") or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        options = {"checkpointLocation": f"{self.path}/checkpoint"}
        if not self.identity:
            writer = self.prepare(stream).writeStream.foreachBatch(self.apply)
            return writer.trigger(**trigger).start(**options)
        deduplicated = self.prepare(deduplicate_stream(stream, list(self.identity)))
        with _use_rocksdb_state_store(stream.sparkSession):
            writer = deduplicated.writeStream.foreachBatch(self._apply_deduplicated)
            return writer.trigger(**trigger).start(**options)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.current()

    def _apply_deduplicated(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits state only as a batch is consumed, so read even replayed batches in full.
        batch.persist()
        try:
            batch.write.format("noop").mode("append").save()
            self.apply(batch, batch_id)
        finally:
            batch.unpersist()


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first record for each key.

    Spark shuffles a stream before dropping duplicates, so each Arrow batch is deduplicated
    map-side first. Otherwise a heavily duplicated key would skew the shuffle and overload one task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return map_batches(
        stream, deduplicate_batches, stream.schema.toDDL()
    ).dropDuplicates(keys)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a provider is already configured.

    Deduplication state grows with the stream and would outgrow Spark's default on-heap store.
    """
    configured_provider = spark.conf.get(STATE_STORE_SETTING, None)
    spark.conf.set(STATE_STORE_SETTING, configured_provider or ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(STATE_STORE_SETTING)
