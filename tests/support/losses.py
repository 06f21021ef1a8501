"""Simulate executor loss by dropping shuffle output and cached data."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

FAILURE_INTERVAL_SECONDS = 0.7

# Spark aborts a stage after four failed attempts.
N_INJECTED_FAILURES = 3


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def inject_failures() -> None:
        for _ in range(N_INJECTED_FAILURES):
            if stop_event.wait(FAILURE_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
