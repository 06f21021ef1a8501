"""Count the Spark jobs triggered by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated with each job's task count when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(job_group_id))):
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        task_counts.append(sum(stage.numTasks for stage in stages))
