"""Collect input and shuffle metrics for Spark stages from the status store."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counting(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metric totals for all jobs started in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(
            stage_id
        ):  # Skipped stages may already have been evicted.
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(), shuffled_bytes=stage.shuffleWriteBytes()
            )
