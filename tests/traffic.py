"""Measure the I/O, shuffle and spill of Spark jobs using Spark's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Metrics summed over all jobs, plus the maximum task count of any single stage."""

    jobs: int = 0
    most_tasks: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    spilled_bytes: int = 0
    written_rows: int = 0
    written_bytes: int = 0


@contextmanager
def traffic_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run inside the block, populated when the block exits."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics.jobs = len(job_ids)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store early, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())
            metrics.read_rows += stage.inputRecords()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.spilled_bytes += stage.diskBytesSpilled()
            metrics.written_rows += stage.outputRecords()
            metrics.written_bytes += stage.outputBytes()
