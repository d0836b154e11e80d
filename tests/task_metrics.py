"""Collect task metrics for Spark actions from the application's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        metrics.extend(tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
