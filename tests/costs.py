"""Collect input, shuffle and output metrics for the Spark jobs in a block of code."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

METRICS = [
    "inputRecords",
    "shuffleWriteRecords",
    "shuffleWriteBytes",
    "outputRecords",
    "outputBytes",
]


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the ``METRICS`` totals of the jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update({name: getattr(stage_metrics, name)() for name in METRICS})
