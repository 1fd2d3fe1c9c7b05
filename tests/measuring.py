"""Collect stage metrics for the Spark jobs run in a block of code."""

import collections
import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

METRIC_NAMES = ("shuffleWriteBytes", "shuffleWriteRecords", "outputRecords")


@contextlib.contextmanager
def measured(spark: SparkSession) -> Iterator[collections.Counter]:
    """Yield a counter of ``METRIC_NAMES`` summed over the block's stages, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = collections.Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            totals.update({name: getattr(stage, name)() for name in METRIC_NAMES})
