"""Helpers for collecting shuffle and task metrics from Spark jobs."""

from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_JOB_GROUP = "spark.jobGroup.id"


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of shuffle records written across its stages."""
    return sum(stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, job))


def collect_shuffle_read_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run a job and return (task count, shuffle records read) per stage, ordered by stage ID."""
    return [
        (stage.numTasks(), stage.shuffleReadRecords())
        for stage in _run_and_get_stages(spark, job)
    ]


def _run_and_get_stages(
    spark: SparkSession, job: Callable[[], object]
) -> list[JavaObject]:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty(_JOB_GROUP, job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty(_JOB_GROUP, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in sorted(stage_ids)]
