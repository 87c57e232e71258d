"""Helpers that run a callable and read its job metrics from the Spark application's status store."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def shuffled_records(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def scanned_records(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _get_task_metrics(spark: SparkSession, stages: list) -> list:
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for stage in stages
    ]
    optional_metrics = [
        tasks.apply(index).taskMetrics()
        for tasks in task_lists
        for index in range(tasks.size())
    ]
    return [option.get() for option in optional_metrics if option.isDefined()]


def measure_max_task_shuffle_read_records(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    shuffle_read_stages = [
        stage
        for stage in _run_and_get_stages(spark, action)
        if stage.shuffleReadRecords()
    ]
    return max(
        metrics.shuffleReadMetrics().recordsRead()
        for metrics in _get_task_metrics(spark, shuffle_read_stages)
    )


def measure_max_task_shuffle_write_records(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    shuffle_write_stages = [
        stage
        for stage in _run_and_get_stages(spark, action)
        if stage.shuffleWriteRecords()
    ]
    return max(
        metrics.shuffleWriteMetrics().recordsWritten()
        for metrics in _get_task_metrics(spark, shuffle_write_stages)
    )


def measure_max_task_groups(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the maximum shuffle records written per task in stages that buffer rows in memory rather than stream them."""
    buffering_stages = [
        stage
        for stage in _run_and_get_stages(spark, action)
        if stage.shuffleWriteRecords() and stage.peakExecutionMemory()
    ]
    return max(
        metrics.shuffleWriteMetrics().recordsWritten()
        for metrics in _get_task_metrics(spark, buffering_stages)
    )


def measure_max_broadcast_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the row count of the largest broadcast table."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    first_execution_id = get_next_execution_id()
    action()
    row_counts = [
        entry._2()
        for execution_id in range(first_execution_id, get_next_execution_id())
        for node in as_java(status_store.planGraph(execution_id).allNodes().toList())
        if node.name() == "BroadcastExchange"
        for metric in as_java(node.metrics().toList())
        if metric.name() == "number of output rows"
        for entry in as_java(status_store.executionMetrics(execution_id).toList())
        if entry._1() == metric.accumulatorId()
    ]
    return max(int(row_count.replace(",", "")) for row_count in row_counts)
