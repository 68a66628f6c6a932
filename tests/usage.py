"""Helpers for measuring and limiting the resource usage of Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from unittest import mock

from pyspark.sql import SparkSession

from quayside.session import overriding


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Record the block's shuffle write (``shuffled``) and output (``written``) bytes on exit."""
    jvm_sc = spark._jsc.sc()
    metrics = SimpleNamespace()
    start_job_id = jvm_sc.dagScheduler().numTotalJobs()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    end_job_id = jvm_sc.dagScheduler().numTotalJobs()
    stage_ids = {
        stage_id
        for job_id in range(start_job_id, end_job_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from Spark's status store.
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputBytes() for stage in stages)


@contextmanager
def refusing_large_batches(
    spark: SparkSession, most_bytes: int = 4 << 20
) -> Iterator[None]:
    """Use Spark's default batch size and fail ``mapInArrow`` on batches over ``most_bytes``."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > most_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    default_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}
    with overriding(spark, default_conf), mock.patch.object(
        dataframe_cls, "mapInArrow", patched_map_in_arrow
    ):
        yield
