"""SparkSession creation, configuration and helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

TASK_ROWS_CONF = "spark.quayside.taskRows"
ARROW_BATCH_BYTES = 2 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is CPU-heavy per shuffled byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect job results."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may hold; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_CONF, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, in whichever unit it was set."""
    return spark._jconf.autoBroadcastJoinThreshold()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers at ``ARROW_BATCH_BYTES``.

    Spark reads the setting at execution time, so it is left on the session. Results are unaffected.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > ARROW_BATCH_BYTES:
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
        )


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the plan's estimated size in bytes (file size for a scan) without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the plan's largest input table without running a job."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def column_to_sql(spark: SparkSession, column: Column) -> str:
    """Convert a column expression to a SQL string."""
    return spark._jsparkSession.expression(column._jc).sql()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
