"""Helpers for reading streams and running queries that resume from their checkpoints.

No job sets an event-time watermark, because messages must be processed however late they arrive.
State is therefore kept in RocksDB, on the executors' disks, and checkpointed in the lake.
"""

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.errors import SourceError
from quayside.lake import Lake
from quayside.operators.calendars import time_slice
from quayside.session import is_local, overriding
from quayside.sources import files
from quayside.sources.batches import AppendTable
from quayside.sources.scratch import cached
from quayside.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

BATCHES = 3
FILES_PER_BATCH = 1000

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in a folder, with the declared schema of ``table``."""
    schema = StructType.fromDDL(SCHEMAS[table])
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder).select(schema.names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_time: Column,
    lake: Lake,
    batches: int,
) -> DataFrame:
    """Stream a raw table, splitting its current contents into about ``batches`` micro-batches.

    A folder is streamed in place, and later runs read only newly added files. A file cannot be
    split across batches, so a single-file table is first staged in the lake's inbox, partitioned by
    period of ``arrival_time``. Later runs stream any rows added to the file, and raise
    ``SourceError`` if previously streamed rows are missing from it.
    """
    source_df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if not files.is_folder(spark, folder):
        folder = lake.path("inbox", table)
        delivery_path = f"{folder}/delivery={files.fingerprint_path(spark, table_path(data_dir, table))}"
        if not files.exists(spark, f"{delivery_path}/_SUCCESS"):
            new_df = _exclude_delivered_rows(source_df, folder, delivery_path)
            staged_df = new_df.withColumn(
                "period", time_slice(new_df, arrival_time, batches)
            )
            writer = staged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(delivery_path, partitionBy="period")
    files_per_batch = max(files.count_files(spark, folder) // batches, 1)
    return watch_folder(spark, folder, table, min(files_per_batch, FILES_PER_BATCH))


def _exclude_delivered_rows(df: DataFrame, inbox: str, delivery_path: str) -> DataFrame:
    spark = df.sparkSession
    prior_paths = set(files.matching(spark, f"{inbox}/delivery=*")) - {
        files.qualify_path(spark, delivery_path)
    }
    if not prior_paths:
        return df
    delivered_df = spark.read.schema(df.schema).parquet(
        *prior_paths, recursiveFileLookup=True
    )
    if not delivered_df.exceptAll(df).isEmpty():
        raise SourceError(f"the source has lost rows that were streamed from {inbox}")
    return df.exceptAll(delivered_df)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` over the stream's lifetime, assuming rows sharing a key are copies.

    On a stream, ``dropDuplicates`` shuffles every row, so a message redelivered millions of times
    would land in one task. To avoid this skew, each task deduplicates locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_stream(
    writer: DataStreamWriter,
    spark: SparkSession,
    lake: Lake,
    name: str,
    every: str | None,
) -> None:
    """Process available input and stop, or run indefinitely at interval ``every`` (e.g. '1 minute')."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", lake.path("checkpoints", name)
    ).trigger(**trigger)
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Every shuffle partition opens a state store, and Spark never coalesces the small ones.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with overriding(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    lake: Lake,
    name: str,
    every: str | None,
) -> None:
    """Run a stream, calling ``process_batch`` with each batch's new or updated rows and its id."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(writer, stream.sparkSession, lake, name, every)


def write_with_quarantine(
    stream: DataFrame,
    get_accepted: Callable[[DataFrame], DataFrame],
    get_rejected: Callable[[DataFrame], DataFrame],
    lake: Lake,
    name: str,
    every: str | None,
) -> DataFrame:
    """Append each batch's accepted rows to Silver and rejected rows to quarantine; return Silver."""
    spark = stream.sparkSession
    silver = AppendTable(spark, lake.path("silver", name), get_accepted(stream).schema)
    quarantine = AppendTable(
        spark, lake.path("quarantine", name), get_rejected(stream).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            silver.write(batch_id, get_accepted(batch_df))
            if n_rejected := quarantine.write(batch_id, get_rejected(batch_df)).count():
                log.warning(
                    "batch %d: %d refused; see %s",
                    batch_id,
                    n_rejected,
                    quarantine.path,
                )

    for_each_batch(stream, process_batch, lake, name, every)
    return silver.read()
