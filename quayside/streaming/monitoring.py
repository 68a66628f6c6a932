"""Streaming monitoring of the declaration feed: health metrics and amendment sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_micros, window

from quayside.datasets import DECLARATION_CONSTRAINTS
from quayside.lake import Lake
from quayside.operators.checks import passes_all_checks
from quayside.sources.batches import KeyedTable, RevisableTable
from quayside.sources.scratch import cached
from quayside.streaming.declarations import read_feed_stream
from quayside.streaming.runner import BATCHES, deduplicate_stream, for_each_batch

HEALTH_WINDOW = ("1 hour", "15 minutes")
LATE_MINUTES = 10
GAP_MINUTES = 30
MIN_MESSAGES = 3

SESSIONS_SCHEMA = (
    "id bigint, first_sent timestamp, last_sent timestamp, n_messages bigint"
)
_MICROS_PER_MINUTE = 60_000_000


def run_feed_health_stream(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Maintain counts per sliding ``sent_at`` window, upserting only the windows a batch updates.

    Structured Streaming does not support distinct counts. Instead, each row is counted once as a
    delivery and, if it is the first occurrence of its message, once more as a message.
    """
    delay = unix_micros("received_at") - unix_micros("sent_at")
    deliveries = messages.select(
        "message_id",
        "sent_at",
        (~passes_all_checks(DECLARATION_CONSTRAINTS)).alias("invalid"),
        (delay > LATE_MINUTES * _MICROS_PER_MINUTE).alias("late"),
    )
    is_new = col("new")
    window_counts = (
        deliveries.withColumn("new", lit(False))
        .unionByName(
            deduplicate_stream(deliveries, "message_id").withColumn("new", lit(True))
        )
        .groupBy(window("sent_at", *HEALTH_WINDOW)["start"].alias("window_start"))
        .agg(
            count_if(~is_new).alias("n_deliveries"),
            count_if(is_new).alias("n_messages"),
            count_if(is_new & col("invalid")).alias("n_invalid"),
            count_if(is_new & col("late")).alias("n_late"),
        )
    )
    path = lake.path("gold", "feed_health")
    health = KeyedTable(
        messages.sparkSession, path, window_counts.schema, ["window_start"]
    )
    for_each_batch(
        window_counts,
        lambda df, batch_id: health.write(batch_id, df),
        lake,
        "feed_health",
        every,
    )
    return health.read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count deliveries and distinct, invalid and late messages per one-hour sliding window."""
    lake = lake or Lake.scratch(spark)
    return run_feed_health_stream(
        read_feed_stream(spark, data_dir, lake, batches), lake
    )


def run_amendment_sessions_stream(
    messages: DataFrame,
    lake: Lake,
    gap_minutes: int = GAP_MINUTES,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each declaration's messages, grouping those sent at most ``gap_minutes`` apart.

    Spark's session windows would either need a watermark, which drops late messages, or emit all
    sessions in every batch. Instead, each batch is merged with the stored sessions of its ids only.
    """
    gap_micros = gap_minutes * _MICROS_PER_MINUTE
    path = lake.path("gold", "amendment_sessions")
    sessions = RevisableTable(
        messages.sparkSession, path, SESSIONS_SCHEMA, ["id", "first_sent"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Messages in one gap-sized bucket share a session, so a hot id reduces to a row per bucket.
        sent_micros = unix_micros("sent_at")
        buckets = batch_df.groupBy("id", sent_micros - pmod(sent_micros, gap_micros))
        intervals = buckets.agg(*_session_agg_exprs("sent_at", "sent_at", lit(1)))
        with cached(
            intervals.select("id", "first_sent", "last_sent", "n_messages")
        ) as incoming:
            ids = incoming.select("id")
            merged = _merge_intervals(
                sessions.read(batch_id, ids).unionByName(incoming), gap_micros
            )
            sessions.revise(batch_id, ids, merged)

    deduplicated = deduplicate_stream(
        messages.select("message_id", "id", "sent_at"), "message_id"
    )
    for_each_batch(deduplicated, process_batch, lake, "amendment_sessions", every)
    return sessions.read()


def _session_agg_exprs(
    start_col: str, end_col: str, count_col: Column | str
) -> list[Column]:
    return [
        F.min(start_col).alias("first_sent"),
        F.max(end_col).alias("last_sent"),
        F.sum(count_col).alias("n_messages"),
    ]


def _merge_intervals(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each id's time intervals that overlap or are at most ``gap_micros`` apart."""
    id_window = Window.partitionBy("id").orderBy("first_sent", "last_sent")
    max_prior_end = F.max("last_sent").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "pause", unix_micros("first_sent") - unix_micros(max_prior_end)
        )
        .withColumn("session", count_if(col("pause") > gap_micros).over(id_window))
        .groupBy("id", "session")
        .agg(*_session_agg_exprs("first_sent", "last_sent", "n_messages"))
    )


def stream_amendment_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
    min_messages: int = MIN_MESSAGES,
) -> DataFrame:
    """Detect bursts of amendments per declaration. A late message may merge two sessions."""
    lake = lake or Lake.scratch(spark)
    sessions = run_amendment_sessions_stream(
        read_feed_stream(spark, data_dir, lake, batches), lake
    )
    return sessions.filter(col("n_messages") >= min_messages)
