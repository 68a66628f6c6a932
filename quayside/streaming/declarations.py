"""Streaming jobs for the declaration feed: Silver, daily totals and valuation alerts.

``follow_silver`` and the ``run_*_stream`` functions accept any stream of raw messages, and the
``stream_*`` jobs pass them the feed table. Results do not depend on message batching, ordering or
redelivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, zeroifnull

from quayside.datasets import DECLARATION_CONSTRAINTS, DECLARATIONS
from quayside.lake import Lake
from quayside.operators.checks import passes_all_checks, get_rejected_rows
from quayside.operators.standardize import standardize
from quayside.plans.gold.valuation import LOWER_BOUND, UPPER_BOUND, RatioBounds, Market
from quayside.plans.silver.merge import get_newer_versions
from quayside.plans.staging import (
    get_latest_valid_messages,
    is_value_raised,
    stage_declarations,
)
from quayside.sources.batches import KeyedTable
from quayside.sources.scratch import cached
from quayside.streaming.runner import (
    BATCHES,
    deduplicate_stream,
    for_each_batch,
    run_stream,
    write_with_quarantine,
    stream_table,
)

VERSION_SCHEMA = """id bigint, message_id bigint, sent_at timestamp, date_depot date, devise string,
    valeur_initiale decimal(12,2), valeur decimal(12,2)"""

# Date and currency are nullable, so they are wrapped in a struct to form a non-null key.
TOTALS_SCHEMA = """day struct<date_depot date, devise string>, n_declarations bigint,
    declared_sum decimal(22,2), assessed_sum decimal(22,2), n_raised bigint"""


def read_feed_stream(
    spark: SparkSession, data_dir: str, lake: Lake, batches: int
) -> DataFrame:
    """Read the declaration feed table as a stream."""
    return stream_table(
        spark, data_dir, "declaration_feed", col("received_at"), lake, batches
    )


def follow_silver(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Deduplicate messages, standardize valid ones into Silver and quarantine the rest with errors."""

    def standardize_valid_rows(df: DataFrame) -> DataFrame:
        valid_df = df.filter(passes_all_checks(DECLARATION_CONSTRAINTS))
        return standardize(valid_df, DECLARATIONS).drop("received_at")

    def get_invalid_rows(df: DataFrame) -> DataFrame:
        return get_rejected_rows(df, DECLARATION_CONSTRAINTS)

    deduplicated_df = deduplicate_stream(messages, "message_id")
    return write_with_quarantine(
        deduplicated_df,
        standardize_valid_rows,
        get_invalid_rows,
        lake,
        "declaration_messages",
        every,
    )


def stream_silver_declarations(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate, validate and standardize feed messages into Silver as they arrive."""
    lake = lake or Lake.scratch(spark)
    return follow_silver(read_feed_stream(spark, data_dir, lake, batches), lake)


def run_daily_totals_stream(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Maintain totals by filing date and currency over the latest version of each declaration.

    Updates are incremental: each micro-batch adds its new versions and subtracts superseded ones.
    """
    spark = messages.sparkSession
    schema = f"{VERSION_SCHEMA}, previous struct<{VERSION_SCHEMA}>"
    versions_table = KeyedTable(
        spark, lake.path("state", "daily_totals"), schema, ["id"]
    )
    totals_table = KeyedTable(
        spark, lake.path("gold", "live_daily_totals"), TOTALS_SCHEMA, ["day"]
    )
    *version_columns, _ = versions_table.schema.names
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in totals_table.schema[1:]
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = stage_declarations(
            standardize(get_latest_valid_messages(batch_df), DECLARATIONS)
        )
        with cached(latest_df.select(version_columns)) as incoming_df:
            changed_df = versions_table.write(
                batch_id, get_newer_versions(versions_table, batch_id, incoming_df)
            )
        superseded_df = changed_df.filter(isnotnull("previous")).select("previous.*")
        deltas_df = _to_signed_deltas(changed_df, +1).unionByName(
            _to_signed_deltas(superseded_df, -1)
        )
        previous_totals_df = totals_table.read(
            before=batch_id, among=deltas_df.select("day").distinct()
        )
        totals_table.write(
            batch_id,
            previous_totals_df.unionByName(deltas_df).groupBy("day").agg(*sum_exprs),
        )

    for_each_batch(messages, upsert_batch, lake, "daily_totals", every)
    return (
        totals_table.read()
        .filter(col("n_declarations") > 0)
        .select("day.*", "*")
        .drop("day")
    )


def _to_signed_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    return versions_df.select(
        struct("date_depot", "devise").alias("day"),
        lit(sign).alias("n_declarations"),
        (sign * zeroifnull("valeur_initiale")).alias("declared_sum"),
        (sign * zeroifnull("valeur")).alias("assessed_sum"),
        when(is_value_raised(), sign).otherwise(0).alias("n_raised"),
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily totals from the feed. A correction replaces the earlier declaration version."""
    lake = lake or Lake.scratch(spark)
    return run_daily_totals_stream(
        read_feed_stream(spark, data_dir, lake, batches), lake
    )


def run_valuation_alerts_stream(
    messages: DataFrame,
    market: Market,
    lake: Lake,
    bounds: RatioBounds = RatioBounds(),
    every: str | None = None,
) -> DataFrame:
    """Append one alert per flagged message. Only the IDs of flagged messages are kept in state."""
    spark = messages.sparkSession
    path = lake.path("gold", "valuation_alerts")
    alerts_df = (
        market.value(stage_declarations(standardize(messages, DECLARATIONS)), bounds)
        .filter(col("classe") != "NORMAL")
        .select("message_id", "id", "prix_reference", "ratio", "classe")
    )
    writer = (
        deduplicate_stream(alerts_df, "message_id")
        .writeStream.format("parquet")
        .options(path=path)
    )
    run_stream(writer, spark, lake, "valuation_alerts", every)
    return spark.read.schema(alerts_df.schema).parquet(path)


def stream_valuation_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
    lower_bound: float = LOWER_BOUND,
    upper_bound: float = UPPER_BOUND,
) -> DataFrame:
    """Emit an alert as soon as an incoming declaration appears undervalued or overvalued."""
    lake = lake or Lake.scratch(spark)
    bounds = RatioBounds(lower_bound, upper_bound)
    messages = read_feed_stream(spark, data_dir, lake, batches)
    return run_valuation_alerts_stream(
        messages, Market.read(spark, data_dir), lake, bounds
    )
