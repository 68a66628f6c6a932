"""Streaming jobs for shop prices: CSV file ingestion and alerts on large price changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from quayside.datasets import PRICE_COLUMNS, WEB_PRICES
from quayside.functions.casts import text_to_price, to_date
from quayside.functions.text import digest
from quayside.lake import Lake
from quayside.operators.standardize import standardize
from quayside.plans.bronze.ingest import to_bronze_prices, refused_records
from quayside.plans.market.movements import listing_history_window
from quayside.plans.staging import get_daily_min_prices
from quayside.sources.batches import KeyedTable, RevisableTable
from quayside.sources.csv_files import split_files
from quayside.sources.scratch import cached
from quayside.streaming.runner import (
    BATCHES,
    deduplicate_stream,
    for_each_batch,
    write_with_quarantine,
    stream_table,
)

PRICE_CHANGE_THRESHOLD_PCT = 20
HISTORY_SCHEMA = "url string, date_scraping date, prix decimal(10,2)"
ALERTS_SCHEMA = """url string, date_scraping date, previous_day date, old_prix decimal(10,2),
    new_prix decimal(10,2)"""


def run_price_files_stream(
    csv_files: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Append the typed rows of each distinct file to Silver. State is one digest per file."""
    distinct_files = deduplicate_stream(
        csv_files.withColumn("content", digest("csv_text")), "content"
    )

    def to_silver_prices(records: DataFrame) -> DataFrame:
        return standardize(to_bronze_prices(records, text_to_price), WEB_PRICES)

    records = split_files(distinct_files, PRICE_COLUMNS)
    return write_with_quarantine(
        records, to_silver_prices, refused_records, lake, "landed_prices", every
    )


def stream_price_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest CSV files into Silver as they land, deduplicating redelivered files."""
    lake = lake or Lake.scratch(spark)
    csv_files = stream_table(
        spark, data_dir, "price_files", col("landed_at"), lake, batches
    )
    return run_price_files_stream(csv_files, lake)


def detect_large_price_changes(daily_prices: DataFrame, percent: int) -> DataFrame:
    """Return the days when a listing's price differs from its previous one by ``percent`` or more."""
    old_price = col("old_prix")
    new_price = col("new_prix")
    return daily_prices.select(
        "url",
        "date_scraping",
        lag("date_scraping").over(listing_history_window()).alias("previous_day"),
        lag("prix").over(listing_history_window()).alias("old_prix"),
        col("prix").alias("new_prix"),
    ).filter(F.abs(new_price - old_price) * 100 >= old_price * percent)


def run_price_alerts_stream(
    prices: DataFrame,
    lake: Lake,
    percent: int = PRICE_CHANGE_THRESHOLD_PCT,
    every: str | None = None,
) -> DataFrame:
    """Maintain the price alerts table, recomputing only the listings that each batch changes."""
    spark = prices.sparkSession
    keys = ["url", "date_scraping"]
    history = KeyedTable(
        spark, lake.path("state", "price_alerts"), HISTORY_SCHEMA, keys
    )
    alerts = RevisableTable(
        spark, lake.path("gold", "price_alerts"), ALERTS_SCHEMA, keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_daily_min_prices(standardize(batch_df, WEB_PRICES))
        ) as incoming:
            existing = history.read(batch_id, among=incoming.select("url")).toDF(
                *keys, "stored"
            )
            upserts = incoming.join(existing, keys, "left").filter(
                "stored IS NULL OR prix < stored"
            )
            changed_urls = history.write(batch_id, upserts).select("url")
        alerts.revise(
            batch_id,
            changed_urls,
            detect_large_price_changes(history.read(among=changed_urls), percent),
        )

    for_each_batch(prices, process_batch, lake, "price_alerts", every)
    return alerts.read()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
    percent: int = PRICE_CHANGE_THRESHOLD_PCT,
) -> DataFrame:
    """Stream alerts on large price changes. Late data may add, update or retract alerts."""
    lake = lake or Lake.scratch(spark)
    scrape_date = to_date(col("date_scraping"))
    prices = stream_table(spark, data_dir, "web_prices", scrape_date, lake, batches)
    return run_price_alerts_stream(prices, lake, percent)
