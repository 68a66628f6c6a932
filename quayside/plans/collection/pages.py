"""Classify fetch outcomes in the crawl log and extract product cards from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from quayside.functions.listings import parse_price_amount, parse_price_currency
from quayside.operators.joins import materialize_and_join
from quayside.sources.cards import extract_cards
from quayside.sources.tables import read_table

# HTTP status codes for a successful fetch and for a blocked or rate-limited crawler.
OK_STATUS = 200
BLOCKING_STATUSES = (403, 429)


def with_outcome(pages: DataFrame) -> DataFrame:
    """Add ``block_seq``, the run's first blocked fetch, and each page's ``outcome``.

    Pages are joined to a small lookup of blocked runs to avoid sorting or shuffling page bodies.
    """
    status, seq = col("http_status"), col("seq")
    blocked_pages = pages.filter(status.isin(*BLOCKING_STATUSES))
    blocked_runs = blocked_pages.groupBy("run_id").agg(F.min(seq).alias("block_seq"))
    outcome = (
        when(seq > col("block_seq"), "DISCARDED")
        .when(seq == col("block_seq"), "BLOCKED")
        .when(status.isNull(), "UNREACHABLE")
        .when(status == OK_STATUS, "USED")
        .otherwise("SKIPPED")
    )
    return materialize_and_join(pages, blocked_runs, ["run_id"]).withColumn(
        "outcome", outcome
    )


def crawl_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch as used, skipped, unreachable, blocked or discarded.

    A run must stop at its first blocking response, so all later fetches are discarded.
    """
    pages = with_outcome(read_table(spark, data_dir, "listing_pages"))
    return pages.select("page_id", "run_id", "seq", "block_seq", "outcome")


def product_card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw product cards from stored pages, to reprocess prices without a new crawl."""
    pages = read_table(spark, data_dir, "listing_pages")
    return extract_cards(
        pages.filter(col("http_status") == OK_STATUS).select("page_id", "html")
    )


def price_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct price string on the cards; a null amount marks an unsupported format."""
    price_text = col("price_text")
    return (
        product_card_extract(spark, data_dir)
        .filter(price_text.isNotNull())
        .groupBy(price_text)
        .agg(count("*").alias("n_cards"))
        .withColumns(
            {
                "prix": parse_price_amount(price_text),
                "devise": parse_price_currency(price_text),
            }
        )
    )
