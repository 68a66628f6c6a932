"""Transform crawled category pages into price rows.

The order of the steps matters. Incomplete cards are filtered out first, then each category is
capped, and only then are URLs deduplicated, so duplicates count toward the cap.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
)

from quayside.datasets import (
    HOME_CURRENCY,
    PRICE_COLUMNS,
    PRICE_TYPE,
    SHOP_NAME,
    SHOP_URL,
    Shop,
)
from quayside.functions.casts import utc_day
from quayside.functions.listings import (
    to_absolute_url,
    parse_price_amount,
    parse_price_currency,
)
from quayside.functions.text import null_if_empty, strip
from quayside.lake import Lake
from quayside.operators.calendars import fill_missing_counts
from quayside.operators.groups import top_n_per_group
from quayside.plans.collection.export import write_price_csv
from quayside.plans.collection.pages import BLOCKING_STATUSES, OK_STATUS, with_outcome
from quayside.sources.cards import extract_cards
from quayside.sources.parquet import overwrite_parquet
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_PER_CATEGORY = 20
_OFFER_ORDER_COLUMNS = ("seq", "card_no")


def read_offers(pages: DataFrame, shop_url: str = SHOP_URL) -> DataFrame:
    """Parse cards on used pages into price rows; ``accepted`` requires a URL, name and price."""
    is_usable = (col("http_status") == OK_STATUS) & (col("outcome") == "USED")
    scrape_date = utc_day(col("fetched_at")).cast("string").alias("date_scraping")
    used_pages = (
        with_outcome(pages)
        .filter(is_usable)
        .select("run_id", "seq", "categorie", scrape_date, "html")
    )
    price_text = col("price_text")
    offers = extract_cards(used_pages).select(
        "run_id",
        *_OFFER_ORDER_COLUMNS,
        coalesce(strip(col("brand_attr")), lit("")).alias("marque"),
        coalesce(
            null_if_empty(strip(col("name_attr"))), null_if_empty("name_text")
        ).alias("modele"),
        parse_price_amount(price_text).alias("prix"),
        coalesce(parse_price_currency(price_text), lit(HOME_CURRENCY)).alias("devise"),
        to_absolute_url(null_if_empty("href"), shop_url).alias("url"),
        "date_scraping",
        "categorie",
    )
    is_complete = isnotnull("url") & isnotnull("modele") & isnotnull("prix")
    return offers.withColumn("accepted", is_complete)


def cap_offers(offers: DataFrame, max_per_category: int) -> DataFrame:
    """Keep the first accepted offers per run and category; ``repeated`` flags duplicate URLs."""
    capped = top_n_per_group(
        offers.filter("accepted"),
        ["run_id", "categorie"],
        _OFFER_ORDER_COLUMNS,
        max_per_category,
    )
    row_number = F.row_number().over(
        Window.partitionBy("run_id", "url").orderBy(*_OFFER_ORDER_COLUMNS)
    )
    return capped.withColumn("repeated", row_number > 1)


def collect_prices(
    offers: DataFrame,
    lake: Lake,
    max_per_category: int = MAX_PER_CATEGORY,
    shop: Shop = Shop(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the capped, deduplicated offers as CSV, and return them with their ``run_id``.

    Files are written to ``output_dir``, which defaults to the lake's ``landing`` directory.
    Row counts per category are written under the lake's ``reports`` directory.
    """
    capped = materialize(cap_offers(offers, max_per_category))
    is_duplicate = col("repeated")
    shop_columns = {"type_prix": lit(shop.price_type), "site_source": lit(shop.name)}
    prices = (
        capped.filter(~is_duplicate)
        .withColumns(shop_columns)
        .select("run_id", *PRICE_COLUMNS)
    )
    write_price_csv(prices, output_dir or lake.path("landing"))

    observation = Observation()
    report_path = lake.path("reports", "prices_per_category")
    counts = capped.groupBy("categorie").agg(*_offer_count_exprs())
    overwrite_parquet(
        counts.observe(observation, *(F.sum(c).alias(c) for c in counts.columns[1:])),
        report_path,
    )
    totals = observation.get["n_products"], observation.get["n_duplicates"]
    log.info(
        "all categories: wrote %d prices, skipped %d duplicates; see %s",
        *totals,
        report_path,
    )
    return prices


def summarize_runs(
    pages: DataFrame,
    offers: DataFrame,
    categories: DataFrame,
    max_per_category: int = MAX_PER_CATEGORY,
) -> DataFrame:
    """Count cards for every run and configured category. ``offers`` is read twice."""
    keys = ["run_id", "categorie"]
    card_counts = offers.groupBy(*keys).agg(
        count("*").alias("n_cards"), count_if("accepted").alias("n_accepted")
    )
    capped_counts = (
        cap_offers(offers, max_per_category).groupBy(*keys).agg(*_offer_count_exprs())
    )
    is_blocked = count_if(col("http_status").isin(*BLOCKING_STATUSES)) > 0
    run_categories = (
        pages.groupBy("run_id")
        .agg(is_blocked.alias("blocked"))
        .withColumn("configured", categories.agg(collect_list("categorie")).scalar())
        .select("run_id", explode("configured").alias("categorie"), "blocked")
    )
    counts = card_counts.join(capped_counts, keys, "left")
    return fill_missing_counts(counts, run_categories).select(
        *counts.columns, "blocked"
    )


def scrape_price_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    max_per_category: int = MAX_PER_CATEGORY,
    output_dir: str | None = None,
    shop_url: str = SHOP_URL,
    shop_name: str = SHOP_NAME,
    price_type: str = PRICE_TYPE,
) -> DataFrame:
    """Transform crawled pages into capped, deduplicated price rows, and write them as CSV."""
    lake = lake or Lake.scratch(spark)
    shop = Shop(shop_url, shop_name, price_type)
    offers = read_offers(read_table(spark, data_dir, "listing_pages"), shop.url)
    return collect_prices(offers, lake, max_per_category, shop, output_dir)


def scrape_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    max_per_category: int = MAX_PER_CATEGORY,
    shop_url: str = SHOP_URL,
) -> DataFrame:
    """Count the cards found, accepted, retained and dropped as duplicates, per run and category."""
    pages = read_table(spark, data_dir, "listing_pages")
    offers = read_offers(pages, shop_url)
    offers = offers.select(
        "run_id", *_OFFER_ORDER_COLUMNS, "categorie", "url", "accepted"
    )
    categories = read_table(spark, data_dir, "price_categories")
    return summarize_runs(pages, materialize(offers), categories, max_per_category)


def crawl_markup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used pages with no cards, and cards with missing fields, per fetch day.

    When the shop changes its markup, collection silently stops yielding prices. A spike in one of
    these counts shows when that happened and which selector to fix.
    """
    pages = read_table(spark, data_dir, "listing_pages")
    page_counts = (
        with_outcome(pages)
        .filter(col("outcome") == "USED")
        .groupBy(utc_day(col("fetched_at")).alias("fetch_day"))
        .agg(count("*").alias("n_pages"))
    )
    null_checks = {
        "n_without_link": "url",
        "n_without_name": "modele",
        "n_without_price": "prix",
    }
    card_counts = (
        read_offers(pages)
        .groupBy(col("date_scraping").cast("date").alias("fetch_day"))
        .agg(
            count_if(col("card_no") == 1).alias("n_with_cards"),
            count("*").alias("n_cards"),
            *(
                count_if(isnull(field)).alias(name)
                for name, field in null_checks.items()
            ),
        )
    )
    n_empty = (col("n_pages") - col("n_with_cards")).alias("n_empty_pages")
    return fill_missing_counts(card_counts, page_counts).select(
        "fetch_day", "n_pages", n_empty, "n_cards", *null_checks
    )


def _offer_count_exprs() -> list[Column]:
    is_duplicate = col("repeated")
    return [
        count_if(~is_duplicate).alias("n_products"),
        count_if(is_duplicate).alias("n_duplicates"),
    ]
