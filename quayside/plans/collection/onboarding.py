"""Onboard a new shop by running the collection, Bronze and Silver steps with its settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayside.datasets import Shop
from quayside.errors import DataCheckError
from quayside.lake import Lake
from quayside.plans.bronze.ingest import load_prices
from quayside.plans.collection.export import export_path
from quayside.plans.collection.scrape import (
    MAX_PER_CATEGORY,
    collect_prices,
    read_offers,
)
from quayside.plans.silver.rebuild import silver_prices
from quayside.sources.csv_files import read_csv_texts
from quayside.sources.tables import read_table

# The default shop to onboard. Its prices exclude tax.
PARTNER_SHOP = Shop("http://partenaire.test", "partenaire.test", "RETAIL_HT")


def shop_onboarding_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    shop_url: str = PARTNER_SHOP.url,
    shop_name: str = PARTNER_SHOP.name,
    price_type: str = PARTNER_SHOP.price_type,
    max_per_category: int = MAX_PER_CATEGORY,
) -> DataFrame:
    """Load a shop's crawled pages through CSV and Bronze into Silver, and summarize its listings.

    Existing prices in the lake are overwritten, so use a separate lake per shop. If the pages yield
    no prices, the job fails and the lake is unchanged. ``url_valid`` is false for a link that does
    not start with the shop's URL.
    """
    lake = lake or Lake.scratch(spark)
    shop = Shop(shop_url, shop_name, price_type)
    offers = read_offers(read_table(spark, data_dir, "listing_pages"), shop.url)
    n_collected = collect_prices(offers, lake, max_per_category, shop).count()
    copy_report = load_prices(
        read_csv_texts(spark, export_path(lake.path("landing"))), lake
    )
    if copy_report.copy_rows != n_collected:
        raise DataCheckError(
            f"collected {n_collected} prices, but Bronze has {copy_report.copy_rows}"
        )
    return (
        silver_prices(spark, lake.bronze, lake=lake, shop_url=shop.url)
        .groupBy("url", "site_source", "type_prix")
        .agg(count("*").alias("n_rows"), F.max("date_scraping").alias("last_seen"))
        .withColumn("url_valid", col("url").startswith(shop.url))
    )
