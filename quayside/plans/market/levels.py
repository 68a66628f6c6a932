"""Price levels: reference prices by product or category, and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    exp,
    lag,
    log,
    trunc,
    when,
    zeroifnull,
)

from quayside.functions.casts import from_cents, to_cents
from quayside.functions.text import has_words, product_key
from quayside.lake import Lake
from quayside.operators.clipping import sigma_clip
from quayside.operators.groups import spread
from quayside.operators.joins import materialize_and_join
from quayside.operators.quantiles import exact_quantiles
from quayside.plans.staging import filter_market_prices, read_prices
from quayside.sources.catalog import replace_table
from quayside.sources.scratch import materialize


def compute_median_prices(
    prices: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute ``n_prices`` and the exact median (``prix_reference``, ``median_cents``) per group.

    A midpoint in cents is exactly representable as a double, so comparisons with it are exact.
    """
    cents = to_cents(col("prix"))
    weight = col(weight_col) if weight_col else None
    medians = exact_quantiles(prices, keys, cents, {"median_cents": 0.5}, weight)
    medians = medians.withColumnRenamed("n_values", "n_prices")
    return medians.withColumn("prix_reference", col("median_cents") / 100)


def with_product_key(prices: DataFrame) -> DataFrame:
    """Replace brand and title with ``product_key``, dropping rows whose title has no words."""
    brand, title = col("marque"), col("modele")
    keyed_df = prices.filter(has_words(title)).withColumn(
        "product_key", product_key(brand, title)
    )
    return keyed_df.drop("marque", "modele")


def compute_reference_prices(prices: DataFrame) -> DataFrame:
    """Compute the median price, range, price and URL counts, and last-seen date per product."""
    counts = (
        filter_market_prices(prices)
        .groupBy("marque", "modele", "url", "prix")
        .agg(count("*").alias("n"), F.max("date_scraping").alias("last_seen"))
    )
    counts = materialize(with_product_key(counts))
    stats = counts.groupBy("product_key").agg(
        count_distinct("url").alias("n_urls"),
        F.min("prix").alias("prix_min"),
        F.max("prix").alias("prix_max"),
        F.max("last_seen").alias("last_seen"),
    )
    return stats.join(
        compute_median_prices(counts, ["product_key"], "n"), "product_key"
    ).select(
        "product_key",
        "n_prices",
        "n_urls",
        "prix_reference",
        "prix_min",
        "prix_max",
        "last_seen",
    )


def reference_prices(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Publish the table of market reference prices, one row per product."""
    reference_df = compute_reference_prices(read_prices(spark, data_dir))
    return replace_table(
        reference_df, lake or Lake.scratch(spark), "gold", "reference_prices"
    )


def listing_price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 3, min_prices: int = 5
) -> DataFrame:
    """Return prices more than ``factor`` times above or below their product's median.

    Most come from misparsed decimal commas. Products with fewer than ``min_prices`` are skipped.
    """
    prices = with_product_key(
        spread(filter_market_prices(read_prices(spark, data_dir)))
    )
    prices = materialize(prices.select("product_key", "url", "date_scraping", "prix"))
    medians = compute_median_prices(prices, ["product_key"]).filter(
        col("n_prices") >= min_prices
    )
    cents = to_cents(col("prix"))
    median = col("median_cents")
    direction = when(cents > factor * median, "HIGH").when(
        cents * factor < median, "LOW"
    )
    return (
        materialize_and_join(prices, medians, ["product_key"], "inner")
        .withColumns({"prix_median": col("prix_reference"), "direction": direction})
        .filter(col("direction").isNotNull())
        .select(*prices.columns, "prix_median", "direction")
    )


def clipped_reference_prices(
    spark: SparkSession, data_dir: str, *, sigmas: int = 3
) -> DataFrame:
    """Compute the mean price per category and month after iterative sigma clipping of outliers."""
    prices = filter_market_prices(
        read_prices(spark, data_dir), "categorie", "date_scraping"
    ).select(
        "categorie",
        trunc("date_scraping", "month").alias("price_month"),
        to_cents(col("prix")).alias("cents"),
    )
    return sigma_clip(prices, ["categorie", "price_month"], "cents", sigmas).select(
        "categorie",
        "price_month",
        col("n_values").alias("n_prices"),
        "n_kept",
        col("n_passes").alias("n_rounds"),
        (col("mean") / 100).alias("prix_mean"),
        from_cents(col("low")).alias("prix_min"),
        from_cents(col("high")).alias("prix_max"),
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly Jevons price index per category, starting at 100.

    Each month's link is the geometric mean of the price ratios of listings seen in both that
    month and the previous one, so assortment changes are not counted as price changes.
    """
    prices = filter_market_prices(
        read_prices(spark, data_dir), "url", "categorie", "date_scraping"
    )
    prices = prices.withColumn("price_month", trunc("date_scraping", "month"))
    monthly_medians = compute_median_prices(prices, ["categorie", "url", "price_month"])

    window = Window.partitionBy("categorie", "url").orderBy("price_month")
    is_consecutive = lag("price_month").over(window) == add_months("price_month", -1)
    log_change = when(
        is_consecutive, log(col("median_cents") / lag("median_cents").over(window))
    )
    links = (
        monthly_medians.withColumn("change", log_change)
        .groupBy("categorie", "price_month")
        .agg(
            count("*").alias("n_listings"),
            count("change").alias("n_matched"),
            zeroifnull(avg("change")).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("categorie").orderBy("price_month")
    )
    index_df = links.withColumns(
        {"link": exp("log_link"), "price_index": 100 * exp(log_index)}
    )
    return index_df.drop("log_link")
