"""Entity resolution for listings, product titles and brand spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from quayside.functions.text import match_key, token_set
from quayside.operators.components import connected_components
from quayside.operators.groups import most_frequent, spread
from quayside.operators.joins import materialize_and_join
from quayside.operators.similarity import find_similar_pairs
from quayside.plans.market.levels import with_product_key
from quayside.plans.staging import read_prices
from quayside.sources.scratch import materialize


def get_product_token_sets(prices: DataFrame) -> DataFrame:
    """Return the distinct token sets of brand and title as ``tokens``.

    Titles are materialized first; otherwise Spark merges both steps and tokenizes every price row.
    """
    titles = spread(materialize(prices.select("marque", "modele").distinct()))
    return titles.select(token_set("marque", "modele").alias("tokens")).distinct()


def similar_products(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.75
) -> DataFrame:
    """Find all product pairs with a token similarity of at least ``min_score``."""
    pairs = find_similar_pairs(
        get_product_token_sets(read_prices(spark, data_dir)), min_score
    )
    return pairs.toDF("name_a", "name_b", "pair_score")


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand spelling to the most frequent one with the same alphanumeric match key."""
    spellings = materialize(
        read_prices(spark, data_dir)
        .groupBy("marque")
        .agg(count("*").alias("n_rows"))
        .withColumn("brand_key", match_key(col("marque")))
    ).dropna(subset=["brand_key"])
    canonical = most_frequent("marque", "n_rows").alias("canonical")
    mapping_df = materialize_and_join(
        spellings, spellings.groupBy("brand_key").agg(canonical), ["brand_key"]
    )
    return mapping_df.select("marque", "brand_key", "canonical", "n_rows")


def cluster_listings(prices: DataFrame) -> DataFrame:
    """Cluster listings into connected components based on shared product keys.

    Each listing gets an edge to the minimum URL (the anchor) of each of its product keys. This
    yields the same components as all-pairs edges, with only one edge per listing and key.
    """
    titles = (
        prices.filter(col("url") != "").select("url", "marque", "modele").distinct()
    )
    listing_keys = materialize(with_product_key(materialize(titles)).distinct())
    anchors = listing_keys.groupBy("product_key").agg(F.min("url").alias("anchor"))
    edges = materialize_and_join(
        listing_keys, anchors, ["product_key"], "inner"
    ).select("url", "anchor")

    components = connected_components(edges).toDF("url", "root")
    listings = materialize(
        edges.groupBy("url")
        .agg(count_if(col("url") == col("anchor")).alias("n_anchored"))
        .join(components, "url", "left")
        .select("url", coalesce("root", "url").alias("cluster_url"), "n_anchored")
    )
    cluster_sizes = listings.groupBy("cluster_url").agg(
        count("*").alias("n_urls"), F.sum("n_anchored").alias("n_keys")
    )
    return materialize_and_join(listings, cluster_sizes, ["cluster_url"], "inner").drop(
        "n_anchored"
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same product across sellers and title changes."""
    return cluster_listings(read_prices(spark, data_dir))
