"""Fuzzy matching of importers' goods descriptions to shop products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from quayside.datasets import WEB_PRICES
from quayside.functions.text import token_set, tokens
from quayside.lake import Lake
from quayside.operators.groups import spread
from quayside.operators.joins import salted_join
from quayside.operators.similarity import find_best_matches, jaccard
from quayside.operators.thresholds import backtest_thresholds
from quayside.plans.market.products import get_product_token_sets
from quayside.plans.silver.rebuild import read_silver
from quayside.plans.staging import read_prices
from quayside.sources.catalog import publish_view, replace_table
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

MATCHES_TABLE = "product_matches"
MIN_SCORE = 0.6
THRESHOLDS_PCT = range(10, 101, 10)


def with_best_match(
    goods: DataFrame, catalogue: DataFrame, min_score: float
) -> DataFrame:
    """Add ``score``, ``choice`` and ``n_best`` from ``find_best_matches`` to each goods line.

    Token sets are deduplicated first, so each is matched only once.
    """
    lines = spread(goods).withColumn("tokens", token_set("designation"))
    lines = materialize(lines.drop("designation"))
    best_matches = find_best_matches(
        lines.select("tokens").distinct(), catalogue, min_score
    )
    return salted_join(lines, best_matches, ["tokens"], "left").drop("tokens")


def publish_matches(
    goods: DataFrame, prices: DataFrame, lake: Lake, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace the matches table and expose it as the view ``stg_product_matches``."""
    catalogue = get_product_token_sets(prices).withColumn("choice", col("tokens"))
    matches = with_best_match(goods, catalogue, min_score).select(
        "line_id",
        "id",
        col("choice").alias("product_tokens"),
        col("score").alias("match_score"),
        zeroifnull("n_best").alias("n_best"),
    )
    replace_table(matches, lake, "silver", MATCHES_TABLE)
    view_query = f"SELECT * FROM {lake.table(MATCHES_TABLE)}"
    return publish_view(goods.sparkSession, view_query, lake, "stg_product_matches")


def product_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    min_score: float = MIN_SCORE,
    from_silver: bool = False,
) -> DataFrame:
    """Match each goods line to the product with the highest token similarity.

    Ties are broken by name order, and ``n_best`` above 1 indicates an ambiguous description.
    With ``from_silver``, products are read from the lake's Silver prices.
    """
    lake = lake or Lake.scratch(spark)
    prices = (
        read_silver(spark, lake, WEB_PRICES)
        if from_silver
        else read_prices(spark, data_dir)
    )
    return publish_matches(
        read_table(spark, data_dir, "declared_goods"), prices, lake, min_score
    )


def match_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest candidate match score thresholds against manually labelled pairs."""
    labelled_pairs = read_table(spark, data_dir, "match_reviews").dropna(
        subset=["same_product"]
    )
    scored_pairs = labelled_pairs.withColumn(
        "score", jaccard(tokens("designation"), tokens("marque", "modele"))
    )
    predictions = {
        threshold: col("score") >= threshold / 100 for threshold in THRESHOLDS_PCT
    }
    return backtest_thresholds(scored_pairs, predictions, col("same_product"))
