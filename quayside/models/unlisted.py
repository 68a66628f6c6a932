"""Predict prices from brand, title and category for products with no price history.

The predicted price is the category median multiplied by one factor per token. The factors come
from a ridge regression on hashed tokens, so model size is independent of the number of products.
"""

import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat, count, exp, lit, log

from quayside.functions.text import product_key, tokens
from quayside.models.linear import CUTOFF, clamp
from quayside.operators.groups import most_frequent
from quayside.operators.joins import materialize_and_join
from quayside.plans.market.levels import compute_median_prices
from quayside.plans.staging import filter_market_prices, read_prices
from quayside.sources.scratch import materialize

WORD_BUCKETS = 1 << 18
RIDGE_PENALTY = 0.5

# Maximum absolute log ratio to the category median, for both labels and predictions. Limits the
# influence of outliers such as prices misparsed by a factor of 100.
MAX_MARKUP = 2.0


def summarize_products(price_counts: DataFrame) -> DataFrame:
    """Return each product's median price and its most frequent category and ``words``."""

    def compute_mode(column: str) -> DataFrame:
        value_counts = price_counts.groupBy("product_key", column).agg(
            F.sum("n").alias("n")
        )
        return value_counts.groupBy("product_key").agg(
            most_frequent(column, "n").alias(column)
        )

    medians = compute_median_prices(price_counts, ["product_key"], "n").select(
        "product_key", "prix_reference"
    )
    return medians.join(compute_mode("categorie"), "product_key").join(
        compute_mode("words"), "product_key"
    )


def with_baseline_price(products: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``level``: the historical category median, else the overall median, else 1 MAD."""
    baseline = col("prix_reference").alias("level")
    category_medians = compute_median_prices(history, ["categorie"], "n").select(
        "categorie", baseline
    )
    overall_row = compute_median_prices(
        history.withColumn("market", lit(0)), ["market"], "n"
    ).first()
    fallback = overall_row.prix_reference if overall_row else 1.0
    return materialize_and_join(products, category_medians, ["categorie"]).fillna(
        fallback, "level"
    )


def predict_prices(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``predicted_prix`` to ``scoring_df``. Unseen tokens do not adjust the baseline price."""
    n_train = train_df.count()
    if not n_train:
        return scoring_df.withColumn("predicted_prix", col("level"))
    log_markup = clamp(log(col("prix_reference") / col("level")), MAX_MARKUP)
    ridge = LinearRegression(
        solver="l-bfgs",
        regParam=RIDGE_PENALTY / n_train,
        standardization=False,
        maxIter=40,
    )
    model = ridge.fit(_with_features(train_df).withColumn("label", log_markup))
    predicted_price = col("level") * exp(clamp(col("prediction"), MAX_MARKUP))
    return model.transform(_with_features(scoring_df)).withColumn(
        "predicted_prix", predicted_price
    )


def unlisted_price_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return predicted and actual median prices for products first priced on or after ``cutoff``.

    Training uses only prices dated before ``cutoff``.
    """
    is_known = col("is_known")
    price_counts = materialize(
        filter_market_prices(read_prices(spark, data_dir), "categorie", "date_scraping")
        .withColumn("is_known", col("date_scraping") < cutoff)
        .groupBy("marque", "modele", "categorie", "prix", "is_known")
        .agg(count("*").alias("n"))
        .withColumn("product_key", product_key(col("marque"), col("modele")))
        .withColumn("words", tokens("marque", "modele"))
        .dropna(subset="product_key")
        .drop("marque", "modele")
    )
    history = price_counts.filter(is_known)
    known_products = summarize_products(history).withColumn("is_known", lit(True))
    known_keys = history.select("product_key").distinct()
    new_products = summarize_products(price_counts.filter(~is_known)).join(
        known_keys, "product_key", "left_anti"
    )
    products = known_products.unionByName(
        new_products.withColumn("is_known", lit(False))
    )
    products = materialize(with_baseline_price(materialize(products), history))
    predictions = predict_prices(products.filter(is_known), products.filter(~is_known))
    return predictions.select("product_key", "prix_reference", "predicted_prix")


def _with_features(products: DataFrame) -> DataFrame:
    terms = array_append("words", concat(lit("in "), "categorie"))
    hashing_tf = HashingTF(
        numFeatures=WORD_BUCKETS, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(products.withColumn("terms", terms))
