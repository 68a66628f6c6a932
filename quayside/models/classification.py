"""Classify goods descriptions into tariff codes and listing titles into shop categories."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, get

from quayside.functions.text import tokens
from quayside.models.linear import CUTOFF
from quayside.models.words import rank_labels
from quayside.operators.groups import most_frequent, spread
from quayside.operators.joins import (
    broadcast_if_small,
    skew_safe_join,
    materialize_and_join,
)
from quayside.plans.staging import read_declarations, read_prices
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

NUM_SUGGESTIONS = 3


def tariff_code_suggestions(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Suggest three tariff codes for each goods line filed on or after ``cutoff``, best first.

    Trains on earlier lines labelled with their assessed code, plus the official tariff
    descriptions, which cover codes that have never been declared.
    """
    tariffs = read_table(spark, data_dir, "tariff_codes")
    codes = tariffs.select("code_ngp")
    declarations = read_declarations(spark, data_dir).select(
        "id", "code_ngp", "date_depot"
    )
    goods = spread(read_table(spark, data_dir, "declared_goods"))
    lines = materialize(
        skew_safe_join(goods, declarations, ["id"], "inner")
        .join(broadcast_if_small(codes), "code_ngp", "left_semi")
        .select(
            "line_id", "code_ngp", "date_depot", tokens("designation").alias("words")
        )
    )
    label = col("code_ngp").alias("label")
    train_df = lines.filter(col("date_depot") < cutoff).select(label, "words")
    train_df = train_df.unionByName(
        tariffs.select(label, tokens("libelle").alias("words"))
    )

    scoring_df = lines.filter(col("date_depot") >= cutoff)
    scoring_df = scoring_df.withColumn("text", concat_ws(" ", "words"))
    texts = spread(scoring_df.select("text", "words").distinct())
    ranked = materialize_and_join(
        scoring_df,
        rank_labels(train_df, texts, codes, "text", NUM_SUGGESTIONS),
        ["text"],
    )
    suggestion_cols = [
        get("ranking", i).alias(f"code_{i + 1}") for i in range(NUM_SUGGESTIONS)
    ]
    return ranked.select("line_id", "code_ngp", *suggestion_cols)


def listing_category_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict categories from titles for listings first seen on or after ``cutoff``.

    The output includes each listing's most frequent shop category. A mismatch indicates a listing
    that may be miscategorized and would distort its category's reference price.
    """
    categories = read_table(spark, data_dir, "price_categories").select("categorie")
    titles = materialize(
        read_prices(spark, data_dir)
        .dropna(subset=["url", "date_scraping", "modele"])
        .join(broadcast_if_small(categories), "categorie", "left_semi")
        .groupBy("url", "categorie", "marque", "modele")
        .agg(count("*").alias("n"), F.min("date_scraping").alias("first_seen"))
    )
    listings = materialize(
        titles.groupBy("url", "categorie")
        .agg(F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"))
        .groupBy("url")
        .agg(
            most_frequent("categorie", "n").alias("label"),
            (F.min("first_seen") >= cutoff).alias("is_new"),
        )
    )
    tokenized = titles.select(
        "url", tokens("marque", "modele").alias("words")
    ).distinct()
    tokenized = skew_safe_join(tokenized, listings, ["url"], "inner")
    is_new = col("is_new")
    ranked = rank_labels(
        tokenized.filter(~is_new), tokenized.filter(is_new), categories, "url", 1
    )
    return listings.join(ranked, "url").select(
        "url",
        col("label").alias("categorie"),
        get("ranking", 0).alias("predicted_categorie"),
    )
