"""Validate the tariff table and declared codes against invoice lines.

A declaration can be valued only if its code has a shop category and a unit weight. Both are
maintained manually; invoice lines provide evidence for missing or incorrect entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from quayside.functions.casts import positive
from quayside.functions.text import token_set
from quayside.operators.groups import most_frequent, spread
from quayside.operators.joins import broadcast_if_small, skew_safe_join
from quayside.operators.quantiles import exact_quantiles
from quayside.plans.market.matching import MIN_SCORE, with_best_match
from quayside.plans.staging import read_declarations, read_prices
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def read_categorized_lines(
    spark: SparkSession, data_dir: str, min_score: float
) -> DataFrame:
    """Return invoice lines that match a product, with their declared and assessed tariff codes.

    ``market_categorie`` is the configured category in which the product is most often listed.
    """
    categories = broadcast_if_small(
        read_table(spark, data_dir, "price_categories").select("categorie")
    )
    prices = read_prices(spark, data_dir).join(categories, "categorie", "left_semi")
    catalogue = (
        spread(prices.groupBy("marque", "modele", "categorie").count())
        .groupBy(token_set("marque", "modele").alias("tokens"), "categorie")
        .agg(F.sum("count").alias("n"))
        .groupBy("tokens")
        .agg(most_frequent("categorie", "n").alias("choice"))
    )
    matches = with_best_match(
        read_table(spark, data_dir, "declared_goods"), catalogue, min_score
    )
    matches = matches.select(
        "line_id", "id", col("choice").alias("market_categorie"), col("score")
    )
    codes = read_declarations(spark, data_dir).select(
        "id", "code_ngp_initial", "code_ngp"
    )
    return skew_safe_join(materialize(matches.dropna()), codes, ["id"], "inner")


def misclassified_goods(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return invoice lines whose product category differs from that of their declared code.

    For example, a phone declared under the code for cables is never compared with phone prices.
    ``corrected`` is true if customs already reclassified the declaration to the product's category.
    """
    tariff_categories = read_table(spark, data_dir, "tariff_codes").select(
        "code_ngp", "categorie"
    )
    market_category = col("market_categorie")
    return (
        read_categorized_lines(spark, data_dir, min_score)
        .join(
            broadcast_if_small(tariff_categories.toDF("code_ngp_initial", "declared")),
            "code_ngp_initial",
            "left",
        )
        .join(
            broadcast_if_small(tariff_categories.toDF("code_ngp", "assessed")),
            "code_ngp",
            "left",
        )
        .filter(~market_category.eqNullSafe(col("declared")))
        .select(
            "line_id",
            "id",
            "code_ngp_initial",
            col("declared").alias("declared_categorie"),
            market_category,
            col("score").alias("match_score"),
            market_category.eqNullSafe(col("assessed")).alias("corrected"),
        )
    )


def tariff_category_evidence(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Find the most frequent category among the matched lines of each assessed code.

    If it differs from the tariff table's ``categorie`` and ``share`` is high, the table
    needs updating.
    """
    tariff_categories = read_table(spark, data_dir, "tariff_codes").select(
        "code_ngp", "categorie"
    )
    return (
        read_categorized_lines(spark, data_dir, min_score)
        .groupBy("code_ngp", "market_categorie")
        .count()
        .join(broadcast_if_small(tariff_categories), "code_ngp", "left")
        .groupBy("code_ngp", "categorie")
        .agg(
            most_frequent("market_categorie", "count").alias("market_categorie"),
            F.sum("count").alias("n_lines"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
    )


def unit_weight_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each code's unit weight as the median of assessed weight divided by quantity.

    The tariff table's ``unit_kg`` is included for comparison. A declaration is used only if all
    its lines have a positive quantity.
    """
    unit_weights = read_table(spark, data_dir, "tariff_codes").select(
        "code_ngp", "unit_kg"
    )
    all_quantities_positive = bool_and((col("quantite") > 0).eqNullSafe(True))
    shipments = materialize(
        read_table(spark, data_dir, "declared_goods")
        .groupBy("id")
        .agg(when(all_quantities_positive, F.sum("quantite")).alias("units"))
        .join(read_declarations(spark, data_dir), "id")
        .select("code_ngp", (positive(col("poids")) / col("units")).alias("kg"))
    )
    quartiles = {"q1_kg": 0.25, "median_kg": 0.5, "q3_kg": 0.75}
    return (
        exact_quantiles(shipments, ["code_ngp"], col("kg"), quartiles)
        .withColumnRenamed("n_values", "n_declarations")
        .join(broadcast_if_small(unit_weights), "code_ngp", "left")
    )
