"""Value invoice lines against individual products, using each line's description and quantity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.casts import positive
from quayside.functions.text import token_set
from quayside.lake import Lake
from quayside.operators.groups import spread
from quayside.operators.joins import skew_safe_join
from quayside.plans.gold.valuation import LOWER_BOUND, UPPER_BOUND, RatioBounds
from quayside.plans.market.levels import compute_median_prices
from quayside.plans.market.matching import MIN_SCORE, with_best_match
from quayside.plans.staging import (
    filter_market_prices,
    read_declarations,
    read_prices,
    with_exchange_rate,
)
from quayside.sources.catalog import replace_table
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def product_medians(prices: DataFrame) -> DataFrame:
    """Compute the median price (``prix_reference``) of each product, keyed by its ``tokens``."""
    counts = spread(
        filter_market_prices(prices).groupBy("marque", "modele", "prix").count()
    )
    counts = counts.select(
        token_set("marque", "modele").alias("tokens"), "prix", "count"
    )
    medians = compute_median_prices(materialize(counts), ["tokens"], "count")
    return medians.select("tokens", "prix_reference")


def price_by_best_match(
    goods: DataFrame, prices: DataFrame, min_score: float
) -> DataFrame:
    """Price each line at its best match, breaking ties by lowest price to favour the importer."""
    catalogue = product_medians(prices).toDF("tokens", "choice")
    matched = with_best_match(goods, catalogue, min_score)
    return matched.withColumnsRenamed(
        {"score": "match_score", "choice": "prix_reference"}
    )


def value_lines(
    priced_lines: DataFrame,
    declarations: DataFrame,
    rates: DataFrame,
    bounds: RatioBounds = RatioBounds(),
) -> DataFrame:
    """Classify each line by the ratio of its declared dirham unit price to its reference price."""
    lines = priced_lines.select(
        "line_id", "id", "montant", "quantite", "match_score", "prix_reference"
    )
    headers = declarations.select("id", "date_depot", "devise")
    lines_with_headers = skew_safe_join(materialize(lines), headers, ["id"], "left")
    amount, rate, quantity, reference_price = (
        positive(col(name))
        for name in ("montant", "mad_rate", "quantite", "prix_reference")
    )
    ratio = (amount * rate / quantity / reference_price).alias("ratio")
    valued = with_exchange_rate(lines_with_headers, rates).select(
        "line_id", "match_score", "prix_reference", ratio
    )
    return valued.withColumn("classe", bounds.classify(col("ratio")))


def goods_line_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    min_score: float = MIN_SCORE,
    lower_bound: float = LOWER_BOUND,
    upper_bound: float = UPPER_BOUND,
) -> DataFrame:
    """Publish each invoice line's unit price relative to its best-matching product's median."""
    goods = read_table(spark, data_dir, "declared_goods")
    prices = read_prices(spark, data_dir)
    valued = value_lines(
        price_by_best_match(goods, prices, min_score),
        read_declarations(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
        RatioBounds(lower_bound, upper_bound),
    )
    return replace_table(
        valued, lake or Lake.scratch(spark), "gold", "goods_line_valuation"
    )
