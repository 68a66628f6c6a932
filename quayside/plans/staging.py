"""Cleaned inputs and business rules shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, upper

from quayside.datasets import (
    DECLARATION_CONSTRAINTS,
    DECLARATIONS,
    HOME_CURRENCY,
    WEB_PRICES,
)
from quayside.functions.text import match_key, product_key
from quayside.lake import Lake
from quayside.operators.calendars import as_of_join
from quayside.operators.checks import passes_all_checks, get_rejected_rows
from quayside.operators.groups import first_row_per_group
from quayside.operators.standardize import Dataset, standardize
from quayside.sources.catalog import publish_view, build_scan_query, build_select_query
from quayside.sources.tables import read_table, table_path


def read_typed(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a raw table and standardize it to the Silver schema."""
    return standardize(read_table(spark, data_dir, dataset.name), dataset)


def read_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed declarations, staged for analysis."""
    return stage_declarations(read_typed(spark, data_dir, DECLARATIONS))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed shop prices, including invalid rows."""
    return read_typed(spark, data_dir, WEB_PRICES)


def stage_declarations(silver: DataFrame) -> DataFrame:
    """Uppercase the currency code for comparisons, since Silver stores it as entered."""
    return silver.withColumn("devise", upper("devise"))


def build_typed_query(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    """Build the SQL equivalent of ``read_typed`` for use in a view."""
    columns = {name: rule(col(name)) for name, rule in dataset.rules.items()}
    return build_select_query(
        spark, columns, build_scan_query(spark, table_path(data_dir, dataset.name))
    )


def publish_declarations_view(
    spark: SparkSession, silver_query: str, lake: Lake
) -> DataFrame:
    """Publish a catalog view equivalent to ``stage_declarations``."""
    columns = {name: col(name) for name in DECLARATIONS.rules} | {
        "devise": upper("devise")
    }
    return publish_view(
        spark,
        build_select_query(spark, columns, silver_query),
        lake,
        "stg_declarations",
    )


def publish_prices_view(
    spark: SparkSession, silver_query: str, lake: Lake
) -> DataFrame:
    """Publish a catalog view of the prices with product and category join keys."""
    passthrough_columns = (
        "marque",
        "modele",
        "categorie",
        "url",
        "date_scraping",
        "prix",
        "devise",
    )
    columns = {
        "product_key": product_key(col("marque"), col("modele")),
        "categorie_key": match_key(col("categorie")),
        **{name: col(name) for name in passthrough_columns},
    }
    return publish_view(
        spark,
        build_select_query(spark, columns, silver_query),
        lake,
        "stg_market_prices",
    )


def stg_market_prices(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Publish the view of all shop prices with normalized product and category keys."""
    silver_query = build_typed_query(spark, data_dir, WEB_PRICES)
    return publish_prices_view(spark, silver_query, lake or Lake.scratch(spark))


def filter_market_prices(prices: DataFrame, *required_columns: str) -> DataFrame:
    """Keep positive prices in dirhams that have no nulls in ``required_columns``."""
    valid_prices = prices.filter((col("devise") == HOME_CURRENCY) & (col("prix") > 0))
    return (
        valid_prices.dropna(subset=list(required_columns))
        if required_columns
        else valid_prices
    )


def get_daily_min_prices(prices: DataFrame) -> DataFrame:
    """Return each listing's daily minimum price, limiting it to one row per day."""
    valid_prices = filter_market_prices(prices, "url", "date_scraping")
    return valid_prices.groupBy("url", "date_scraping").agg(F.min("prix").alias("prix"))


def with_exchange_rate(declarations: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``mad_rate`` for the exchange rate as of the filing date."""
    return as_of_join(declarations, rates, "devise", "date_depot", "rate_date")


def get_latest_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the most recently sent valid feed message for each declaration."""
    valid_messages = messages.filter(passes_all_checks(DECLARATION_CONSTRAINTS))
    return first_row_per_group(
        valid_messages, ["id"], [desc("sent_at"), desc("message_id")]
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated feed messages that violate a constraint, with their ``broken_rules``."""
    return first_row_per_group(
        get_rejected_rows(messages, DECLARATION_CONSTRAINTS), ["message_id"], ["id"]
    )


def is_value_raised() -> Column:
    """Return whether the value assessed by customs exceeds the declared value."""
    return col("valeur") > col("valeur_initiale")


def correction_conditions() -> dict[str, Column]:
    """Return the predicate for each type of customs correction, keyed by name."""
    return {
        "raised": is_value_raised(),
        "lowered": col("valeur") < col("valeur_initiale"),
        "reclassified": col("code_ngp") != col("code_ngp_initial"),
        "weight_gap": expr("abs(poids - poids_initial) > 0.02BD * poids_initial"),
    }
