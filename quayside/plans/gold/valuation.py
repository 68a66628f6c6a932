"""Compare declared unit values with market reference prices.

A declaration has a value and a weight but no quantity. Its tariff code maps to a unit weight and
a shop category, and that category's median price is the reference price.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quayside.functions.casts import positive
from quayside.operators.joins import broadcast_if_small, coalesce_if_small
from quayside.plans.market.levels import compute_median_prices
from quayside.plans.staging import (
    filter_market_prices,
    read_declarations,
    read_prices,
    with_exchange_rate,
)
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

LOWER_BOUND = 0.8
UPPER_BOUND = 1.2


@dataclass(frozen=True)
class RatioBounds:
    """Inclusive ratio bounds within which a declared value is classified as normal."""

    lower: float = LOWER_BOUND
    upper: float = UPPER_BOUND

    def __post_init__(self) -> None:
        if not self.lower <= self.upper:
            raise ValueError(
                f"the lower bound {self.lower} is above the upper bound {self.upper}"
            )

    def classify(self, ratio: Column) -> Column:
        """Return MINORE (under-valued), MAJORE (over-valued), NORMAL, or null for a null ratio."""
        return (
            when(ratio < self.lower, "MINORE")
            .when(ratio > self.upper, "MAJORE")
            .when(ratio.isNotNull(), "NORMAL")
        )


@dataclass(frozen=True)
class Market:
    """Valuation reference data: tariff codes with their ``prix_reference``, and exchange rates."""

    tariffs: DataFrame
    rates: DataFrame

    @classmethod
    def build(cls, prices: DataFrame, tariffs: DataFrame, rates: DataFrame) -> "Market":
        """Join each tariff code to its category's median price and materialize the result."""
        counts = (
            filter_market_prices(prices, "categorie")
            .groupBy("categorie", "prix")
            .count()
        )
        medians = compute_median_prices(
            coalesce_if_small(materialize(counts)), ["categorie"], "count"
        )
        tariff_prices = tariffs.join(medians, "categorie", "left")
        output_cols = ("code_ngp", "famille", "categorie", "unit_kg", "prix_reference")
        return cls(materialize(tariff_prices.select(*output_cols)), rates)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Market":
        """Build the reference data from the raw tables in ``data_dir``."""
        lookups = (
            read_table(spark, data_dir, name) for name in ("tariff_codes", "fx_rates")
        )
        return cls.build(read_prices(spark, data_dir), *lookups)

    def value(
        self, declarations: DataFrame, bounds: RatioBounds = RatioBounds()
    ) -> DataFrame:
        """Add the tariff columns, exchange rate, ``ratio`` and ``classe`` without a shuffle."""
        enriched_df = declarations.join(
            broadcast_if_small(self.tariffs), "code_ngp", "left"
        )
        return with_ratio(with_exchange_rate(enriched_df, self.rates), bounds)


def with_ratio(df: DataFrame, bounds: RatioBounds) -> DataFrame:
    """Add ``ratio`` (declared unit value in dirhams / reference price) and its ``classe``."""
    declared_value, rate, unit_kg, weight, reference_price = (
        positive(col(name))
        for name in (
            "valeur_initiale",
            "mad_rate",
            "unit_kg",
            "poids",
            "prix_reference",
        )
    )
    ratio_df = df.withColumn(
        "ratio", declared_value * rate * unit_kg / weight / reference_price
    )
    return ratio_df.withColumn("classe", bounds.classify(col("ratio")))


def read_valued_declarations(
    spark: SparkSession, data_dir: str, bounds: RatioBounds = RatioBounds()
) -> DataFrame:
    """Read all declarations in ``data_dir`` and value them against that directory's prices."""
    return Market.read(spark, data_dir).value(
        read_declarations(spark, data_dir), bounds
    )


def dirham_value_exprs() -> dict[str, Column]:
    """Return expressions for the declared and assessed values in dirhams, keyed by column name."""
    return {
        "declared_mad": col("valeur_initiale") * col("mad_rate"),
        "assessed_mad": col("valeur") * col("mad_rate"),
    }


def declarations_in_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each declaration to dirhams at the latest exchange rate as of its filing date."""
    declarations = with_exchange_rate(
        read_declarations(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )
    amount_cols = [amount.alias(name) for name, amount in dirham_value_exprs().items()]
    return declarations.select("id", "rate_date", "mad_rate", *amount_cols)
