"""Find accepted shipments that an inspector can cite when disputing a declared value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, unix_date, when

from quayside.functions.casts import positive, to_weight
from quayside.operators.nearest import find_nearest_earlier
from quayside.plans.staging import read_declarations, with_exchange_rate
from quayside.sources.tables import read_table

PRECEDENT_KEYS = ("code_ngp", "pays")


def valuation_precedents(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """For each declaration, find the accepted shipments from earlier dates closest in weight.

    A precedent has the same tariff code and origin, a known exchange rate, and a value that customs
    left unchanged. Ties are broken by latest filing date, then lowest id. Declarations are omitted
    if they lack a filing date, a positive weight or a precedent.
    """
    weight = col("poids")
    value = col("valeur")
    rate = positive(col("mad_rate"))
    declarations = read_declarations(spark, data_dir).dropna(
        subset=["date_depot", *PRECEDENT_KEYS]
    )
    with_rates = with_exchange_rate(
        declarations.filter(weight > 0), read_table(spark, data_dir, "fx_rates")
    )
    is_accepted = rate.isNotNull() & (value > 0) & (value == col("valeur_initiale"))
    precedent = struct(
        col("id").alias("precedent_id"),
        col("date_depot").alias("precedent_date"),
        (value * rate / weight).alias("mad_per_kg"),
    )
    search_input = with_rates.withColumns(
        {
            "day": unix_date("date_depot"),
            "position": (weight * 1000).cast("bigint"),
            "offer": when(is_accepted, precedent),
        }
    )
    return find_nearest_earlier(search_input, PRECEDENT_KEYS, places).select(
        "id",
        "place",
        "offer.precedent_id",
        "offer.precedent_date",
        to_weight(expr("gap * 0.001BD")).alias("weight_gap"),
        "offer.mad_per_kg",
    )
