"""Tax base exposure, in dirhams, from undervaluation and stale exchange rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lead,
    least,
    lit,
    trunc,
    try_divide,
    when,
)

from quayside.plans.gold.valuation import dirham_value_exprs, read_valued_declarations
from quayside.plans.staging import read_declarations, with_exchange_rate
from quayside.sources.tables import read_table


def undervaluation_gap(
    spark: SparkSession, data_dir: str, *, slip_ratio: float = 0.05
) -> DataFrame:
    """Sum undervalued declarations' shortfall from market value, and the amount customs recovered.

    Returns one row per month, product family and origin. A ratio below ``slip_ratio`` is treated as
    a decimal-point error; such rows are counted separately, as one outlier would dominate the sums.
    """
    gap = col("gap")
    is_decimal_error = col("ratio") < slip_ratio
    uplift = greatest(col("assessed_mad") - col("declared_mad"), lit(0.0))
    shortfall = col("declared_mad") * (1 / col("ratio") - 1)
    return (
        read_valued_declarations(spark, data_dir)
        .filter(col("classe") == "MINORE")
        .withColumns(dirham_value_exprs())
        .withColumn("gap", when(is_decimal_error, 0.0).otherwise(shortfall))
        .groupBy(trunc("date_depot", "month").alias("filing_month"), "famille", "pays")
        .agg(
            count("*").alias("n_minore"),
            count_if(is_decimal_error).alias("n_slips"),
            F.sum(gap).alias("gap_mad"),
            F.sum(least(uplift, gap)).alias("recovered_mad"),
        )
        .withColumn("recovery_rate", try_divide("recovered_mad", "gap_mad"))
    )


def stale_rate_exposure(
    spark: SparkSession, data_dir: str, *, max_age_days: int = 3
) -> DataFrame:
    """List exchange rates still applied after ``max_age_days``; the default covers a long weekend.

    ``shift_mad`` is the change in converted value if the next quoted rate were used instead,
    or null if there is no later rate.
    """
    next_rate = lead("mad_rate").over(Window.partitionBy("devise").orderBy("rate_date"))
    rates = read_table(spark, data_dir, "fx_rates").withColumn("next_rate", next_rate)
    total_declared = F.sum("valeur_initiale")
    return (
        with_exchange_rate(read_declarations(spark, data_dir), rates)
        .withColumn("age", datediff("date_depot", "rate_date"))
        .filter(col("age") > max_age_days)
        .groupBy("devise", "rate_date", "mad_rate", "next_rate")
        .agg(
            F.max("age").alias("max_age_days"),
            count("*").alias("n_declarations"),
            (total_declared * col("mad_rate")).alias("declared_mad"),
            (total_declared * (col("next_rate") - col("mad_rate"))).alias("shift_mad"),
        )
        .drop("next_rate")
    )
