"""Valuation coverage and point-in-time backtests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from quayside.functions.casts import positive
from quayside.operators.joins import broadcast_if_small, materialize_and_join
from quayside.operators.thresholds import backtest_thresholds
from quayside.plans.gold.valuation import (
    RatioBounds,
    read_valued_declarations,
    with_ratio,
)
from quayside.plans.market.levels import compute_median_prices
from quayside.plans.staging import (
    filter_market_prices,
    is_value_raised,
    read_declarations,
    read_prices,
    with_exchange_rate,
)
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

THRESHOLDS_PCT = range(50, 101, 5)


def rolling_medians(prices: DataFrame, window_days: int) -> DataFrame:
    """Compute the price count and exact median over a trailing window, per category and ``day``.

    A window changes only when a collection day enters or leaves it. One median is computed per
    period between changes, so a 28-day window replicates weekly collections 4 times rather than 28.
    """
    market_prices = filter_market_prices(prices, "categorie", "date_scraping")
    counts = materialize(
        market_prices.groupBy("categorie", "date_scraping", "prix").count()
    )

    boundary_dates = array("date_scraping", date_add("date_scraping", window_days))
    change_dates = counts.select(
        "categorie", explode(boundary_dates).alias("since")
    ).distinct()
    category_window = Window.partitionBy("categorie").orderBy(unix_date("since"))
    lookahead_window = category_window.rangeBetween(0, window_days - 1)
    active_periods = collect_list(struct("since", "until")).over(lookahead_window)
    periods = change_dates.withColumn(
        "until", date_sub(lead("since").over(category_window), 1)
    ).select(
        "categorie",
        col("since").alias("date_scraping"),
        active_periods.alias("periods"),
    )

    period_prices = materialize_and_join(
        counts, periods, ["categorie", "date_scraping"], "inner"
    )
    period_prices = period_prices.select(
        "categorie", inline("periods"), "prix", "count"
    )
    medians = compute_median_prices(
        period_prices, ["categorie", "since", "until"], "count"
    )
    day = explode(sequence("since", "until")).alias("day")
    return medians.select("categorie", day, "n_prices", "prix_reference")


def point_in_time_valuation(
    spark: SparkSession, data_dir: str, *, window_days: int = 28
) -> DataFrame:
    """Value each declaration using only prices from the window ending on its filing date."""
    tariffs = read_table(spark, data_dir, "tariff_codes").select(
        "code_ngp", "categorie", "unit_kg"
    )
    medians = rolling_medians(read_prices(spark, data_dir), window_days)
    declarations = read_declarations(spark, data_dir).join(
        broadcast_if_small(tariffs), "code_ngp", "left"
    )
    join_keys = ["categorie", "date_depot"]
    priced = materialize_and_join(
        declarations, medians.withColumnRenamed("day", "date_depot"), join_keys
    )
    valued = with_ratio(
        with_exchange_rate(priced, read_table(spark, data_dir, "fx_rates")),
        RatioBounds(),
    )
    n_prices = zeroifnull("n_prices").alias("n_prices")
    return valued.select("id", n_prices, "prix_reference", "ratio", "classe")


def valuation_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each undervaluation threshold predicts that inspectors raise the value."""
    valued = read_valued_declarations(spark, data_dir).dropna(
        subset=["ratio", "valeur"]
    )
    predicates = {
        threshold: col("ratio") < threshold / 100 for threshold in THRESHOLDS_PCT
    }
    return backtest_thresholds(
        valued.withColumn("raised", is_value_raised()), predicates, col("raised")
    )


def market_reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declarations per product family that can be valued, and the rest by failure reason."""
    tariffs = read_table(spark, data_dir, "tariff_codes")
    priced_categories = (
        filter_market_prices(read_prices(spark, data_dir))
        .select("categorie")
        .distinct()
    )
    codes = tariffs.join(
        priced_categories.withColumn("priced", lit(True)), "categorie", "left"
    )

    def is_missing_or_invalid(name: str) -> Column:
        return positive(col(name)).isNull()

    reason = (
        when(isnull("famille"), "UNKNOWN_CODE")
        .when(isnull("categorie"), "NO_CATEGORY")
        .when(is_missing_or_invalid("unit_kg"), "NO_UNIT_WEIGHT")
        .when(isnull("priced"), "NO_PRICES")
        .when(isnull("date_depot"), "BAD_DATE")
        .when(is_missing_or_invalid("mad_rate"), "NO_RATE")
        .when(
            is_missing_or_invalid("valeur_initiale") | is_missing_or_invalid("poids"),
            "BAD_AMOUNT",
        )
        .otherwise("VALUED")
    )
    return (
        with_exchange_rate(
            read_declarations(spark, data_dir), read_table(spark, data_dir, "fx_rates")
        )
        .join(broadcast_if_small(codes, sized_like=tariffs), "code_ngp", "left")
        .groupBy("famille", reason.alias("reason"))
        .agg(
            count("*").alias("n_declarations"),
            count_distinct("code_ngp").alias("n_codes"),
        )
    )
