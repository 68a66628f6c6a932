"""Compare each declaration's value per kilogram with its peer group, without market prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    percentile_approx,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from quayside.functions.casts import positive
from quayside.operators.joins import materialize_and_join
from quayside.operators.quantiles import exact_quantiles
from quayside.plans.staging import read_declarations
from quayside.sources.scratch import materialize

PEER_GROUP_KEYS = ("code_ngp", "devise")
LANE_KEYS = ("code_ngp", "pays", "devise")
BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def value_per_kg(value_col: str) -> Column:
    """Divide ``value_col`` by the assessed weight, returning null unless both are positive."""
    return positive(col(value_col)) / positive(col("poids"))


def unit_value_outliers(
    spark: SparkSession, data_dir: str, *, min_peers: int = 20, fence: float = 1.5
) -> DataFrame:
    """List declared values per kilogram outside Tukey's fences for their code and currency."""
    value = col("unit_value")
    q1 = col("q1")
    q3 = col("q3")
    declared_per_kg = value_per_kg("valeur_initiale").alias("unit_value")
    unit_values = materialize(
        read_declarations(spark, data_dir).select(
            "id", *PEER_GROUP_KEYS, declared_per_kg
        )
    )
    quartiles = exact_quantiles(
        unit_values, PEER_GROUP_KEYS, value, {"q1": 0.25, "q3": 0.75}
    )
    iqr_margin = fence * (q3 - q1)
    direction = when(value < q1 - iqr_margin, "LOW").when(
        value > q3 + iqr_margin, "HIGH"
    )
    return (
        materialize_and_join(
            unit_values,
            quartiles.filter(col("n_values") >= min_peers),
            PEER_GROUP_KEYS,
            "inner",
        )
        .select(*unit_values.columns, q1, q3, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def approx_unit_value_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles of assessed value per kilogram for each code and currency.

    The relative rank error of each quantile is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("unit_value", list(BAND_QUANTILES.values()), accuracy)
    return (
        read_declarations(spark, data_dir)
        .withColumn("unit_value", value_per_kg("valeur"))
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            count("unit_value").alias("n_declarations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(BAND_QUANTILES)
            ),
        )
        .filter(col("n_declarations") > 0)
    )


def compute_trailing_benchmarks(declarations: DataFrame, days: int) -> DataFrame:
    """Compute assessed value per kilogram over the preceding ``days``, by lane and filing date.

    Declarations are pre-aggregated by day, so a lane's window has at most one row per date. The
    trailing sum is the exact difference of two running sums, at a constant cost per row.
    """
    is_valid = (col("valeur") > 0) & (col("poids") > 0)
    daily_totals = declarations.groupBy(*LANE_KEYS, "date_depot").agg(
        count_if(is_valid).alias("n"),
        F.sum(when(is_valid, col("valeur"))).alias("value"),
        F.sum(when(is_valid, col("poids"))).alias("weight"),
    )
    lane_window = Window.partitionBy(*LANE_KEYS).orderBy("day")

    def trailing_sum(col_name: str) -> Column:
        sum_through_previous_day, sum_before_lookback = (
            zeroifnull(
                F.sum(col_name).over(
                    lane_window.rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for end in (-1, -days - 1)
        )
        return sum_through_previous_day - sum_before_lookback

    benchmark = try_divide(
        trailing_sum("value").cast("double"), trailing_sum("weight").cast("double")
    )
    return (
        daily_totals.withColumn("day", unix_date("date_depot"))
        .withColumns({"n_prior": trailing_sum("n"), "benchmark_per_kg": benchmark})
        .filter((col("n_prior") > 0) & isnotnull("date_depot"))
        .select(*LANE_KEYS, "date_depot", "n_prior", "benchmark_per_kg")
    )


def trailing_unit_value_benchmark(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Compare each declaration with recent assessments of the same goods, origin and currency."""
    declarations = read_declarations(spark, data_dir)
    with_benchmarks = materialize_and_join(
        declarations,
        compute_trailing_benchmarks(declarations, days),
        [*LANE_KEYS, "date_depot"],
    )
    ratio = (value_per_kg("valeur_initiale") / col("benchmark_per_kg")).alias("ratio")
    return with_benchmarks.select("id", "n_prior", "benchmark_per_kg", ratio).fillna(
        0, "n_prior"
    )
