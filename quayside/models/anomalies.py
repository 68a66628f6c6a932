"""Unsupervised anomaly scoring for declarations.

The score is the sum of five surprisal components, each in nats and near zero for a typical
declaration. They are reported separately so an inspector can see why a declaration scores high.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.casts import positive
from quayside.operators.joins import skew_safe_join
from quayside.plans.staging import read_declarations, with_exchange_rate
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

MIN_PEERS = 10
MIN_SPREAD = 0.05
SKETCH_ACCURACY = 1000

# Score for a missing or zero amount, roughly equal to that of a 1000x data entry error.
INVALID_AMOUNT_SCORE = 12.0

# Lower bound on relative frequency, so that rarity scores do not grow with table size.
MIN_RELATIVE_FREQUENCY = 1e-5

MEASURES = ("unit_value", "weight")


def compute_anomaly_scores(declarations: DataFrame) -> DataFrame:
    """Return ``anomaly_score``, ``main_reason`` and components per row. Requires ``mad_rate``.

    * ``unit_value`` and ``weight``: robust z-score around the code's median, scored under a
      heavy-tailed distribution. Rare codes fall back to statistics pooled over all goods.
    * ``code`` and ``origin``: rarity relative to those of a typical declaration.
    * ``currency``: rarity relative to the origin's most frequent currency.
    """
    value = positive(col("valeur_initiale"))
    weight = positive(col("poids"))
    features = materialize(
        declarations.select(
            "id",
            "code_ngp",
            "pays",
            "devise",
            value.isNull().alias("valueless"),
            log(value * positive(col("mad_rate")) / weight).alias("unit_value"),
            log(weight).alias("weight"),
        )
    )
    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias(
            f"{name}_quartiles"
        )
        for name in MEASURES
    ]
    code_stats = materialize(
        features.groupBy("code_ngp").agg(count("*").alias("code_rows"), *quartiles)
    )
    origin_window = Window.partitionBy("pays")
    currency_counts = materialize(
        features.groupBy("pays", "devise")
        .agg(count("*").alias("invoice_rows"))
        .withColumn("origin_rows", F.sum("invoice_rows").over(origin_window))
        .withColumn("commonest_rows", F.max("invoice_rows").over(origin_window))
    )

    currency_ratio = col("invoice_rows") / col("commonest_rows")
    components = {
        "unit_value": when(col("valueless"), INVALID_AMOUNT_SCORE).otherwise(
            zeroifnull(_student_t_score(code_stats, "unit_value"))
        ),
        "weight": coalesce(
            _student_t_score(code_stats, "weight"), lit(INVALID_AMOUNT_SCORE)
        ),
        "code": _rarity_score(code_stats, "code_rows", "code_rows"),
        "origin": _rarity_score(currency_counts, "origin_rows", "invoice_rows"),
        "currency": -log(greatest(currency_ratio, lit(MIN_RELATIVE_FREQUENCY))),
    }
    score_cols = {reason: f"{reason}_surprise" for reason in components}
    enriched = skew_safe_join(features, code_stats, ["code_ngp"], "left")
    scored = skew_safe_join(
        enriched, currency_counts, ["pays", "devise"], "left"
    ).select(
        "id",
        *(
            components[reason].alias(score_col)
            for reason, score_col in score_cols.items()
        ),
    )
    top_component = greatest(
        *(
            struct(col(c).alias("size"), lit(r).alias("reason"))
            for r, c in score_cols.items()
        )
    )
    total = sum(col(score_col) for score_col in score_cols.values())
    return scored.select(
        "id",
        total.alias("anomaly_score"),
        top_component["reason"].alias("main_reason"),
        *score_cols.values(),
    )


def declaration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every declaration by how unusual its value, weight, code, origin and currency are."""
    rates = read_table(spark, data_dir, "fx_rates")
    return compute_anomaly_scores(
        with_exchange_rate(read_declarations(spark, data_dir), rates)
    )


def _student_t_score(code_stats: DataFrame, measure: str) -> Column:
    """Return the Student's t negative log density (4 degrees of freedom) relative to its peak."""
    quartiles = col(f"{measure}_quartiles")
    n = col("code_rows")
    median = quartiles[1]
    scale = greatest((quartiles[2] - quartiles[0]) / 1.349, lit(MIN_SPREAD))

    # Total variance includes both within-code and between-code variance.
    mean = try_divide(F.sum(n * median), F.sum(n))
    second_moment = try_divide(F.sum(n * (median**2 + scale**2)), F.sum(n))
    pooled = struct(mean.alias("centre"), sqrt(second_moment - mean**2).alias("spread"))
    global_params = code_stats.filter(quartiles.isNotNull()).agg(pooled).scalar()

    code_params = struct(median.alias("centre"), scale.alias("spread"))
    params = when(n >= MIN_PEERS, code_params).otherwise(global_params)
    return 2.5 * log1p(((col(measure) - params["centre"]) / params["spread"]) ** 2 / 4)


def _rarity_score(counts: DataFrame, freq_col: str, count_col: str) -> Column:
    """Return the log ratio of the geometric mean frequency to this row's, floored at zero."""
    mean_log_freq = counts.agg(
        try_divide(F.sum(col(count_col) * log(freq_col)), F.sum(count_col))
    ).scalar()
    min_freq = counts.agg(F.sum(count_col) * MIN_RELATIVE_FREQUENCY).scalar()
    return greatest(mean_log_freq - log(greatest(freq_col, min_freq)), lit(0.0))
