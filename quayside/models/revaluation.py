"""Predict customs revaluations using only the fields filed by the importer.

The strongest predictor is the gap between the declared MAD per kilogram and the typical assessed
price for that code and origin. Its effect is non-monotonic, since a 1000x gap indicates a typo
rather than fraud, so it is modelled as a piecewise linear function. Target encodings of the code
and origin provide the remaining features.
"""

import datetime
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    signum,
    sqrt,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.casts import positive
from quayside.lake import Lake
from quayside.models.linear import (
    CUTOFF,
    LinearScore,
    clamp,
    build_ridge_regression,
    build_logistic_regression,
    probability,
)
from quayside.operators.groups import top_n_per_group
from quayside.operators.joins import skew_safe_join
from quayside.operators.quantiles import exact_quantiles
from quayside.plans.staging import (
    is_value_raised,
    read_declarations,
    with_exchange_rate,
)
from quayside.session import run_concurrently
from quayside.sources.parquet import overwrite_parquet
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

# Knots of the piecewise linear function of the log gap, which is constant outside this range.
GAP_KNOTS = (-2.0, -1.1, -0.7, -0.4, -0.25, -0.1, 0.1, 0.25, 0.45, 0.8, 2.0)

# Log-scale bucket width for declared prices per kilogram during training.
PRICE_STEP = 0.04

# Smooth target encodings with this many average declarations to limit the effect of small groups.
PRIOR_ROWS = 30
MIN_CODE_ROWS = 4

# Cap the uplift label so that values more than tripled by customs are treated as tripled.
MAX_UPLIFT = 2.0

CODE_COLUMN = "code_ngp_initial"


@dataclass(frozen=True)
class InspectionModel:
    """Historical inspection statistics per declared code and per origin, plus fitted weights."""

    codes: DataFrame
    origins: DataFrame
    linear: LinearScore

    @classmethod
    def train(
        cls, train_df: DataFrame, label: Column, estimator: Estimator
    ) -> "InspectionModel":
        """Train on inspected declarations to predict ``label``. Requires ``mad_rate``."""
        cells = materialize(_aggregate_inspections(train_df, label))
        n = col("n")
        medians = exact_quantiles(
            cells, [CODE_COLUMN], col("assessed"), {"typical": 0.5}, n
        )
        medians = medians.filter(col("n_values") >= MIN_CODE_ROWS).drop("n_values")
        code_stats = (
            cells.groupBy(CODE_COLUMN)
            .agg(*_history_aggregates("code"))
            .join(medians, CODE_COLUMN, "left")
        )
        code_stats = materialize(code_stats)

        log_ratio = clamp(log(col("assessed") / col("typical")), 0.5)
        origin_level = F.sum(n * log_ratio) / (
            F.sum(when(log_ratio.isNotNull(), n)) + PRIOR_ROWS
        )
        by_origin = skew_safe_join(cells, code_stats, [CODE_COLUMN], "left").groupBy(
            "pays"
        )
        origin_stats = materialize(
            by_origin.agg(
                *_history_aggregates("origin"), origin_level.alias("origin_level")
            )
        )

        # Leave each example's own label out of its target encodings to avoid target leakage.
        features = _build_features(
            col("declared"), own_rows=1, own_outcome=col("label")
        )
        enriched = _join_history_stats(cells, code_stats, origin_stats)
        return cls(
            code_stats, origin_stats, LinearScore.fit(estimator, enriched, features)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InspectionModel":
        """Load a saved model to score new declarations without retraining."""
        code_stats, origin_stats = (
            spark.read.parquet(f"{path}/{table}") for table in ("codes", "origins")
        )
        return cls(code_stats, origin_stats, LinearScore.load(spark, f"{path}/weights"))

    def save(self, path: str) -> None:
        """Save the model as three Parquet tables, overwriting any existing model."""
        spark = self.codes.sparkSession
        run_concurrently(
            spark,
            lambda: overwrite_parquet(self.codes, f"{path}/codes"),
            lambda: overwrite_parquet(self.origins, f"{path}/origins"),
            lambda: self.linear.save(spark, f"{path}/weights"),
        )

    def score(self, declarations: DataFrame) -> DataFrame:
        """Add ``score`` to declarations. Requires ``mad_rate`` and uses no assessed columns."""
        score = self.linear.of(_build_features(col("_declared"))).alias("score")
        with_unit_price = declarations.withColumn(
            "_declared", _mad_per_kg("valeur_initiale")
        )
        return _join_history_stats(with_unit_price, self.codes, self.origins).select(
            *declarations.columns, score
        )


def revaluation_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save the upward revaluation risk model; score filings on or after ``cutoff``."""
    train_df, scoring_df = _load_inspection_splits(spark, data_dir, cutoff)
    model = InspectionModel.train(
        train_df, is_value_raised(), build_logistic_regression()
    )
    model.save(_risk_model_path(lake or Lake.scratch(spark)))
    risk = probability(col("score")).alias("risk")
    return model.score(scoring_df).select("id", is_value_raised().alias("raised"), risk)


def revaluation_risk_scores(
    spark: SparkSession, data_dir: str, *, lake: Lake
) -> DataFrame:
    """Score all declarations in ``data_dir`` with the risk model saved in the lake."""
    declarations = with_exchange_rate(
        read_declarations(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )
    scored = InspectionModel.load(spark, _risk_model_path(lake)).score(declarations)
    return scored.select("id", probability(col("score")).alias("risk"))


def risk_model_calibration(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Compare predicted and actual upward revaluation rates by month and risk band.

    ``z_score`` is their difference in standard errors. Much larger deviations in recent months
    than in earlier ones indicate concept drift.
    """
    train_df, scoring_df = _load_inspection_splits(spark, data_dir, cutoff)
    scored = InspectionModel.train(
        train_df, is_value_raised(), build_logistic_regression()
    ).score(scoring_df)
    risk = col("risk")
    label = is_value_raised().cast("double")
    band = least(floor(risk * 10), lit(9)).cast("int") * 10
    return (
        scored.withColumn("risk", probability(col("score")))
        .groupBy(
            trunc("date_depot", "month").alias("filing_month"),
            band.alias("risk_from_pct"),
        )
        .agg(
            count("*").alias("n_declarations"),
            avg(risk).alias("mean_risk"),
            avg(label).alias("share_raised"),
            try_divide(F.sum(label - risk), sqrt(F.sum(risk * (1 - risk)))).alias(
                "z_score"
            ),
        )
    )


def inspection_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    per_day: int = 5,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Select the top ``per_day`` declarations to inspect per filing day on or after ``cutoff``.

    Declarations are ranked by the expected increase in value from an inspection, in MAD.
    """
    train_df, scoring_df = _load_inspection_splits(
        spark, data_dir, cutoff, unassessed_too=True
    )
    declared_value = positive(col("valeur_initiale"))
    uplift = clamp(greatest(col("valeur") / declared_value - 1, lit(0.0)), MAX_UPLIFT)
    scored = (
        InspectionModel.train(train_df, uplift, build_ridge_regression())
        .score(scoring_df)
        .withColumn("declared_mad", declared_value * positive(col("mad_rate")))
        .withColumn(
            "expected_gain_mad", col("declared_mad") * greatest("score", lit(0.0))
        )
        .dropna(subset=["declared_mad"])
    )
    queue = top_n_per_group(
        scored, ["date_depot"], [desc("expected_gain_mad"), "id"], per_day
    )
    return queue.select(
        "date_depot", "place", "id", "declared_mad", "expected_gain_mad"
    )


def assessed_value_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict assessed values for filings on or after ``cutoff`` by scaling the declared value."""
    train_df, scoring_df = _load_inspection_splits(spark, data_dir, cutoff)
    declared_value = positive(col("valeur_initiale"))
    log_factor = clamp(log(col("valeur") / declared_value), 1.0)
    model = InspectionModel.train(train_df, log_factor, build_ridge_regression())
    predicted_value = declared_value * exp(clamp(col("score"), 1.0))
    return model.score(scoring_df).select(
        "id", "valeur", predicted_value.alias("predicted_valeur")
    )


def _risk_model_path(lake: Lake) -> str:
    return lake.path("models", "revaluation_risk")


def _load_inspection_splits(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date,
    unassessed_too: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split valid declarations into training (before ``cutoff``) and scoring (on or after) sets.

    Training rows always have an assessed value.
    """
    assessment_filter = (col("valeur") > 0) | (
        lit(unassessed_too) & (col("date_depot") >= cutoff)
    )
    valid_df = read_declarations(spark, data_dir).filter(
        (col("valeur_initiale") > 0) & assessment_filter & (col("poids_initial") > 0)
    )
    with_rates = with_exchange_rate(valid_df, read_table(spark, data_dir, "fx_rates"))
    return with_rates.filter(col("date_depot") < cutoff), with_rates.filter(
        col("date_depot") >= cutoff
    )


def _mad_per_kg(value_col: str) -> Column:
    return (
        positive(col(value_col))
        * positive(col("mad_rate"))
        / positive(col("poids_initial"))
    )


def _aggregate_inspections(inspections: DataFrame, label: Column) -> DataFrame:
    """Aggregate inspections by code, origin, declared price bucket and correction direction.

    The input is scanned once. Fitting iterates over the aggregated cells, whose count is bounded.
    """
    price_bucket = rint(log(_mad_per_kg("valeur_initiale")) / PRICE_STEP).alias("step")
    direction = signum(col("valeur") - col("valeur_initiale")).alias("direction")
    return (
        inspections.groupBy(CODE_COLUMN, "pays", price_bucket, direction)
        .agg(
            count("*").alias("n"),
            avg(label.cast("double")).alias("label"),
            exp(avg(log(_mad_per_kg("valeur")))).alias("assessed"),
        )
        .withColumn("declared", exp(col("step") * PRICE_STEP))
    )


def _history_aggregates(prefix: str) -> list[Column]:
    label_sum = F.sum(col("n") * col("label"))
    return [F.sum("n").alias(f"{prefix}_rows"), label_sum.alias(f"{prefix}_outcomes")]


def _join_history_stats(
    df: DataFrame, code_stats: DataFrame, origin_stats: DataFrame
) -> DataFrame:
    return skew_safe_join(
        skew_safe_join(df, code_stats, [CODE_COLUMN], "left"),
        origin_stats,
        ["pays"],
        "left",
    )


def _build_features(
    declared_per_kg: Column, own_rows: int = 0, own_outcome: Column | int = 0
) -> dict[str, Column]:
    log_gap = log(declared_per_kg / col("typical")) - zeroifnull("origin_level")
    features = {"gap_unknown": log_gap.isNull()}
    for low, high in zip(GAP_KNOTS, GAP_KNOTS[1:]):
        clamped_gap = least(greatest(zeroifnull(log_gap), lit(low)), lit(high))
        features[f"gap_{low}_to_{high}"] = clamped_gap
    for prefix in ("code", "origin"):
        smoothed_count = zeroifnull(f"{prefix}_rows") - own_rows + PRIOR_ROWS
        features[f"{prefix}_record"] = (
            col(f"{prefix}_outcomes") - own_outcome
        ) / smoothed_count
        features[f"{prefix}_prior"] = PRIOR_ROWS / smoothed_count
    return features
