"""Linear models over named features, fitted with Spark ML and scored as column expressions."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, when, zeroifnull

from quayside.sources.parquet import overwrite_parquet
from quayside.sources.scratch import materialize
from quayside.sources.tables import from_records

# Models train on records before this date and score the rest.
CUTOFF = datetime.date(2026, 7, 1)

INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = "feature string, weight double"


def build_logistic_regression() -> Estimator:
    """Build a binary classifier for 0/1 labels that scores in log-odds."""
    return LogisticRegression(family="binomial", regParam=0.002, maxIter=30, tol=1e-4)


def build_ridge_regression() -> Estimator:
    """Build a ridge regression estimator that fits in a single pass over the data."""
    return LinearRegression(solver="normal", regParam=0.001)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


@dataclass(frozen=True)
class LinearScore:
    """A linear model with named feature weights and an intercept. Null features count as zero."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Mapping[str, Column]
    ) -> "LinearScore":
        """Fit ``label`` with ``n`` as the sample weight. Empty input gives an all-zero model.

        Duplicate examples are aggregated first because fitting makes many passes over the data.
        """
        feature_cols = {
            f"x{i}": _to_double_or_zero(value)
            for i, value in enumerate(features.values())
        }
        grouped = df.withColumns(feature_cols).groupBy(
            *feature_cols, _to_double_or_zero(col("label")).alias("label")
        )
        examples = materialize(grouped.agg(F.sum("n").alias("n")))
        if examples.isEmpty():
            return cls(dict.fromkeys([INTERCEPT, *features], 0.0))
        train_df = examples.withColumn(
            "features", array_to_vector(array(*feature_cols))
        )
        model = estimator.setWeightCol("n").fit(train_df)
        weights = dict(zip(features, map(float, model.coefficients), strict=True))
        return cls({INTERCEPT: model.intercept, **weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScore":
        """Load the weights written by ``save``, one row per feature."""
        return cls(dict(spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a Parquet table that analysts can query."""
        overwrite_parquet(
            from_records(spark, self.weights.items(), _WEIGHTS_SCHEMA), path
        )

    def of(self, features: Mapping[str, Column]) -> Column:
        """Return the linear score of ``features`` as a column expression."""
        terms = (
            self.weights[name] * _to_double_or_zero(value)
            for name, value in features.items()
        )
        return sum(terms, lit(self.weights[INTERCEPT]))


def _to_double_or_zero(feature: Column) -> Column:
    return zeroifnull(feature.cast("double"))
