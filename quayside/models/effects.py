"""Estimate each origin's declared price level, controlling for product mix.

Fits a two-way fixed effects model (code and origin) to log declared MAD per kilogram by least
squares. Spark aggregates the declarations to one cell per code and origin and removes the code
effects by demeaning. This leaves one equation per origin in the fixed origin table, and that
system is solved with the conjugate gradient method.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log

from quayside.functions.casts import positive
from quayside.operators.joins import broadcast_if_small
from quayside.plans.staging import read_declarations, with_exchange_rate
from quayside.plans.trade.peers import value_per_kg
from quayside.sources.scratch import materialize
from quayside.sources.tables import from_records, read_table

# Up to this many origins, the dense matrix fits in 32 MB and solver iterations need no Spark job.
DENSE_ORIGINS = 2000
TOLERANCE = 1e-12

# Multiplies the coefficient matrix by a vector of origin effects.
MatVec = Callable[[np.ndarray], np.ndarray]


def fit_origin_effects(observations: DataFrame) -> DataFrame:
    """Regress ``y`` on ``code_ngp`` and ``pays``; a ``price_level`` of 1.1 is 10% above average."""
    cells = observations.groupBy("code_ngp", "pays").agg(
        count("y").alias("n"), avg("y")
    )
    cells = materialize(cells.toDF("code_ngp", "pays", "n", "y").where("n > 0"))
    origins = _sum_deviations_by_origin(cells, col("y")).orderBy("pays").toPandas()
    names = origins["pays"].tolist()
    counts = origins["n"].to_numpy()
    matvec = (
        _make_dense_matvec if len(names) <= DENSE_ORIGINS else _make_spark_matvec
    )(cells, names)
    price_levels = np.exp(_solve(matvec, origins["deviation"].to_numpy(), counts))
    schema = "pays string, n_declarations bigint, price_level double"
    return from_records(
        observations.sparkSession, zip(names, counts, price_levels), schema
    )


def _sum_deviations_by_origin(cells: DataFrame, value: Column) -> DataFrame:
    """Return each origin's row count and weighted sum of ``value`` demeaned within each code."""
    code_window = Window.partitionBy("code_ngp")
    n = col("n")
    centred = cells.withColumn(
        "centred",
        value - F.sum(n * value).over(code_window) / F.sum(n).over(code_window),
    )
    deviation = F.sum(n * col("centred")).alias("deviation")
    return centred.groupBy("pays").agg(F.sum(n).alias("n"), deviation)


def _make_spark_matvec(cells: DataFrame, names: list[str]) -> MatVec:
    def matvec(effects: np.ndarray) -> np.ndarray:
        effects_df = from_records(
            cells.sparkSession, zip(names, effects), "pays string, effect double"
        )
        sums = _sum_deviations_by_origin(
            cells.join(broadcast_if_small(effects_df), "pays"), col("effect")
        ).toPandas()
        return sums.set_index("pays")["deviation"][names].to_numpy()

    return matvec


def _make_dense_matvec(cells: DataFrame, names: list[str]) -> MatVec:
    share = col("n") / F.sum("n").over(Window.partitionBy("code_ngp"))
    origin_shares = cells.select(
        "code_ngp", col("pays").alias("other"), share.alias("share")
    )
    edges = (
        cells.join(origin_shares, "code_ngp")
        .where("pays <> other")
        .groupBy("pays", "other")
    )
    edges = edges.agg(F.sum(col("n") * col("share")).alias("weight")).toPandas()
    weights = edges.pivot(index="pays", columns="other", values="weight")
    weights = weights.reindex(index=names, columns=names).fillna(0.0).to_numpy()
    return (np.diag(weights.sum(axis=1)) - weights).dot


def _solve(matvec: MatVec, residual: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve by conjugate gradient. Effects are identified only up to a constant per connected
    component of origins; preconditioning by row counts keeps each weighted mean at zero.
    """
    effects = np.zeros(len(counts))
    direction = residual / counts
    error = residual @ direction
    while np.abs(residual / counts).max(initial=0) > TOLERANCE:
        matvec_result = matvec(direction)
        step = error / (direction @ matvec_result)
        effects = effects + step * direction
        residual = residual - step * matvec_result
        prev_error = error
        error = residual @ (residual / counts)
        direction = residual / counts + error / prev_error * direction
    return effects


def origin_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each origin's price level per kilogram, controlling for tariff code."""
    origins = read_table(spark, data_dir, "country_currencies").select("pays")
    codes = read_table(spark, data_dir, "tariff_codes").select("code_ngp")
    return fit_origin_effects(
        with_exchange_rate(
            read_declarations(spark, data_dir), read_table(spark, data_dir, "fx_rates")
        )
        .join(broadcast_if_small(codes), "code_ngp", "left_semi")
        .join(broadcast_if_small(origins), "pays", "left_semi")
        .withColumn(
            "y", log(value_per_kg("valeur_initiale") * positive(col("mad_rate")))
        )
    )
