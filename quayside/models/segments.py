"""Cluster trade lanes by customs correction rates so that controls can be set per segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from quayside.plans.staging import correction_conditions, read_declarations
from quayside.sources.scratch import materialize


def lane_risk_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    min_rows: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Cluster (code, origin) pairs with at least ``min_rows`` rows by their correction rates.

    Segments are numbered from 1 in ascending order of upward revaluation rate.
    """
    n = count("*")
    shares = {
        f"share_{name}": count_if(condition) / n
        for name, condition in correction_conditions().items()
    }
    lanes = materialize(
        read_declarations(spark, data_dir)
        .groupBy("code_ngp", "pays")
        .agg(
            n.alias("n_declarations"),
            *(share.alias(name) for name, share in shares.items()),
        )
        .filter(col("n_declarations") >= min_rows)
    )
    if lanes.isEmpty():
        return lanes.withColumn("segment", lit(1))
    features_df = lanes.withColumn("features", array_to_vector(array(*shares)))
    model = KMeans(k=segments, seed=seed, maxIter=200, tol=1e-4).fit(features_df)

    raise_rates = [centroid[0] for centroid in model.clusterCenters()]
    sorted_cluster_ids = sorted(range(len(raise_rates)), key=raise_rates.__getitem__)
    segment = array_position(lit(sorted_cluster_ids), col("prediction")).cast("int")
    return model.transform(features_df).select(*lanes.columns, segment.alias("segment"))
