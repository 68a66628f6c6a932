"""Restate Gold after corrections and compare mart metrics before and after."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from quayside.datasets import DECLARATIONS, WEB_PRICES
from quayside.lake import Lake
from quayside.operators.groups import union_all
from quayside.plans.gold.marts import (
    DAILY_MART,
    RISK_MART,
    TABLE_KEYS,
    silver_to_gold_run,
)
from quayside.plans.silver.merge import apply_silver_corrections
from quayside.plans.silver.rebuild import build_silver, has_silver
from quayside.sources.batches import AppendTable
from quayside.sources.catalog import open_table
from quayside.sources.tables import read_table

METRICS_SCHEMA = (
    "mart_name string, mart_key string, n bigint, minore bigint, assessed double"
)
COMPARISON_SCHEMA = """mart_name string, mart_key string, n_before bigint, n_after bigint,
    minore_before bigint, minore_after bigint, assessed_before double, assessed_after double"""


def read_mart_metrics(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the main metrics of each published mart row. ``assessed`` is null for the risk mart."""

    def read_metrics(name: str, assessed_expr: str) -> DataFrame:
        return open_table(spark, lake, "gold", name).select(
            lit(name).alias("mart_name"),
            col(TABLE_KEYS[name]).cast("string").alias("mart_key"),
            col("n_declarations").alias("n"),
            col("n_minore").alias("minore"),
            expr(assessed_expr).cast("double").alias("assessed"),
        )

    return read_metrics(RISK_MART, "NULL").unionByName(
        read_metrics(DAILY_MART, "assessed_mad")
    )


def compare_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``read_mart_metrics`` snapshots side by side, using zeros for missing keys."""

    def sum_metric(metric: str, side: str) -> Column:
        side_value = when(col("side") == side, col(metric)).when(isnotnull(metric), 0)
        return F.sum(side_value).alias(f"{metric}_{side}")

    snapshots = {"before": before, "after": after}
    combined_df = union_all(
        df.withColumn("side", lit(side)) for side, df in snapshots.items()
    )
    agg_exprs = (
        sum_metric(metric, side)
        for metric in ("n", "minore", "assessed")
        for side in snapshots
    )
    return combined_df.groupBy("mart_name", "mart_key").agg(*agg_exprs)


def gold_restatement_run(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Merge the corrections feed into Silver, refresh Gold, and compare the marts before and after.

    Missing Silver tables are first built from ``data_dir``. Baseline metrics are persisted before
    the merge, so retrying an interrupted run produces the same comparison. Every comparison is
    retained under ``reports/restatements``.
    """
    lake = lake or Lake.scratch(spark)
    feed = read_table(spark, data_dir, "declaration_feed")
    for dataset in (DECLARATIONS, WEB_PRICES):
        if not has_silver(spark, lake, dataset):
            build_silver(read_table(spark, data_dir, dataset.name), dataset, lake)

    baselines = AppendTable(spark, lake.path("state", "restatements"), METRICS_SCHEMA)
    comparisons = AppendTable(
        spark, lake.path("reports", "restatements"), COMPARISON_SCHEMA
    )
    batch_id = comparisons.next_batch()
    if baselines.next_batch() == batch_id:
        silver_to_gold_run(spark, data_dir, lake=lake, from_silver=True)
        baselines.write(batch_id, read_mart_metrics(spark, lake))
    apply_silver_corrections(feed, lake)
    silver_to_gold_run(spark, data_dir, lake=lake, from_silver=True)
    return comparisons.write(
        batch_id,
        compare_metrics(baselines.read_batch(batch_id), read_mart_metrics(spark, lake)),
    )
