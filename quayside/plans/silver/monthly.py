"""Silver declarations as a catalog table partitioned by filing month, for partition pruning."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from quayside.datasets import DECLARATIONS
from quayside.lake import Lake
from quayside.plans.staging import read_typed
from quayside.sources.catalog import replace_partition, replace_table

TABLE = "declarations_by_month"


def publish_by_month(silver: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the table in the lake's table format. Undated rows go to the null partition."""
    return replace_table(
        _rebalance_by_month(silver), lake, "silver", TABLE, partition_by="filing_month"
    )


def backfill_month(silver: DataFrame, lake: Lake, month: datetime.date | None) -> None:
    """Overwrite the month partition containing the given date, or the null partition for None."""
    first_day = month and month.replace(day=1)
    replace_partition(
        _rebalance_by_month(silver), lake.table(TABLE), "filing_month", first_day
    )


def silver_monthly_table(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Publish the monthly table, backfill its latest month, and aggregate by month and currency."""
    lake = lake or Lake.scratch(spark)
    silver = read_typed(spark, data_dir, DECLARATIONS)
    (latest_month,) = publish_by_month(silver, lake).agg(F.max("filing_month")).first()
    backfill_month(silver, lake, latest_month)
    return (
        spark.table(lake.table(TABLE))
        .groupBy("filing_month", "devise")
        .agg(
            count("*").alias("n_declarations"),
            F.sum("valeur").alias("valeur_sum"),
            F.sum("poids").alias("poids_sum"),
        )
    )


def _rebalance_by_month(silver: DataFrame) -> DataFrame:
    """Add ``filing_month`` and rebalance so small months get one file and large ones are split."""
    with_month = silver.withColumn("filing_month", trunc("date_depot", "month"))
    return with_month.hint("rebalance", "filing_month")
