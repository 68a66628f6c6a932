"""Publish a recent and an archive lake, each with staging views that any session can query."""

import datetime
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from quayside.datasets import DECLARATIONS, WEB_PRICES
from quayside.functions.casts import to_date
from quayside.lake import Lake
from quayside.operators.groups import union_all
from quayside.operators.standardize import Dataset
from quayside.plans.gold.marts import prepare_silver_queries
from quayside.plans.silver.rebuild import build_silver
from quayside.plans.staging import publish_declarations_view, publish_prices_view
from quayside.session import run_concurrently
from quayside.sources.catalog import attach_lake
from quayside.sources.parquet import overwrite_parquet
from quayside.sources.tables import read_table

RECENT_START_DATE = datetime.date(2026, 1, 1)
VIEWS = {"stg_declarations": DECLARATIONS, "stg_market_prices": WEB_PRICES}
DATE_COLUMNS = {DECLARATIONS.name: "date_depot", WEB_PRICES.name: "date_scraping"}


def publish_staging(spark: SparkSession, lake: Lake) -> None:
    """Create or replace the staging views over a lake's Silver tables."""
    declarations_query, prices_query = prepare_silver_queries(spark, lake)
    publish_declarations_view(spark, declarations_query, lake)
    publish_prices_view(spark, prices_query, lake)


def compute_column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts per column in one scan (zeros if empty)."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_nulls"),
            count_distinct(name).alias("n_distinct"),
        )
        for name in columns
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def describe_staging(spark: SparkSession, root: str) -> DataFrame:
    """Return statistics for the source columns in the staging views of the lake at ``root``."""
    lake, view_stats = attach_lake(spark, root), []
    for name, dataset in VIEWS.items():
        view = spark.table(lake.table(name))
        statistics = compute_column_statistics(
            view, [c for c in view.columns if c in dataset.rules]
        )
        view_stats.append(statistics.select(lit(name).alias("view_name"), "*"))
    return union_all(view_stats)


def lake_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    recent_from: datetime.date = RECENT_START_DATE,
) -> DataFrame:
    """Build two lakes under the root, publish their staging views, and return column statistics.

    ``recent`` holds the rows dated ``recent_from`` or later, and ``archive`` holds the rest,
    including null dates. The views are queried by name from a new session, as an analyst would.
    """
    root_lake = lake or Lake.scratch(spark)
    lakes = {
        name: replace(
            root_lake, root=root_lake.path(name), namespace=f"{root_lake.schema}_{name}"
        )
        for name in ("recent", "archive")
    }

    def write_split(name: str, dataset: Dataset) -> None:
        is_recent = (
            to_date(col(DATE_COLUMNS[dataset.name])) >= recent_from
        ).eqNullSafe(True)
        bronze = read_table(spark, data_dir, dataset.name).filter(
            is_recent == (name == "recent")
        )
        build_silver(bronze, dataset, lakes[name])

    run_concurrently(
        spark,
        *(
            partial(write_split, name, dataset)
            for name in lakes
            for dataset in VIEWS.values()
        ),
    )
    for child_lake in lakes.values():
        publish_staging(spark, child_lake)

    reader_session = spark.newSession()
    report_path = root_lake.path("reports", "staging_columns")
    lake_stats = (
        describe_staging(reader_session, child_lake.root).select(
            lit(name).alias("lake_name"), "*"
        )
        for name, child_lake in lakes.items()
    )
    return spark.read.schema(
        overwrite_parquet(union_all(lake_stats), report_path).schema
    ).parquet(report_path)
