"""Build Silver from Bronze by casting and trimming, without dropping or renaming anything.

Bronze is scanned once. Row, null and rule counts are collected as observed metrics during the
write. One aggregation of the written files then counts duplicates and verifies the row count.
"""

import logging
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from quayside.datasets import DECLARATIONS, SHOP_URL, WEB_PRICES, build_price_dataset
from quayside.errors import DataCheckError
from quayside.lake import Lake
from quayside.operators.standardize import (
    ALL_ROWS,
    Dataset,
    count_duplicate_rows,
    build_quality_aggregates,
    standardize,
)
from quayside.session import run_concurrently
from quayside.sources import files
from quayside.sources.parquet import overwrite_parquet
from quayside.sources.tables import from_records, read_table

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10
SUMMARY_SCHEMA = """dataset string, expected_rows bigint, bronze_rows bigint, silver_rows bigint,
    volume_note boolean, null_cells bigint, duplicate_rows bigint"""


class SilverSummary(NamedTuple):
    """Summary metrics for one dataset's Silver build."""

    dataset: str
    expected_rows: int
    bronze_rows: int
    silver_rows: int
    volume_note: bool
    null_cells: int
    duplicate_rows: int


def build_silver(
    bronze: DataFrame, dataset: Dataset, lake: Lake, single_file: bool = False
) -> tuple[DataFrame, SilverSummary]:
    """Overwrite a dataset's Silver directory, and return the written data and a summary.

    The quality report is logged and saved under ``reports``. ``single_file`` is meant for small
    exports, since a single task then writes all the data.
    """
    typed = standardize(bronze, dataset)
    observation = Observation()
    if single_file:
        typed = typed.repartition(1)
    metrics = [
        metric.alias(label)
        for label, metric in build_quality_aggregates(dataset).items()
    ]
    silver = overwrite_parquet(
        typed.observe(observation, *metrics), lake.path("silver", dataset.name)
    )

    n_duplicates, silver_rows = count_duplicate_rows(
        silver, dataset.duplicate_key.columns
    ).first()
    counts = observation.get | {dataset.duplicate_key.label: n_duplicates}
    summary = SilverSummary(
        dataset=dataset.name,
        expected_rows=dataset.expected_rows,
        bronze_rows=counts[ALL_ROWS],
        silver_rows=silver_rows,
        volume_note=counts[ALL_ROWS] != dataset.expected_rows,
        null_cells=sum(n for label, n in counts.items() if label.startswith("nulls:")),
        duplicate_rows=n_duplicates,
    )
    if summary.silver_rows != summary.bronze_rows:
        raise DataCheckError(f"Silver does not hold every Bronze row: {summary}")
    report = "\n  ".join(_format_report(bronze, silver, summary, counts))
    files.write_text(
        bronze.sparkSession, lake.path("reports", f"{dataset.name}.txt"), report
    )
    log.info("%s", report)
    return silver, summary


def has_silver(spark: SparkSession, lake: Lake, dataset: Dataset) -> bool:
    """Return whether the lake contains a fully written Silver dataset."""
    return files.exists(spark, lake.path("silver", dataset.name, "_SUCCESS"))


def read_silver(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a dataset as last written by ``build_silver``."""
    path = lake.path("silver", dataset.name)
    files.require_path(spark, path, f"Silver dataset {dataset.name}")
    return spark.read.parquet(path)


def silver_declarations(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Cast and trim the declarations into Silver, reporting nulls and duplicates."""
    bronze = read_table(spark, data_dir, DECLARATIONS.name)
    return build_silver(bronze, DECLARATIONS, lake or Lake.scratch(spark), single_file)[
        0
    ]


def silver_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    shop_url: str = SHOP_URL,
    single_file: bool = False,
) -> DataFrame:
    """Cast and trim shop prices into Silver, reporting duplicates and invalid URLs and prices."""
    bronze = read_table(spark, data_dir, WEB_PRICES.name)
    return build_silver(
        bronze, build_price_dataset(shop_url), lake or Lake.scratch(spark), single_file
    )[0]


def bronze_to_silver_run(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    lake: Lake | None = None,
    expected_declarations: int = DECLARATIONS.expected_rows,
    expected_prices: int = WEB_PRICES.expected_rows,
    shop_url: str = SHOP_URL,
    single_file: bool = False,
) -> DataFrame:
    """Build both Silver datasets from the lake's Bronze layer, and return a summary row for each.

    ``data_dir``, if given, overrides the Bronze directory. An unexpected row count is reported
    but does not fail the job.
    """
    lake = lake or Lake.scratch(spark)
    lake = replace(lake, bronze_dir=data_dir or lake.bronze_dir)
    datasets = (
        replace(DECLARATIONS, expected_rows=expected_declarations),
        replace(build_price_dataset(shop_url), expected_rows=expected_prices),
    )
    builds = [
        partial(
            build_silver,
            read_table(spark, lake.bronze, dataset.name),
            dataset,
            lake,
            single_file,
        )
        for dataset in datasets
    ]
    summaries = [summary for _, summary in run_concurrently(spark, *builds)]
    return from_records(spark, summaries, SUMMARY_SCHEMA)


def _format_report(
    bronze: DataFrame, silver: DataFrame, summary: SilverSummary, counts: dict[str, int]
) -> Iterator[str]:
    yield f"{summary.dataset}: {summary.bronze_rows} Bronze rows, {summary.silver_rows} Silver rows"
    if summary.volume_note:
        yield f"NOTE: {summary.expected_rows} rows were expected"
    yield f"Bronze schema: {bronze.schema.simpleString()}"
    yield f"Silver schema: {silver.schema.simpleString()}"
    for label, n in counts.items():
        yield f"{label} {n} ({n / max(summary.bronze_rows, 1):.1%})"
    stringified = silver.select(
        [silver[name].cast("string") for name in silver.columns]
    )
    for row in stringified.take(SAMPLE_ROWS):
        yield f"sample: {tuple(row)}"
