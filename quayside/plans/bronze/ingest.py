"""Ingest the declarations database and the collector's CSV files into Bronze Parquet."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_join, col, count_if

from quayside.datasets import DECLARATIONS, PRICE_COLUMNS, WEB_PRICES
from quayside.functions.casts import to_number
from quayside.lake import Lake
from quayside.operators.groups import spread
from quayside.session import run_concurrently
from quayside.sources import files
from quayside.sources.csv_files import parse_field, read_csv_texts, split_files
from quayside.sources.jdbc import read_jdbc
from quayside.sources.parquet import CopyReport, overwrite_parquet, verify_copy
from quayside.sources.scratch import cached
from quayside.sources.sqlite import read_sqlite
from quayside.sources.tables import TableScan, from_records, read_table, table_path

log = logging.getLogger(__name__)

REPORT_SCHEMA = """dataset string, source_rows bigint, bronze_rows bigint, n_columns int,
    columns_match boolean, verdict string, bronze_bytes bigint"""


def to_bronze_prices(
    records: DataFrame, parse_number: Callable[[Column], Column] = to_number
) -> DataFrame:
    """Convert valid ``split_files`` records to Bronze rows, casting only the price to a number."""
    fields = [parse_field(i).alias(name) for i, name in enumerate(PRICE_COLUMNS)]
    valid_records = records.filter(col("refusal").isNull())
    return valid_records.select(fields).withColumn("prix", parse_number(col("prix")))


def refused_records(records: DataFrame) -> DataFrame:
    """Return the files and records rejected by ``split_files``, with their raw text."""
    return records.filter(col("refusal").isNotNull()).select(
        "file_id", "record_no", "refusal", array_join("fields", ",").alias("record")
    )


def scan_declarations(spark: SparkSession, source: str, table: str) -> TableScan:
    """Read declarations from a SQLite file, a directory of SQLite files, or a JDBC URL."""
    if source.startswith("jdbc:"):
        return read_jdbc(spark, source, table, key="id")
    return read_sqlite(spark, source, table)


def load_to_bronze(
    df: DataFrame, n_source_rows: int, lake: Lake, name: str
) -> CopyReport:
    """Overwrite a Bronze dataset with ``df`` and verify the copy."""
    overwrite_parquet(df, table_path(lake.bronze, name))
    return _verify_bronze_copy(df, n_source_rows, lake, name)


def load_declarations(
    spark: SparkSession, source: str, lake: Lake, table: str = DECLARATIONS.name
) -> CopyReport:
    """Copy the declarations table of a relational source to Bronze, unchanged."""
    scan = scan_declarations(spark, source, table)
    return load_to_bronze(scan.rows, scan.source_rows, lake, DECLARATIONS.name)


def load_prices(csv_files: DataFrame, lake: Lake) -> CopyReport:
    """Load CSV file contents into Bronze, writing rejects to ``quarantine/price_files``."""
    observation = Observation()
    quarantine_path = lake.path("quarantine", "price_files")
    metrics = (
        count_if(col("refusal").isNull()).alias("loadable"),
        count_if(col("record_no").isNull()).alias("refused_files"),
        count_if(col("refusal") == "RAGGED").alias("refused_records"),
    )
    with cached(split_files(csv_files, PRICE_COLUMNS)) as records:
        prices = to_bronze_prices(records.observe(observation, *metrics))
        run_concurrently(
            csv_files.sparkSession,
            lambda: overwrite_parquet(prices, table_path(lake.bronze, WEB_PRICES.name)),
            lambda: overwrite_parquet(refused_records(records), quarantine_path),
        )
    rejected_counts = (
        observation.get["refused_files"],
        observation.get["refused_records"],
    )
    if any(rejected_counts):
        log.warning(
            "refused %d price files and %d ragged records; see %s",
            *rejected_counts,
            quarantine_path,
        )
    return _verify_bronze_copy(
        prices, observation.get["loadable"], lake, WEB_PRICES.name
    )


def ingest_sources(
    spark: SparkSession,
    *,
    declarations_source: str,
    prices_source: str,
    lake: Lake,
    declarations_table: str = DECLARATIONS.name,
) -> DataFrame:
    """Load the declarations and the CSV files into Bronze, and verify both by reading them back.

    ``declarations_source`` is a SQLite file, a directory of them, or a JDBC URL. The lake root and
    both sources must exist; otherwise nothing is written to the lake.
    """
    files.require_path(spark, lake.root, "lake root")
    csv_files, scan = run_concurrently(
        spark,
        lambda: read_csv_texts(spark, prices_source),
        lambda: scan_declarations(spark, declarations_source, declarations_table),
    )
    reports = run_concurrently(
        spark,
        lambda: load_to_bronze(scan.rows, scan.source_rows, lake, DECLARATIONS.name),
        lambda: load_prices(csv_files, lake),
    )
    return from_records(spark, reports, REPORT_SCHEMA)


def bronze_prices(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Load the table of landed CSV files into Bronze, and return the written Bronze table."""
    lake = lake or Lake.scratch(spark)
    load_prices(spread(read_table(spark, data_dir, "price_files")), lake)
    return read_table(spark, lake.bronze, WEB_PRICES.name)


def _verify_bronze_copy(
    source_df: DataFrame, n_source_rows: int, lake: Lake, name: str
) -> CopyReport:
    path = table_path(lake.bronze, name)
    bronze_df = source_df.sparkSession.read.parquet(path)
    return verify_copy(name, bronze_df, path, n_source_rows, source_df.columns)
