"""Export price rows in the collector's CSV format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.datasets import PRICE_COLUMNS
from quayside.errors import EmptyResultError
from quayside.functions.casts import finite_or_null
from quayside.lake import Lake
from quayside.sources.csv_files import read_written_csv, write_csv
from quayside.sources.parquet import verify_copy
from quayside.sources.tables import read_table


def export_path(output_dir: str) -> str:
    """Return the export subdirectory. Nothing else in ``output_dir`` is ever overwritten."""
    return f"{output_dir.rstrip('/')}/web_prices.csv"


def write_price_csv(prices: DataFrame, output_dir: str) -> None:
    """Overwrite the export with the nine price columns; on empty input, raise before writing."""
    path = export_path(output_dir)
    if prices.isEmpty():
        raise EmptyResultError(f"no price rows to write; {path} is left as it was")
    write_csv(
        prices.select(*PRICE_COLUMNS).withColumn("prix", finite_or_null(col("prix"))),
        path,
    )


def price_csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the raw shop prices as CSV, verify the files, and return the rows read from them.

    Values round-trip unchanged, except that empty strings and non-finite prices become null.
    """
    output_dir = output_dir or Lake.scratch(spark).path("exports")
    prices = read_table(spark, data_dir, "web_prices")
    write_price_csv(prices, output_dir)
    exported = read_written_csv(spark, export_path(output_dir), prices.schema)
    verify_copy(
        "price export",
        exported,
        export_path(output_dir),
        prices.count(),
        prices.columns,
    )
    return exported
