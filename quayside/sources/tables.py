"""Raw input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources import files

_BUSINESS_COLUMNS_DDL = """date_depot string, valeur_initiale double, valeur double, poids double,
    poids_initial double, code_ngp string, code_ngp_initial string, pays string, devise string"""

SCHEMAS = {
    "declarations": f"id bigint, {_BUSINESS_COLUMNS_DDL}",
    "declaration_feed": f"""message_id bigint, id bigint, sent_at timestamp,
        received_at timestamp, {_BUSINESS_COLUMNS_DDL}""",
    "declared_goods": "line_id bigint, id bigint, designation string, quantite int, montant double",
    "web_prices": """marque string, modele string, prix double, devise string, type_prix string,
        site_source string, url string, date_scraping string, categorie string""",
    "price_files": "file_id bigint, landed_at timestamp, csv_text string",
    "listing_pages": """page_id bigint, run_id bigint, seq int, categorie string, url string,
        fetched_at timestamp, http_status int, html string""",
    "match_reviews": """review_id bigint, reviewed_on date, designation string, marque string,
        modele string, same_product boolean""",
    "tariff_codes": """code_ngp string, famille string, libelle string, categorie string,
        unit_kg double""",
    "country_currencies": "pays string, devise string",
    "price_categories": "categorie string, url string",
    "fx_rates": "rate_date date, devise string, mad_rate double",
}


class TableScan(NamedTuple):
    """A database table's rows and the row count reported by the source database."""

    rows: DataFrame
    source_rows: int


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema to avoid a schema inference job."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def from_records(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
