"""Factories for test input rows. All names, prices and URLs are synthetic."""

import datetime
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.datasets import PRICE_COLUMNS, SHOP_URL
from quayside.sources.tables import SCHEMAS, table_path

START = datetime.datetime(2026, 10, 1, 8, tzinfo=datetime.UTC)
CSV_HEADER = ",".join(PRICE_COLUMNS)


def at(minutes: float) -> datetime.datetime:
    """Return the timestamp the given number of minutes after ``START``."""
    return START + datetime.timedelta(minutes=minutes)


def make_declaration(key: int, **overrides) -> dict:
    return {
        "id": key,
        "date_depot": "2026-03-02",
        "valeur_initiale": 100.0,
        "valeur": 100.0,
        "poids": 10.0,
        "poids_initial": 10.0,
        "code_ngp": "01234567",
        "code_ngp_initial": "01234567",
        "pays": "Norland",
        "devise": "EUR",
    } | overrides


def make_message(
    message_id: int, key: int, sent: float, received: float | None = None, **overrides
):
    """Build a feed message. ``sent`` and ``received`` are offsets in minutes from ``START``."""
    timestamps = {
        "sent_at": at(sent),
        "received_at": at(sent if received is None else received),
    }
    return {
        "message_id": message_id,
        **timestamps,
        **make_declaration(key, **overrides),
    }


def make_price(**overrides) -> dict:
    return {
        "marque": "Acme",
        "modele": "Phone X1",
        "prix": 100.0,
        "devise": "MAD",
        "type_prix": "RETAIL_TTC",
        "site_source": "bazar.example",
        "url": f"{SHOP_URL}/x1.html",
        "date_scraping": "2026-03-02",
        "categorie": "Phones",
    } | overrides


def make_goods_line(
    line_id: int, key: int | None, designation: str | None, **overrides
) -> dict:
    line = {"line_id": line_id, "id": key, "designation": designation}
    return line | {"quantite": 1, "montant": 100.0} | overrides


def make_tariff(code: str = "01234567", **overrides) -> dict:
    defaults = {
        "famille": "telecom",
        "libelle": "Phones",
        "categorie": "Phones",
        "unit_kg": 1.0,
    }
    return {"code_ngp": code} | defaults | overrides


def make_rate(
    rate_date: str = "2025-01-01", currency: str = "EUR", mad: float = 10.0
) -> dict:
    return {
        "rate_date": datetime.date.fromisoformat(rate_date),
        "devise": currency,
        "mad_rate": mad,
    }


def make_card(href: str, name: str = "Phone X1", label: str = "1,299.00 Dhs") -> str:
    return (
        f'<article class="prd"><a class="core" href="{href}" data-ga4-item_brand="Acme">'
        f'<div class="name">{name}</div><div class="prc">{label}</div></a></article>'
    )


def make_page(run_id: int, seq: int, html: str | None, **overrides) -> dict:
    return {
        "page_id": run_id * 1000 - seq,
        "run_id": run_id,
        "seq": seq,
        "categorie": "Phones",
        "url": f"{SHOP_URL}/phones/",
        "fetched_at": at(seq),
        "http_status": 200,
        "html": html,
    } | overrides


def make_csv_record(title: str = "Phone X1", amount: str = "100.0") -> str:
    return f"Acme,{title},{amount},MAD,RETAIL_TTC,bazar.example,{SHOP_URL}/x1,2026-03-02,Phones"


def make_price_file(file_id: int, *lines: str) -> dict:
    """Build a row for a landed CSV file, with a byte-order mark and CRLF line endings."""
    text = "\N{ZERO WIDTH NO-BREAK SPACE}" + "".join(f"{line}\r\n" for line in lines)
    return {"file_id": file_id, "landed_at": at(file_id), "csv_text": text}


def write_rows(path: Path | str, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of a raw table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()
