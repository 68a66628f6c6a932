import sqlite3
from contextlib import closing
from pathlib import Path

import pandas as pd
import pytest

from quayside.errors import SourceError
from quayside.lake import Lake
from quayside.plans.bronze.ingest import bronze_prices, ingest_sources
from quayside.plans.bronze.refresh import declarations_full_refresh
from quayside.plans.silver.rebuild import bronze_to_silver_run
from quayside.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import (
    CSV_HEADER,
    make_csv_record,
    make_declaration,
    make_message,
    make_price_file,
)

DECLARATION_ROWS = [
    make_declaration(1, pays=" Norland\t"),
    make_declaration(2**40, date_depot="", valeur=0.1 + 0.2),
]


@pytest.fixture
def sources(tmp_path) -> dict[str, str]:
    """Create a database with upper-case column names, as in the customs source, and a CSV file."""
    with closing(sqlite3.connect(tmp_path / "customs.db")) as conn:
        pd.DataFrame(DECLARATION_ROWS).rename(columns=str.upper).to_sql(
            "declarations", conn, index=False
        )
    (tmp_path / "prices.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_record()}\n", "utf-8-sig"
    )
    return {
        "declarations_source": str(tmp_path / "customs.db"),
        "prices_source": str(tmp_path / "prices.csv"),
    }


def test_ingestion_is_idempotent_and_feeds_silver(spark, sources, lake):
    for _ in range(2):
        report = ingest_sources(spark, **sources, lake=lake)
    assert_same_rows(
        report.where("bronze_bytes > 0").drop("bronze_bytes"),
        [("declarations", 2, 2, 10, True, "OK"), ("web_prices", 1, 1, 9, True, "OK")],
    )
    bronze_df = read_table(spark, lake.bronze, "declarations")
    assert_same_rows(bronze_df, [row.values() for row in DECLARATION_ROWS], tolerance=0)

    summary = bronze_to_silver_run(spark, lake=lake, expected_prices=1)
    assert_same_rows(
        summary,
        [
            ("declarations", 5000, 2, 2, True, 1, 0),
            ("web_prices", 1, 1, 1, False, 0, 0),
        ],
    )


@pytest.mark.parametrize("missing", ["declarations_source", "prices_source", "lake"])
def test_ingestion_writes_nothing_if_source_or_lake_is_missing(
    spark, sources, lake, tmp_path, missing
):
    missing_path = str(tmp_path / "absent")
    kwargs = (
        sources
        | {"lake": lake}
        | {missing: Lake(missing_path) if missing == "lake" else missing_path}
    )
    with pytest.raises(SourceError, match=f"not found at {missing_path}"):
        ingest_sources(spark, **kwargs)
    assert not any(Path(lake.root).iterdir())


def test_rejected_files_and_records_are_quarantined_with_reason(
    spark, tables, lake, logged
):
    price_files = [
        make_price_file(1, CSV_HEADER, make_csv_record('"N/A"', "5D"), "too,short"),
        make_price_file(2, "brand,title", "a,b"),
    ]
    bronze_df = bronze_prices(spark, tables(price_files=price_files), lake=lake)
    assert_same_rows(
        bronze_df.select("marque", "modele", "prix"), [("Acme", None, None)]
    )
    assert_same_rows(
        spark.read.parquet(lake.path("quarantine", "price_files")),
        [(1, 2, "RAGGED", "too,short"), (2, None, "BAD_HEADER", None)],
    )
    assert "refused 1 price files and 1 ragged records" in logged.text


def test_full_refresh_overwrites_existing_table(spark, tables, lake):
    declarations_full_refresh(
        spark, tables(declaration_feed=[make_message(1, 9, 0)]), lake=lake
    )
    invalid = make_message(4, 1, 9, pays=None, poids=0.0)
    feed = [
        make_message(2, 1, 5, valeur=2.0),
        make_message(3, 1, 5, valeur=3.0),
        invalid,
        invalid,
    ]
    refreshed_df = declarations_full_refresh(
        spark, tables(declaration_feed=feed), lake=lake
    )

    assert_same_rows(refreshed_df.select("id", "valeur"), [(1, 3.0)])
    rejected_df = spark.read.parquet(lake.path("quarantine", "full_refresh"))
    assert_same_rows(
        rejected_df.select("message_id", "broken_rules"),
        [(4, ["not_null:pays", "positive:poids"])],
    )
