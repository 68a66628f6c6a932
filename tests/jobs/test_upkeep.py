"""Tests for lake maintenance jobs: shop onboarding, source sync, restatement and publishing."""

import datetime
import sqlite3
from contextlib import closing
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from quayside.datasets import DECLARATIONS, SHOP_URL, WEB_PRICES
from quayside.errors import DataCheckError, EmptyResultError, SourceError
from quayside.lake import Lake
from quayside.plans.collection.onboarding import shop_onboarding_run
from quayside.plans.gold import marts
from quayside.plans.gold.restatement import gold_restatement_run
from quayside.plans.publishing import lake_catalog_publish
from quayside.plans.silver import sync
from quayside.plans.silver.merge import apply_silver_corrections, current_declarations
from quayside.plans.silver.rebuild import read_silver
from quayside.sources.catalog import attach_lake
from quayside.sources.tables import read_table
from tests.by_hand import extract_expected_offers
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, inject_failure
from tests.samples import (
    at,
    make_card,
    make_declaration,
    make_message,
    make_page,
    make_price,
    make_rate,
    read_rows,
    make_tariff,
)


@pytest.fixture
def database(tmp_path):
    """Return a function that overwrites the declarations in a SQLite file and returns its path."""

    def write_declarations(*rows: dict) -> str:
        with closing(sqlite3.connect(tmp_path / "customs.db")) as connection:
            pd.DataFrame(rows).to_sql(
                "declarations", connection, index=False, if_exists="replace"
            )
        return str(tmp_path / "customs.db")

    return write_declarations


def test_onboarding_loads_silver_using_shop_settings(spark, tables, lake):
    def run_onboarding(*pages: dict):
        settings = {
            "shop_url": "http://souk.test",
            "shop_name": "souk",
            "max_per_category": 3,
        }
        return shop_onboarding_run(
            spark, tables(listing_pages=pages), lake=lake, **settings
        )

    cards_html = (
        make_card("/a ")
        + make_card("/a ")
        + make_card("http://SOUK.test/b")
        + make_card("/beyond-the-cap")
    )
    assert_same_rows(
        run_onboarding(
            make_page(1, 1, cards_html),
            make_page(2, 1, make_card("/a"), fetched_at=at(24 * 60)),
        ),
        [
            (
                "http://souk.test/a",
                "souk",
                "RETAIL_HT",
                2,
                datetime.date(2026, 10, 2),
                True,
            ),
            (
                "http://SOUK.test/b",
                "souk",
                "RETAIL_HT",
                1,
                datetime.date(2026, 10, 1),
                False,
            ),
        ],
    )
    assert "invalid_url:url 1" in Path(
        lake.path("reports", "web_prices.txt")
    ).read_text("utf-8")

    run_onboarding(make_page(3, 1, make_card("/c")))
    with pytest.raises(EmptyResultError):
        run_onboarding(make_page(4, 1, cards_html, http_status=403))
    assert_same_rows(
        read_silver(spark, lake, WEB_PRICES).select("url"), [("http://souk.test/c",)]
    )


def test_onboarding_listings_match_reference_parser(spark, medium_dir):
    offers_pdf = extract_expected_offers(read_rows(medium_dir, "listing_pages")).query(
        "kept and not repeated"
    )
    expected_pdf = offers_pdf.groupby(offers_pdf["url"].str.strip(" "))["day"].agg(
        ["size", "max"]
    )
    listings_df = shop_onboarding_run(spark, medium_dir, shop_url=SHOP_URL)
    assert_same_rows(
        listings_df.select("url", "n_rows", "last_seen"), expected_pdf.itertuples()
    )


def test_sync_logs_changes_exactly_once_after_failure(spark, lake, database, tmp_path):
    def run_sync(source: str):
        return sync.sync_declarations(spark, declarations_source=source, lake=lake)

    undated_row = make_declaration(4, date_depot="soon")
    assert (
        run_sync(
            database(
                make_declaration(1),
                make_declaration(2),
                make_declaration(3),
                undated_row,
            )
        ).count()
        == 4
    )

    padded_row = make_declaration(1, pays=" Norland ")
    source = database(
        padded_row,
        make_declaration(2, devise="eur"),
        undated_row,
        make_declaration(5, valeur=1.005),
    )
    with inject_failure(sync, "overwrite_parquet", after_calls=2), pytest.raises(
        InjectedFailure
    ):
        run_sync(source)
    default_value = Decimal("100.00")
    assert_same_rows(
        run_sync(source),
        [
            (2, "UPDATED", default_value, default_value),
            (3, "DELETED", default_value, None),
            (5, "INSERTED", None, Decimal("1.01")),
        ],
    )
    assert run_sync(source).isEmpty()

    with pytest.raises(SourceError, match="not found"):
        run_sync(str(tmp_path / "absent.db"))
    with pytest.raises(DataCheckError, match="share 1 values of id"):
        run_sync(database(make_declaration(9), make_declaration(9)))
    assert_same_rows(
        read_silver(spark, lake, DECLARATIONS).select("id"), [(1,), (2,), (4,), (5,)]
    )
    change_log_df = spark.read.parquet(lake.path("silver", sync.CHANGES_TABLE))
    assert_same_rows(change_log_df.groupBy("run").count(), [(1, 4), (2, 3)])


def test_sync_propagates_to_corrected_declarations(spark, tables, lake, database):
    source = database(make_declaration(1), make_declaration(2), make_declaration(3))
    sync.sync_declarations(spark, declarations_source=source, lake=lake)
    data_dir = tables(declaration_feed=[make_message(1, 1, 0, pays="Amended")])
    apply_silver_corrections(read_table(spark, data_dir, "declaration_feed"), lake)

    source = database(
        make_declaration(1), make_declaration(2, pays="Updated"), make_declaration(4)
    )
    sync.sync_declarations(spark, declarations_source=source, lake=lake)
    assert_same_rows(
        current_declarations(spark, lake).read().select("id", "pays"),
        [(1, "Amended"), (2, "Updated"), (4, "Norland")],
    )


def test_restatement_retry_compares_against_original_marts(spark, tables, lake, logged):
    correction = {"valeur_initiale": 50.0, "valeur": 70.0, "date_depot": "2026-03-03"}
    data_dir = tables(
        declarations=[
            make_declaration(1, code_ngp="76543210"),
            make_declaration(2, date_depot="never"),
        ],
        declaration_feed=[
            make_message(1, 1, 5, **correction),
            make_message(2, 1, 0),
            make_message(3, 2, 0, poids=0.0),
        ],
        web_prices=[make_price()],
        tariff_codes=[make_tariff()],
        fx_rates=[make_rate()],
    )
    with inject_failure(marts, "publish_gold", after_calls=5), pytest.raises(
        InjectedFailure
    ):
        gold_restatement_run(spark, data_dir, lake=lake)
    assert_same_rows(
        gold_restatement_run(spark, data_dir, lake=lake),
        [
            (marts.RISK_MART, "76543210", 1, 0, 0, 0, None, None),
            (marts.RISK_MART, "01234567", 1, 2, 0, 1, None, None),
            (marts.DAILY_MART, "2026-03-02", 1, 0, 0, 0, 1000.0, 0.0),
            (marts.DAILY_MART, "2026-03-03", 0, 1, 0, 1, 0.0, 700.0),
            (marts.DAILY_MART, None, 1, 1, 0, 0, 0.0, 0.0),
        ],
    )
    assert "0 inserted, 1 updated, 1 refused" in logged.text

    spark.sql(f"DROP VIEW {lake.table('stg_declarations')}")
    for table in (marts.CORRECTED_TABLE, marts.FACT_TABLE):
        spark.sql(f"DROP TABLE {lake.table(table)}")
    attach_lake(spark, lake.root)
    for name in ("stg_declarations", marts.FACT_TABLE):
        assert_same_rows(
            spark.table(lake.table(name)).select("code_ngp"), [("01234567",)] * 2
        )


def test_incomplete_mart_is_not_published(spark, lake):
    mart_df = spark.sql("SELECT '01234567' code_ngp, 2L n_declarations")
    with pytest.raises(DataCheckError, match="covers 2 of 3 declarations"):
        marts.publish_gold(mart_df, lake, marts.RISK_MART, 3)
    assert not spark.catalog.tableExists(lake.table(marts.RISK_MART))


def test_views_are_isolated_per_lake_and_restorable_from_root_path(
    spark, tables, remote_path
):
    dates_by_id = {1: "2026-01-01", 2: "2025-12-31", 3: "never"}
    declarations = [
        make_declaration(key, date_depot=day, devise="eur")
        for key, day in dates_by_id.items()
    ]
    data_dir = tables(
        declarations=declarations,
        web_prices=[make_price(marque=brand) for brand in ("", " ", None)],
    )
    profile_df = lake_catalog_publish(spark, data_dir, lake=Lake(remote_path))
    assert profile_df.count() == 34
    assert_same_rows(
        profile_df.where("column_name IN ('date_depot', 'marque')").drop("view_name"),
        [
            ("recent", "date_depot", 1, 0, 1),
            ("archive", "date_depot", 2, 1, 1),
            ("recent", "marque", 3, 1, 1),
            ("archive", "marque", 0, 0, 0),
        ],
    )

    lake_catalog_publish(
        spark, data_dir, lake=Lake(remote_path), recent_from=datetime.date(2025, 1, 1)
    )
    for lake_name, expected_ids in (("recent", [1, 2]), ("archive", [3])):
        spark.sql(f"DROP VIEW {Lake(remote_path).schema}_{lake_name}.stg_declarations")
        new_session = spark.newSession()
        view = attach_lake(new_session, f"{remote_path}/{lake_name}").table(
            "stg_declarations"
        )
        assert new_session.catalog.getTable(view).tableType == "VIEW"
        assert_same_rows(
            new_session.table(view).select("id", "devise"),
            [(key, "EUR") for key in expected_ids],
        )
