import sqlite3
from contextlib import closing
from pathlib import Path

import pandas as pd
import pytest

from quayside.datasets import WEB_PRICES
from quayside.errors import DataCheckError
from quayside.lake import Lake
from quayside.plans import platform
from quayside.plans.gold import lines, marts
from quayside.plans.gold.tariffs import misclassified_goods
from quayside.plans.market.matching import MATCHES_TABLE, product_matching
from quayside.plans.silver.rebuild import read_silver
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, inject_failure
from tests.samples import (
    make_card,
    make_declaration,
    make_goods_line,
    make_message,
    make_page,
    make_price,
    make_rate,
    make_tariff,
)

# Ten units at a market price of 100 MAD, at 10 MAD per EUR: declaring 100 EUR gives a ratio of 1.
MARKET_TABLES = {
    "web_prices": [
        make_price(prix=90.0),
        make_price(prix=110.0),
        make_price(prix=5.0, devise="EUR"),
    ],
    "tariff_codes": [make_tariff(), make_tariff("76543210", categorie=None)],
    "price_categories": [{"categorie": "Phones", "url": "/phones/"}],
    "fx_rates": [make_rate("2026-02-27", mad=10.0), make_rate("2026-03-03", mad=99.0)],
}


def test_normal_class_bounds_are_inclusive_and_configurable(spark, tables):
    declarations = [
        make_declaration(value, valeur_initiale=float(value))
        for value in (79, 80, 120, 121)
    ]
    data_dir = tables(
        declarations=[*declarations, make_declaration(0, date_depot="2026-02-26")],
        **MARKET_TABLES,
    )
    assert_same_rows(
        marts.fct_declarations_valuation(spark, data_dir).select("ratio", "classe"),
        [
            (0.79, "MINORE"),
            (0.8, "NORMAL"),
            (1.2, "NORMAL"),
            (1.21, "MAJORE"),
            (None, None),
        ],
    )
    custom_bounds_df = marts.fct_declarations_valuation(
        spark, data_dir, lower_bound=0.9, upper_bound=2.0
    )
    assert_same_rows(
        custom_bounds_df.where("classe <> 'NORMAL'").select("id"), [(79,), (80,)]
    )


def test_rerun_overwrites_gold_unless_data_check_raises(spark, tables, lake, logged):
    for declarations in (
        [make_declaration(1), make_declaration(2)],
        [make_declaration(3, valeur_initiale=0.004)],
    ):
        marts.silver_to_gold_run(
            spark, tables(declarations=declarations, **MARKET_TABLES), lake=lake
        )
    assert "positive declared value: FAIL, 1 failing rows" in logged.text
    view = lake.table("stg_declarations")
    assert spark.catalog.getTable(view).tableType == "VIEW"
    assert_same_rows(spark.newSession().table(view).select("id"), [(3,)])

    duplicates_dir = tables(declarations=[make_declaration(4)] * 2, **MARKET_TABLES)
    with pytest.raises(DataCheckError, match="share 1 values of id"):
        marts.silver_to_gold_run(spark, duplicates_dir, lake=lake)
    assert_same_rows(spark.table(lake.table(marts.FACT_TABLE)).select("id"), [(3,)])


def test_reconcile_rejects_mart_inconsistent_with_fact_table(spark):
    fact_df = spark.sql("SELECT 'MINORE' classe")
    mart_df = spark.sql("SELECT 2 n_minore, 0 n_majore")
    with pytest.raises(DataCheckError, match="disagree"):
        marts.reconcile(fact_df, {"mart": mart_df})


def test_min_match_score_is_configurable(spark, tables, lake):
    goods = [
        make_goods_line(1, 1, "X1 (ACME)"),
        make_goods_line(2, 1, "phone"),
        make_goods_line(3, None, None),
    ]
    data_dir = tables(
        declared_goods=goods, web_prices=[make_price(), make_price(modele="Phone X2")]
    )
    product_matching(spark, data_dir, lake=lake, min_score=0.3)
    assert_same_rows(
        spark.table(lake.table("stg_product_matches")).drop("id"),
        [
            (1, "acme phone x1", 2 / 3, 1),
            (2, "acme phone x1", 1 / 3, 2),
            (3, None, None, 0),
        ],
    )


def test_goods_line_valuation_uses_best_match_price(spark, tables):
    goods = [
        make_goods_line(1, 1, "Acme X1", quantite=20),
        make_goods_line(2, 1, "cables"),
    ]
    data_dir = tables(
        declarations=[make_declaration(1)], declared_goods=goods, **MARKET_TABLES
    )
    assert_same_rows(
        lines.goods_line_valuation(spark, data_dir),
        [(1, 2 / 3, 100.0, 0.5, "MINORE"), (2, None, None, None, None)],
    )


def test_flags_goods_declared_under_wrong_tariff_code(spark, tables):
    declarations = [
        make_declaration(1),
        make_declaration(2, code_ngp_initial="76543210"),
        make_declaration(3, code_ngp_initial="76543210", code_ngp="76543210"),
    ]
    goods = [make_goods_line(key, key, "Acme phone X1") for key in (1, 2, 3)]
    misclassified_df = misclassified_goods(
        spark, tables(declarations=declarations, declared_goods=goods, **MARKET_TABLES)
    )
    assert_same_rows(
        misclassified_df.select("id", "corrected"), [(2, True), (3, False)]
    )


def test_platform_run_resumes_from_failed_stage(spark, small_dir, remote_path):
    lake = Lake(remote_path)
    with inject_failure(platform, "publish_matches", after_calls=1), pytest.raises(
        InjectedFailure
    ):
        platform.scheduled_platform_run(spark, small_dir, lake=lake, run_id="nightly")
    summary_df = platform.scheduled_platform_run(
        spark, small_dir, lake=lake, run_id="nightly"
    )

    skipped_statuses = dict.fromkeys(("collect", "bronze", "silver"), "KEPT")
    expected_statuses = skipped_statuses | {"matching": "BUILT", "gold": "BUILT"}
    assert_same_rows(
        summary_df.select("stage", "status").distinct(), expected_statuses.items()
    )
    row_counts = {(row.stage, row.dataset): row.n_rows for row in summary_df.collect()}
    assert (
        row_counts["collect", "web_prices"]
        == row_counts["gold", "stg_market_prices"]
        > 0
    )
    assert (
        row_counts["bronze", "declarations"] == row_counts["gold", marts.FACT_TABLE] > 0
    )
    assert (
        row_counts["matching", MATCHES_TABLE]
        == row_counts["gold", platform.MATCHED_LINES_TABLE]
        > 0
    )
    for table in (marts.FACT_TABLE, platform.MATCHED_LINES_TABLE):
        assert not spark.table(lake.table(table)).where("classe = 'MINORE'").isEmpty()


def test_custom_shop_database_source_and_corrections_propagate_to_marts(
    spark, tables, lake, tmp_path
):
    db_path = tmp_path / "customs.db"
    with closing(sqlite3.connect(db_path)) as connection:
        declarations_pdf = pd.DataFrame([make_declaration(1), make_declaration(2)])
        declarations_pdf.to_sql("declarations", connection, index=False)
    # Both titles tie on match score. The one that sorts first by name has the higher price.
    cards_html = make_card("/a", "Phone A", "110 Dhs") + make_card(
        "/b", "Phone B", "90 Dhs"
    )
    data_dir = tables(
        listing_pages=[make_page(1, 1, cards_html)],
        declaration_feed=[make_message(1, 2, 0, valeur_initiale=50.0)],
        declared_goods=[make_goods_line(1, 1, "Acme phone")],
        **{name: rows for name, rows in MARKET_TABLES.items() if name != "web_prices"},
    )
    shop_options = {
        "shop_url": "https://souk.example",
        "shop_name": "souk",
        "price_type": "WHOLESALE",
    }
    platform.scheduled_platform_run(
        spark,
        data_dir,
        lake=lake,
        declarations_source=str(db_path),
        with_corrections=True,
        **shop_options,
    )

    assert_same_rows(
        read_silver(spark, lake, WEB_PRICES).select("url", "site_source", "type_prix"),
        [(f"https://souk.example/{name}", "souk", "WHOLESALE") for name in "ab"],
    )
    assert "invalid_url:url 0" in Path(
        lake.path("reports", "web_prices.txt")
    ).read_text("utf-8")
    assert (
        spark.table(lake.table(platform.MATCHED_LINES_TABLE)).first().prix_reference
        == 90.0
    )
    risk_df = spark.table(lake.table(marts.RISK_MART))
    assert_same_rows(
        risk_df.select("n_minore", "n_normal", "median_ratio"), [(1, 1, 0.75)]
    )

    standalone_df = marts.silver_to_gold_run(
        spark, data_dir, lake=lake, from_silver=True, upper_bound=0.9
    )
    assert_same_rows(
        standalone_df.select("n_minore", "n_majore").dropna(), [(1, 1)] * 3
    )
