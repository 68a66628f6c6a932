import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from quayside.datasets import DECLARATIONS
from quayside.errors import DataCheckError
from quayside.plans.quality.assertions import feed_constraint_violations
from quayside.plans.quality.profiles import (
    declarations_quality_report,
    prices_quality_report,
)
from quayside.plans.silver import merge, monthly
from quayside.plans.silver.rebuild import bronze_to_silver_run, silver_prices
from quayside.plans.staging import read_typed
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, inject_failure
from tests.samples import make_declaration, make_message, make_price


def test_silver_reports_invalid_rows_without_dropping_them(spark, tables, lake, logged):
    bronze_dir = tables(
        web_prices=[
            make_price(),
            make_price(prix=0.004),
            make_price(url=None),
            make_price(url="/x"),
        ]
    )
    for _ in range(2):
        silver_df = silver_prices(spark, bronze_dir, lake=lake, single_file=True)
    assert (silver_df.count(), len(silver_df.inputFiles())) == (4, 1)
    for line in (
        "4 Bronze rows, 4 Silver rows",
        "NOTE: 58 rows were expected",
        "prix:double",
        "prix:decimal(10,2)",
        "nulls:url 1 (25.0%)",
        "invalid_url:url 2",
        "invalid_price:prix 1",
        "duplicate_url:url 2",
        "sample: ('Acme', 'Phone X1', '0.00'",
    ):
        assert line in logged.text
        assert line in Path(lake.path("reports", "web_prices.txt")).read_text("utf-8")


def test_empty_tables_report_zero_counts(spark, tables):
    empty_dir = tables(declarations=[], web_prices=[])
    assert_same_rows(
        bronze_to_silver_run(spark, empty_dir),
        [
            ("declarations", 5000, 0, 0, True, 0, 0),
            ("web_prices", 58, 0, 0, True, 0, 0),
        ],
    )
    for report_job, n_checks in (
        (declarations_quality_report, 12),
        (prices_quality_report, 13),
    ):
        assert_same_rows(
            report_job(spark, empty_dir).select("n_rows", "pct"), [(0, 0.0)] * n_checks
        )


def test_strict_mode_error_names_violated_constraint(spark, tables):
    valid_dir = tables(declaration_feed=[make_message(1, 1, 0, pays="")])
    assert feed_constraint_violations(spark, valid_dir, strict=True).count() == 13
    invalid_dir = tables(declaration_feed=[make_message(1, 1, 0, poids=-1.0)] * 2)
    with pytest.raises(DataCheckError, match=r"positive:poids \(1 messages\)"):
        feed_constraint_violations(spark, invalid_dir, strict=True)


def test_interrupted_upsert_recovers_on_rerun(spark, tables, lake, logged):
    feed = [
        make_message(1, 1, sent=5, valeur=1.0),
        make_message(2, 3, sent=6, valeur=2.0),
        make_message(3, 2, sent=7, valeur=None),
        make_message(4, 3, sent=6, received=50, valeur=4.0),
        make_message(5, 1, sent=0, received=99, valeur=5.0),
    ]
    data_dir = tables(
        declarations=[make_declaration(1), make_declaration(2)], declaration_feed=feed
    )
    with inject_failure(merge, "merge_messages", after_calls=2), pytest.raises(
        InjectedFailure
    ):
        merge.silver_declarations_upsert(spark, data_dir, lake=lake)
    assert "batch 0: 1 inserted, 1 updated, 1 refused" in logged.text

    merged_df = merge.silver_declarations_upsert(spark, data_dir, lake=lake, batches=2)
    assert_same_rows(
        merged_df.select("id", "valeur", "message_id"),
        [
            (1, Decimal("1.00"), 1),
            (2, Decimal("100.00"), None),
            (3, Decimal("4.00"), 4),
        ],
    )
    assert "batch 3: 0 inserted, 0 updated, 0 refused" in logged.text


def test_upsert_ingests_source_changes_and_preserves_amendments(spark, tables, lake):
    feed = [make_message(1, 1, sent=5, pays="amended")]
    updated_declarations = [make_declaration(n, pays="new") for n in (1, 2, 3)]
    for declarations in (
        [make_declaration(1), make_declaration(2)],
        updated_declarations,
    ):
        data_dir = tables(declarations=declarations, declaration_feed=feed)
        merged_df = merge.silver_declarations_upsert(
            spark, data_dir, lake=lake, batches=1
        )
    assert_same_rows(
        merged_df.select("id", "pays"), [(1, "amended"), (2, "new"), (3, "new")]
    )


def test_merge_rejects_zero_batches(spark, tables):
    with pytest.raises(ValueError, match="0 periods"):
        merge.current_prices_merge(spark, tables(web_prices=[make_price()]), batches=0)


def test_late_arriving_price_does_not_overwrite_newer_price(spark, tables, lake):
    newer_prices = [
        make_price(prix=90.0, modele=None),
        make_price(prix=90.0, modele="b"),
        make_price(prix=95.0),
    ]
    older_prices = [make_price(prix=50.0, date_scraping="2026-01-05")]
    for batch in (newer_prices, older_prices, older_prices):
        data_dir = tables(web_prices=batch)
        merged_df = merge.current_prices_merge(spark, data_dir, lake=lake, batches=1)
    expected_dates = datetime.date(2026, 1, 5), datetime.date(2026, 3, 2)
    assert_same_rows(
        merged_df.drop("url"),
        [(*expected_dates, Decimal("90.00"), "b", Decimal("50.00"))],
    )


@pytest.mark.parametrize("month", [datetime.date(2026, 1, 31), None])
def test_backfill_overwrites_only_target_month_partition(spark, tables, lake, month):
    def make_silver_df(origin: str):
        days = enumerate(("2026-01-15", "2026-02-15", "undated"))
        rows = [make_declaration(key, date_depot=day, pays=origin) for key, day in days]
        return read_typed(spark, tables(declarations=rows), DECLARATIONS)

    original_files = set(
        monthly.publish_by_month(make_silver_df("old"), lake).inputFiles()
    )
    monthly.backfill_month(make_silver_df("new"), lake, month)
    result_df = spark.table(lake.table(monthly.TABLE))
    backfilled_id = 0 if month else 2
    assert_same_rows(
        result_df.select("id", "pays"),
        [(n, "new" if n == backfilled_id else "old") for n in range(3)],
    )
    assert len(original_files & set(result_df.inputFiles())) == 2
