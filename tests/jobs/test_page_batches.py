"""Tests that jobs process stored pages in small batches, using synthetic padded pages."""

from collections.abc import Iterator

import pytest

from quayside.jobs import JOBS
from quayside.operators import groups
from tests.compare import assert_same_rows
from tests.samples import (
    make_card,
    make_declaration,
    make_goods_line,
    make_page,
    make_rate,
    make_tariff,
)
from tests.usage import refusing_large_batches

N_PAGES = 80


@pytest.fixture
def heavy_crawl(spark, tables, monkeypatch) -> Iterator[str]:
    """Yield a data directory whose 8 MB of pages go to one task and exceed its batch size limit."""
    monkeypatch.setattr(groups, "SPLIT_BYTES", 0)
    padding = f"<!--{' ' * 100_000}-->"
    with refusing_large_batches(spark):
        yield tables(
            listing_pages=[
                make_page(1, n, make_card(f"/{n}.html") + padding)
                for n in range(N_PAGES)
            ],
            price_categories=[{"categorie": "Phones", "url": "/phones/"}],
            declarations=[make_declaration(1)],
            declared_goods=[make_goods_line(1, 1, "Acme Phone X1")],
            tariff_codes=[make_tariff()],
            fx_rates=[make_rate()],
        )


def test_platform_run_processes_pages_in_small_batches(spark, heavy_crawl):
    summary_df = JOBS["scheduled_platform_run"](spark, heavy_crawl)
    assert_same_rows(
        summary_df.filter("dataset = 'stg_market_prices'").select("n_rows"), [(20,)]
    )


def test_onboarding_processes_pages_in_small_batches(spark, heavy_crawl):
    assert_same_rows(
        JOBS["shop_onboarding_run"](spark, heavy_crawl).select("n_rows"), [(1,)] * 20
    )


def test_markup_health_processes_pages_in_small_batches(spark, heavy_crawl):
    health_df = JOBS["crawl_markup_health"](spark, heavy_crawl)
    assert_same_rows(health_df.select("n_pages", "n_cards"), [(N_PAGES, N_PAGES)])


def test_card_extraction_processes_pages_in_small_batches(spark, heavy_crawl):
    cards_df = JOBS["product_card_extract"](spark, heavy_crawl)
    assert_same_rows(
        cards_df.select("card_no", "href"), [(1, f"/{n}.html") for n in range(N_PAGES)]
    )


def test_run_report_processes_pages_in_small_batches(spark, heavy_crawl):
    report_df = JOBS["scrape_run_report"](spark, heavy_crawl)
    assert_same_rows(report_df.select("n_cards", "n_products"), [(N_PAGES, 20)])
