import datetime
from collections import Counter

import pytest

from quayside.errors import EmptyResultError
from quayside.plans.collection.export import export_path, price_csv_export
from quayside.plans.collection.pages import price_text_parse, product_card_extract
from quayside.plans.collection.scrape import (
    crawl_markup_health,
    scrape_price_rows,
    scrape_run_report,
)
from tests import by_hand
from tests.compare import assert_same_rows
from tests.samples import make_card, make_page, make_price, read_rows


@pytest.fixture(scope="module")
def pages(medium_dir):
    return read_rows(medium_dir, "listing_pages")


@pytest.fixture(scope="module")
def cards(pages):
    successful_pages = [page for page in pages if page["http_status"] == 200]
    return [
        (page["page_id"], position, *card.values())
        for page in successful_pages
        for position, card in enumerate(by_hand.cards_of(page["html"]), start=1)
    ]


@pytest.fixture(scope="module")
def offers(pages):
    return by_hand.extract_expected_offers(pages)


def matches_to_cent(actual: float | None, expected: float | None) -> bool:
    return actual == expected or (
        abs(actual - expected) < 0.0051 and actual == round(actual, 2)
    )


def test_extracted_cards_match_reference_parser(spark, medium_dir, cards):
    assert_same_rows(product_card_extract(spark, medium_dir), cards)


def test_price_labels_are_counted_and_parsed(spark, medium_dir, cards):
    parsed = price_text_parse(spark, medium_dir).collect()
    label_counts = Counter(label for *_, label in cards if label is not None)
    assert {row.price_text: row.n_cards for row in parsed} == label_counts
    assert all(
        matches_to_cent(row.prix, by_hand.amount_of(row.price_text)) for row in parsed
    )


def test_price_rows_match_reference_implementation(spark, medium_dir, offers):
    actual = scrape_price_rows(spark, medium_dir)
    expected = offers[offers["kept"] & ~offers["repeated"]].astype({"day": str})
    assert_same_rows(
        actual.select(
            "run_id", "url", "marque", "modele", "date_scraping", "categorie"
        ),
        expected[["run_id", "url", "marque", "modele", "day", "categorie"]]
        .to_numpy()
        .tolist(),
    )
    amounts = expected.set_index(["run_id", "url"])["prix"].to_dict()
    assert all(
        matches_to_cent(row.prix, amounts[row.run_id, row.url])
        for row in actual.collect()
    )


def test_run_report_matches_reference_implementation(spark, medium_dir, pages, offers):
    blocked_runs = {
        page["run_id"] for page in pages if page["http_status"] in (403, 429)
    }
    expected = []
    for run_id in {page["run_id"] for page in pages}:
        for category in (
            row["categorie"] for row in read_rows(medium_dir, "price_categories")
        ):
            group = offers[
                (offers["run_id"] == run_id) & (offers["categorie"] == category)
            ]
            n_accepted, n_within_cap, n_duplicates = (
                group[["accepted", "kept", "repeated"]].sum().tolist()
            )
            counts = len(group), n_accepted, n_within_cap - n_duplicates, n_duplicates
            expected.append((run_id, category, *counts, run_id in blocked_runs))
    assert_same_rows(scrape_run_report(spark, medium_dir), expected)


def test_category_cap_counts_duplicates_but_not_invalid_cards(
    spark, tables, lake, logged
):
    invalid_cards = (
        make_card("")
        + make_card("/nameless", name=" ")
        + make_card("/range", label="1 - 2 Dhs")
    )
    crawl = [
        make_page(
            1,
            1,
            invalid_cards
            + make_card("/a")
            + make_card("/a")
            + make_card("/over-the-cap"),
        ),
        make_page(1, 2, make_card("/not-found"), categorie="Tablets", http_status=404),
        make_page(
            1,
            3,
            make_card("/a") + make_card("/free", label="0 DH"),
            categorie="Tablets",
        ),
        make_page(1, 4, make_card("/blocked"), categorie="Cameras", http_status=429),
        make_page(1, 5, make_card("/too-late"), categorie="Cameras"),
        make_page(2, 9, make_card("/a")),
    ]
    data_dir = tables(listing_pages=crawl)
    rows = scrape_price_rows(spark, data_dir, lake=lake, max_per_category=2).collect()
    assert_same_rows(
        [
            (row.run_id, row.categorie, row.url.rpartition("/")[2], row.prix)
            for row in rows
        ],
        [
            (1, "Phones", "a", 1299.0),
            (1, "Tablets", "free", 0.0),
            (2, "Phones", "a", 1299.0),
        ],
    )
    assert "all categories: wrote 3 prices, skipped 2 duplicates" in logged.text
    category_counts = spark.read.parquet(lake.path("reports", "prices_per_category"))
    assert_same_rows(category_counts, [("Phones", 2, 1), ("Tablets", 1, 1)])


def test_daily_health_metrics_detect_markup_changes(spark, tables):
    next_day = datetime.datetime(2026, 10, 2, tzinfo=datetime.UTC)
    crawl = [
        make_page(1, 1, make_card("/a") + make_card("") + make_card("/b", name="")),
        make_page(1, 2, None, http_status=None),
        make_page(2, 1, make_card("/a").replace("prc", "price"), fetched_at=next_day),
        make_page(2, 2, make_card("/a").replace("prd", "product"), fetched_at=next_day),
    ]
    assert_same_rows(
        crawl_markup_health(spark, tables(listing_pages=crawl)),
        [
            (datetime.date(2026, 10, 1), 1, 0, 3, 1, 1, 0),
            (next_day.date(), 2, 1, 1, 0, 0, 1),
        ],
    )


def test_export_overwrites_only_previous_export_and_rejects_empty_results(
    spark, tables, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's file")
    for title in ("old", "new"):
        price_csv_export(
            spark,
            tables(web_prices=[make_price(modele=title)]),
            output_dir=str(tmp_path),
        )
    with pytest.raises(EmptyResultError):
        price_csv_export(spark, tables(web_prices=[]), output_dir=str(tmp_path))
    with pytest.raises(EmptyResultError):
        scrape_price_rows(
            spark, tables(listing_pages=[make_page(1, 1, "")]), output_dir=str(tmp_path)
        )

    exported = spark.read.csv(export_path(str(tmp_path)), header=True)
    assert_same_rows(exported.select("modele"), [("new",)])
    assert (tmp_path / "notes.txt").exists()
