"""Test jobs against hand-computed results, using rows that cover ties, window boundaries and nulls.

Each example returns its input tables and expected rows. Dates and decimals are written as strings.
"""

import datetime
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from quayside.jobs import JOBS
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.samples import (
    CSV_HEADER,
    at,
    make_csv_record,
    make_declaration,
    make_goods_line,
    make_message,
    make_price,
    make_price_file,
    make_rate,
    make_tariff,
    write_tables,
)

CODE, DAY = "01234567", "2026-03-02"
ORIGIN_TABLES = {"country_currencies": [{"pays": "Norland", "devise": "GBP"}]}

# Ten units at 100 MAD each and 10 MAD per EUR, so a value equals its valuation ratio in percent.
MARKET_TABLES = {
    "web_prices": [
        make_price(prix=90.0),
        make_price(prix=110.0),
        make_price(prix=5.0, devise="EUR"),
    ],
    "tariff_codes": [make_tariff()],
    "fx_rates": [make_rate()],
    "price_categories": [
        {"categorie": name, "url": "/"} for name in ("Phones", "Toys")
    ],
}

EXAMPLES = {}


def example(function):
    """Register a function as the example for the job with the same name."""
    EXAMPLES[function.__name__] = function
    return function


def make_declarations(*changes: dict) -> list[dict]:
    """Build one declaration per dict of overrides, with ids starting at 1."""
    return [
        make_declaration(key, **overrides)
        for key, overrides in enumerate(changes, start=1)
    ]


def worth(declared: float, assessed: float | None = None, **changes) -> dict:
    return {
        "valeur_initiale": float(declared),
        "valeur": float(assessed or declared),
        **changes,
    }


def make_price_observation(
    url: str | None, month_day: str, amount: float, **changes
) -> dict:
    return make_price(
        url=url, date_scraping=f"2026-{month_day}", prix=float(amount), **changes
    )


AMENDMENT_TABLES = {
    "declarations": make_declarations({}, {}),
    "declaration_feed": [
        make_message(12, 1, 5, valeur=130.0, pays="Sud"),
        make_message(11, 1, 5, valeur=100.004, pays=" Norland "),
        make_message(11, 1, 5, valeur=100.004, pays=" Norland "),
        make_message(10, 1, 9, valeur=1e15, pays="Sud"),
        make_message(13, 1, 7, poids=0.0),
        make_message(14, 3, 1),
    ],
}


@example
def declaration_correction_log():
    return AMENDMENT_TABLES, [
        (11, 1, "", "0.00"),
        (12, 1, "valeur,pays", "30.00"),
        (10, 1, "valeur", None),
    ]


@example
def declaration_history():
    def make_version(assessed: str | None, origin: str) -> tuple:
        return DAY, "100.00", assessed, "10.000", "10.000", CODE, CODE, origin, "EUR"

    return AMENDMENT_TABLES, [
        (1, None, None, str(at(5)), *make_version("100.00", "Norland")),
        (1, 11, str(at(5)), str(at(5)), *make_version("100.00", "Norland")),
        (1, 12, str(at(5)), str(at(9)), *make_version("130.00", "Sud")),
        (1, 10, str(at(9)), None, *make_version(None, "Sud")),
        (3, 14, str(at(1)), None, *make_version("100.00", "Norland")),
    ]


@example
def duplicate_declaration_groups():
    invalid_dates = {"date_depot": "soon"}, {"date_depot": "2026-02-30"}
    rows = make_declarations(
        {"pays": "norland"}, {}, worth(100.004), {"pays": " Norland"}, *invalid_dates
    )
    expected = [(2, 2, 3, 1), (3, 2, 3, 2), (4, 2, 3, 3), (5, 5, 2, 1), (6, 5, 2, 2)]
    return {"declarations": rows}, expected


@example
def silver_typing_losses():
    rows = make_declarations(
        {"date_depot": " 2026-3-2"},
        worth(0.004, 1e10),
        {"poids": 0.0005},
        {"poids": 1e9},
    )
    return {"declarations": rows}, [
        (1, "date_depot", "malformed_date", " 2026-3-2", None),
        (2, "valeur_initiale", "rounded_to_zero", None, 0.004),
        (2, "valeur", "overflow", None, 1e10),
        (4, "poids", "overflow", None, 1e9),
    ]


@example
def assert_positive_declared_value():
    rows = make_declarations(worth(0.004), worth(0.005), worth(1e10))
    return {"declarations": rows}, [
        (1, 0.004, "0.00", "not_positive"),
        (3, 1e10, None, "missing"),
    ]


@example
def source_schema_tests():
    tables = {
        "declarations": make_declarations(
            {"code_ngp": f" {CODE} "}, {"code_ngp": "123", "devise": "eur"}
        ),
        "declared_goods": [
            make_goods_line(1, 1, ""),
            make_goods_line(2, None, ""),
            make_goods_line(3, 9, ""),
        ],
        "web_prices": [
            make_price(),
            make_price(categorie=None),
            *[make_price(url=None, type_prix="x")] * 3,
        ],
    }
    return MARKET_TABLES | ORIGIN_TABLES | tables, [
        ("code_format", 2, 1, False),
        ("code_known", 2, 1, False),
        ("initial_code_known", 2, 0, True),
        ("pays_known", 2, 0, True),
        ("devise_quoted", 2, 1, False),
        ("goods_declaration_known", 3, 2, False),
        ("categorie_known", 5, 1, False),
        ("type_prix_accepted", 5, 3, False),
        ("url_day_unique", 5, 2, False),
    ]


@example
def currency_coherence():
    rows = make_declarations(
        *({"devise": code} for code in ("GBP", " GBP", "USD", "eur")), {"pays": ""}
    )
    return ORIGIN_TABLES | {"declarations": rows}, [
        ("Norland", "GBP", "GBP", "USUAL", 2, 0.5),
        ("Norland", "USD", "GBP", "ALTERNATE", 1, 0.25),
        ("Norland", "eur", "GBP", "INCOHERENT", 1, 0.25),
        ("", "EUR", None, "UNKNOWN_COUNTRY", 1, 1.0),
    ]


@example
def price_file_audit():
    csv_lines = CSV_HEADER, make_csv_record('"two,\nlines"'), "", "ragged"
    reordered_header = ",".join(reversed(CSV_HEADER.split(",")))
    files = [
        make_price_file(2, *csv_lines),
        make_price_file(1, *csv_lines),
        make_price_file(3),
        make_price_file(4),
    ]
    files += [
        make_price_file(5, reordered_header),
        make_price_file(6, "a,b", "1,2", make_csv_record()),
    ]
    return {"price_files": files}, [
        (1, "OK", 2, 1, None),
        (2, "OK", 2, 1, 1),
        (3, "EMPTY", 0, 0, None),
        (4, "EMPTY", 0, 0, None),
        (5, "REORDERED", 0, 0, None),
        (6, "BAD_HEADER", 2, 1, None),
    ]


@example
def invoice_reconciliation():
    amounts = [
        (1, 60.0),
        (1, 41.0),
        (2, 100.0),
        (2, 100.0),
        (3, 101.01),
        (4, 98.99),
        (5, None),
    ]
    goods = [
        make_goods_line(n, key, "x", montant=amount)
        for n, (key, amount) in enumerate(amounts)
    ]
    return {"declarations": make_declarations(*[{}] * 6), "declared_goods": goods}, [
        (1, 2, 0, "101.00", "100.00", "AGREES"),
        (2, 2, 1, "200.00", "100.00", "KEYED_TWICE"),
        (3, 1, 0, "101.01", "100.00", "LINES_ABOVE"),
        (4, 1, 0, "98.99", "100.00", "LINES_BELOW"),
        (5, 1, 0, None, "100.00", "UNREADABLE"),
    ]


@example
def match_threshold_backtest():
    labelled_texts = [
        ("X1, acme", True),
        ("acme", False),
        (None, True),
        ("acme x1", None),
    ]
    reviews = [
        {
            "designation": text,
            "marque": "Acme",
            "modele": "X1",
            "same_product": is_match,
        }
        for text, is_match in labelled_texts
    ]
    low_threshold_rows = [(percent, 2, 1, 0.5, 0.5) for percent in range(10, 51, 10)]
    return {"match_reviews": reviews}, low_threshold_rows + [
        (p, 1, 1, 1.0, 0.5) for p in range(60, 101, 10)
    ]


@example
def reference_prices():
    rows = [
        make_price_observation("a", "01-05", 10),
        make_price_observation("a", "01-05", 10),
        make_price_observation(None, "02-02", 15),
    ]
    rows += [
        make_price_observation("b", "13-01", 90, modele="PHONE-x1"),
        make_price_observation("c", "09-09", 1, devise="EUR"),
    ]
    rows += [make_price_observation("d", "01-05", 7, modele="!")]
    return {"web_prices": rows}, [
        ("acmephonex1", 4, 2, 12.5, "10.00", "90.00", "2026-02-02")
    ]


@example
def listing_price_outliers():
    rows = [
        make_price_observation("a", "01-05", amount)
        for amount in (9.99, 10, 30, 30, 30, 90, 90.01, 90.01)
    ]
    rows += [
        make_price_observation("b", "01-05", amount, modele="Rare")
        for amount in (1, 1, 1, 999)
    ]
    outliers = [("9.99", "LOW"), ("90.01", "HIGH"), ("90.01", "HIGH")]
    return {"web_prices": rows}, [
        ("acmephonex1", "a", "2026-01-05", p, 30.0, d) for p, d in outliers
    ]


@example
def category_price_index():
    rows = [
        make_price_observation("a", "01-01", 5),
        make_price_observation("a", "01-31", 15),
        make_price_observation("b", "01-09", 10),
    ]
    rows += [
        make_price_observation("a", "02-01", 80),
        make_price_observation("b", "02-09", 5),
        make_price_observation("c", "02-09", 999),
    ]
    rows += [
        make_price_observation("a", "04-01", 1),
        make_price_observation("a", "05-01", 3),
    ]
    return {"web_prices": rows}, [
        ("Phones", "2026-01-01", 2, 0, 1.0, 100.0),
        ("Phones", "2026-02-01", 3, 2, 2.0, 200.0),
        ("Phones", "2026-04-01", 1, 0, 1.0, 200.0),
        ("Phones", "2026-05-01", 1, 1, 3.0, 600.0),
    ]


PRICE_HISTORY_TABLES = {
    "web_prices": [
        *(
            make_price_observation("a", day, 10)
            for day in ("01-05", "01-05", "01-19", "02-02")
        ),
        *(make_price_observation("a", "01-26", amount) for amount in (12, 99)),
        make_price_observation("b", "01-12", 7),
    ]
}


@example
def price_history_intervals():
    return PRICE_HISTORY_TABLES, [
        ("a", "2026-01-05", "2026-01-26", "10.00", 2),
        ("a", "2026-01-26", "2026-02-02", "12.00", 1),
        ("a", "2026-02-02", None, "10.00", 1),
        ("b", "2026-01-12", None, "7.00", 1),
    ]


@example
def price_snapshot_changes():
    return PRICE_HISTORY_TABLES, [
        ("2026-01-12", "a", "2026-01-05", "REMOVED", "10.00", None),
        ("2026-01-12", "b", "2026-01-05", "ADDED", None, "7.00"),
        ("2026-01-19", "a", "2026-01-12", "ADDED", None, "10.00"),
        ("2026-01-19", "b", "2026-01-12", "REMOVED", "7.00", None),
        ("2026-01-26", "a", "2026-01-19", "REPRICED", "10.00", "12.00"),
        ("2026-02-02", "a", "2026-01-26", "REPRICED", "12.00", "10.00"),
    ]


@example
def brand_spellings():
    brands = ["acme", " acme", "ACME", "A-cme", "A-cme", "Acmé", "?", None]
    return {"web_prices": [make_price(marque=brand) for brand in brands]}, [
        ("acme", "acme", "A-cme", 2),
        ("ACME", "acme", "A-cme", 1),
        ("A-cme", "acme", "A-cme", 2),
        ("Acmé", "acmé", "Acmé", 1),
    ]


VALUED = MARKET_TABLES | {
    "declarations": make_declarations(
        worth(50, 75),
        worth(80),
        worth(120, 130),
        worth(200),
        worth(1, 2, date_depot="soon"),
        worth(7, code_ngp=""),
    )
}


@example
def mart_risk_by_hs_code():
    unknown_code_row = ("", None, 1, 0, 0, 0, None, None, 0)
    return VALUED, [(CODE, "telecom", 5, 1, 2, 1, 0.25, 1.0, 3), unknown_code_row]


@example
def mart_daily_kpis():
    return VALUED, [
        (DAY, 5, 1, 2, 1, 1, 4570.0, 4920.0, 1),
        (None, 1, 0, 0, 0, 1, 0.0, 0.0, 0),
    ]


@example
def valuation_threshold_backtest():
    one_flagged = [(percent, 1, 1, 1.0, 0.5) for percent in range(55, 81, 5)]
    two_flagged = [(percent, 2, 1, 0.5, 0.5) for percent in range(85, 101, 5)]
    return VALUED, [(50, 0, 0, None, 0.0), *one_flagged, *two_flagged]


@example
def undervaluation_gap():
    rows = make_declarations(
        worth(50, 75), worth(75, 500), worth(60, 10), worth(4, 100), worth(80, 100)
    )
    expected = [("2026-03-01", "telecom", "Norland", 4, 1, 1150.0, 500.0, 500 / 1150)]
    return MARKET_TABLES | {"declarations": rows}, expected


@example
def point_in_time_valuation():
    prices = [
        make_price_observation("a", "02-02", 1),
        make_price_observation("a", "02-03", 40),
        make_price_observation("a", "03-02", 60),
    ]
    prices += [make_price_observation("a", "03-03", 500)]
    days = DAY, "2026-03-30", "2026-03-31", "2026-02-01", "soon"
    rows = make_declarations(*({"date_depot": day} for day in days))
    unvalued = [(key, 0, None, None, None) for key in (3, 4, 5)]
    expected = [(1, 2, 50.0, 2.0, "MAJORE"), (2, 1, 500.0, 0.2, "MINORE"), *unvalued]
    return MARKET_TABLES | {"declarations": rows, "web_prices": prices}, expected


@example
def market_reference_coverage():
    codes = [
        make_tariff(),
        make_tariff("1", categorie=None, unit_kg=None),
        make_tariff("2", unit_kg=0.0),
    ]
    codes += [make_tariff("3", categorie="Toys")]
    rows = make_declarations(
        *(
            {"code_ngp": code, "date_depot": "soon"}
            for code in ("8", "9", "1", "2", "3", CODE)
        ),
        worth(0.001, devise="USD"),
        worth(0.001),
        {},
        {"devise": "eur"},
    )
    reasons = "NO_CATEGORY NO_UNIT_WEIGHT NO_PRICES BAD_DATE NO_RATE BAD_AMOUNT".split()
    expected = [("telecom", reason, 1, 1) for reason in reasons]
    expected += [(None, "UNKNOWN_CODE", 2, 2), ("telecom", "VALUED", 2, 1)]
    return MARKET_TABLES | {"declarations": rows, "tariff_codes": codes}, expected


@example
def stale_rate_exposure():
    rows = make_declarations(
        *({"date_depot": f"2026-03-{day:02}"} for day in (4, 5, 9, 10, 14))
    )
    return {
        "declarations": rows,
        "fx_rates": [make_rate("2026-03-01"), make_rate("2026-03-10", mad=11.0)],
    }, [
        ("EUR", "2026-03-01", 10.0, 8, 2, 2000.0, 200.0),
        ("EUR", "2026-03-10", 11.0, 4, 1, 1100.0, None),
    ]


@example
def tariff_category_evidence():
    texts = [(1, "Acme robot"), (1, "robot ACME"), (1, "Acme phone X1"), (1, "cables")]
    texts += [(2, "Acme robot"), (2, "Acme phone X1"), (None, "Acme robot")]
    tables = {
        "declarations": make_declarations({}, {"code_ngp": "9"}),
        "declared_goods": [make_goods_line(n, *line) for n, line in enumerate(texts)],
        "web_prices": [make_price(), make_price(modele="Robot", categorie="Toys")],
    }
    return MARKET_TABLES | tables, [
        (CODE, "Phones", "Toys", 3, 2 / 3),
        ("9", None, "Phones", 2, 0.5),
    ]


@example
def unit_weight_evidence():
    quantities = [(1, 4), (1, 6), (2, 2), (3, 1), (3, None), (4, 0)]
    goods = [
        make_goods_line(n, key, "x", quantite=count)
        for n, (key, count) in enumerate(quantities)
    ]
    tables = {"declarations": make_declarations(*[{}] * 4), "declared_goods": goods}
    return MARKET_TABLES | tables, [(CODE, 2, 2.0, 3.0, 4.0, 1.0)]


@example
def assessment_cube():
    rows = make_declarations(
        worth(1, 2, poids=10.2), worth(2, 1, poids=10.201, code_ngp="9", date_depot="")
    )
    raised = (1, 1, 0, 0, 0)
    lowered = (1, 0, 1, 1, 1)
    totals = (2, 1, 1, 1, 1)
    expected = []
    for origin_bit, origin in enumerate(("Norland", None)):
        group_keys = {0: (2026, "telecom"), 2: (2026, None), 4: (None, "telecom")}
        expected += [
            (grouping_id + origin_bit, *keys, origin, *raised)
            for grouping_id, keys in group_keys.items()
        ]
        expected += [
            (grouping_id + origin_bit, None, None, origin, *lowered)
            for grouping_id in group_keys
        ]
        expected += [(6 + origin_bit, None, None, origin, *totals)]
    return MARKET_TABLES | {"declarations": rows}, expected


@example
def reclassification_flows():
    rows = make_declarations(
        {}, worth(1, 2, code_ngp="9"), *({"code_ngp": code} for code in "921")
    )
    codes = [make_tariff(), make_tariff("1"), make_tariff("2", famille="toys")]
    return {"declarations": rows, "tariff_codes": codes}, [
        (CODE, "9", 2, 0.4, 1, None, 1),
        (CODE, "1", 1, 0.2, 0, True, 2),
        (CODE, "2", 1, 0.2, 0, False, 3),
    ]


@example
def top_revaluations():
    rows = make_declarations(
        *[worth(1, 2)] * 10, worth(1, 9), worth(9, 1), worth(1, 99, date_depot="soon")
    )
    ranked = enumerate(
        [(11, "8.00"), *((key, "1.00") for key in range(1, 10))], start=1
    )
    expected = [
        ("2026-03-01", "EUR", rank, key, CODE, "Norland", uplift)
        for rank, (key, uplift) in ranked
    ]
    return {"declarations": rows}, expected


@example
def monthly_trade_growth():
    values = {
        "2025-01-31": 10,
        "2025-12-01": 5,
        "2026-01-01": 30,
        "2026-02-01": 1,
        "2024-12-31": 9,
    }
    rows = make_declarations(
        *(worth(value, date_depot=day) for day, value in values.items())
    )
    return MARKET_TABLES | {"declarations": rows}, [
        ("telecom", "2025-01-01", 1, 100.0, 100.0, None),
        *(
            ("telecom", f"2025-{month:02}-01", 0, 0.0, 100.0, None)
            for month in range(2, 12)
        ),
        ("telecom", "2025-12-01", 1, 50.0, 150.0, None),
        ("telecom", "2026-01-01", 1, 300.0, 300.0, 3.0),
        ("telecom", "2026-02-01", 1, 10.0, 310.0, None),
    ]


@example
def daily_volume_anomalies():
    counts = [16, 16, 16, 16, 15, *[0] * 51, 5, 4, 1, 0, 99]
    days = [
        str(datetime.date(2026, 1, 1) + datetime.timedelta(n))
        for n in range(len(counts))
    ]
    rows = make_declarations(
        *({"date_depot": day} for day, n in zip(days, counts) for _ in range(n))
    )
    classified = [
        (2.0, "SPIKE"),
        (2.0, "NONE"),
        (2.0, "NONE"),
        (2.0, "DROP"),
        (15 / 8, None),
    ]
    daily_rows = zip(days, counts, [(None, None)] * 56 + classified)
    return ORIGIN_TABLES | {"declarations": rows}, [
        ("Norland", day, n, *rest) for day, n, rest in daily_rows
    ]


@example
def origin_mix_shift():
    origins_by_year = {
        2024: "A" * 29,
        2025: "A" * 30,
        2026: "A" * 20 + "B" * 10 + "C" * 10,
    }
    rows = make_declarations(
        *(
            {"date_depot": f"{y}-06-01", "pays": p}
            for y in origins_by_year
            for p in origins_by_year[y]
        )
    )
    return {"declarations": rows}, [(CODE, 2026, 40, 30, 0.5, "B")]


@example
def approx_heavy_lanes():
    rows = make_declarations(
        *[{}] * 1495, {"devise": "eur "}, *[{"pays": ""}] * 3, {"pays": "Rare"}
    )
    expected = [(CODE, "Norland", "EUR", 1496, 1500), (CODE, "", "EUR", 3, 1500)]
    return {"declarations": rows}, expected


@example
def unit_value_outliers():
    values = [69, 71, *[100] * 8, 110, *[120] * 8, 149, 151]
    undersized_group = [worth(value, devise="USD") for value in [*[1] * 18, 999]]
    return {
        "declarations": make_declarations(*map(worth, values), *undersized_group)
    }, [
        (1, CODE, "EUR", 6.9, 10.0, 12.0, "LOW"),
        (21, CODE, "EUR", 15.1, 10.0, 12.0, "HIGH"),
    ]


@example
def trailing_unit_value_benchmark():
    values = [
        ("01-01", 100),
        ("01-01", 300),
        ("04-01", 50),
        ("04-02", 100),
        ("00-00", 100),
    ]
    rows = make_declarations(
        *(worth(value, date_depot=f"2026-{day}") for day, value in values)
    )
    no_benchmark_rows = [(key, 0, None, None) for key in (1, 2, 5)]
    return {"declarations": rows}, [
        *no_benchmark_rows,
        (3, 2, 20.0, 0.25),
        (4, 1, 5.0, 2.0),
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since one small job leaves most cores idle."""

    def normalize_value(value):
        return str(value) if isinstance(value, datetime.date | Decimal) else value

    def run_example(name: str, data_dir) -> None:
        tables, expected = EXAMPLES[name]()
        result = JOBS[name](spark.newSession(), write_tables(data_dir, tables))
        assert_same_rows(
            [map(normalize_value, row) for row in to_sorted_tuples(result)], expected
        )

    selected = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(comparisons, name):
    comparisons[name].result()
