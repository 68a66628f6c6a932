"""Edge-case tests for the column expressions."""

import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from quayside.functions import casts, listings, text
from quayside.session import overriding
from quayside.sources.tables import from_records


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Return a helper that asserts each input's expected output, with ANSI mode on and off."""

    def assert_outputs(func, data_type: str, cases: dict) -> None:
        input_df = from_records(spark, [(value,) for value in cases], f"x {data_type}")
        with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
            results = [row[0] for row in input_df.select(func(col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_to_date_accepts_only_valid_iso_dates(check):
    malformed = [
        "2025-1-5",
        "2025-02-29",
        "2025-01-05 10:00",
        "\t2025-01-05",
        "2025-01-05\n",
    ]
    cases = dict.fromkeys([*malformed, "2025", "20250105", "+2025-01-05", "", None])
    check(
        casts.to_date, "string", cases | {" 2024-02-29  ": datetime.date(2024, 2, 29)}
    )


def test_amounts_round_half_up_from_shortest_decimal_representation(check):
    rounding_cases = {
        1.005: "1.01",
        2.675: "2.68",
        -0.125: "-0.13",
        0.004: "0.00",
        0.005: "0.01",
    }
    null_cases = dict.fromkeys([9999999999.995, 1e300, math.inf, math.nan, None])
    check(
        casts.to_value,
        "double",
        {raw: Decimal(expected) for raw, expected in rounding_cases.items()}
        | null_cases,
    )
    check(casts.to_weight, "double", {1.0005: Decimal("1.001"), 1e9: None})
    check(casts.to_price, "double", {99999999.99: Decimal("99999999.99"), 1e8: None})


def test_to_number_accepts_only_finite_decimal_strings(check):
    invalid_inputs = [
        "5D",
        "5f",
        "1,299.00",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1_000",
        "٣",
        ".",
        "",
    ]
    valid_cases = {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0, "007": 7.0}
    check(casts.to_number, "string", dict.fromkeys(invalid_inputs) | valid_cases)


def test_positive_rejects_nan_although_spark_orders_it_above_zero(check):
    check(
        casts.positive,
        "double",
        dict.fromkeys([math.nan, math.inf, 0.0, -1.0]) | {2.0: 2.0},
    )


def test_parses_amount_and_currency_from_price_labels(check):
    cases = {
        "2,099.00 Dhs": (2099.0, "MAD"),
        "8 999 DH": (8999.0, "MAD"),
        "8999.00 MAD": (8999.0, "MAD"),
        "8\N{NO-BREAK SPACE}999 dh": (8999.0, "MAD"),
        "8\N{NARROW NO-BREAK SPACE}999 DH": (None, "MAD"),
        "\t9\N{NARROW NO-BREAK SPACE}DH": (9.0, "MAD"),
        "8999,00 DH": (899900.0, "MAD"),
        "1.0 - 2.0 Dhs": (None, "MAD"),
        "-3.456": (-3.46, None),
        "12 EUR": (None, None),
        "5D": (None, None),
        "": (None, None),
        None: (None, None),
    }
    check(
        lambda label: struct(
            listings.parse_price_amount(label), listings.parse_price_currency(label)
        ),
        "string",
        cases,
    )


def test_to_absolute_url_prepends_base_unless_href_starts_with_http(check):
    cases = {
        "/a": "shop/a",
        "http://b": "http://b",
        "HTTP://b": "shopHTTP://b",
        None: None,
    }
    check(lambda href: listings.to_absolute_url(href, "shop"), "string", cases)


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    padded = "\N{NO-BREAK SPACE}\t a \t b\n\N{EM SPACE}"
    check(text.strip, "string", {padded: "a \t b", " \n": "", None: None})


def test_match_key_keeps_unicode_letters_and_digits(check):
    cases = {
        ' Télé-55" 🙂': "télé55",
        "هاتف 5G": "هاتف5g",
        "--": None,
        "": None,
        None: None,
    }
    check(text.match_key, "string", cases)


def test_product_key_is_null_without_valid_title(check):
    check(
        lambda title: text.product_key(lit("Ac.me"), title), "string", {"X 1": "acmex1"}
    )
    check(
        lambda title: text.product_key(lit("Acme"), title),
        "string",
        {"?": None, None: None},
    )


def test_token_set_ignores_order_case_and_duplicates(check):
    check(
        text.token_set,
        "string",
        {"b, A-é a": "a b é", "É/B/a": "a b é", "!": "", None: ""},
    )


def test_utc_day_ignores_session_time_zone(spark, check):
    end_of_day = datetime.datetime(2026, 3, 1, 23, 59, 59, tzinfo=datetime.UTC)
    with overriding(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(casts.utc_day, "timestamp", {end_of_day: end_of_day.date()})
