"""Parse prices and URLs scraped from shop pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, replace, upper, when

from quayside.functions.casts import to_number
from quayside.functions.text import strip

# The shop's dirham symbols and thousands separators, removed in this order. A comma is always
# treated as a thousands separator, so '8999,00 DH' parses as 899900.
DIRHAM_SYMBOLS = ("DHS", "MAD", "DH")
THOUSANDS_SEPARATORS = ("\N{NO-BREAK SPACE}", " ", ",")


def parse_price_amount(price_text: Column) -> Column:
    """Parse the amount from text like '2,099.00 Dhs', rounded to cents, or null if invalid."""
    digits = upper(price_text)
    for symbol in DIRHAM_SYMBOLS + THOUSANDS_SEPARATORS:
        digits = replace(digits, lit(symbol))
    return F.round(to_number(strip(digits)), 2)


def parse_price_currency(price_text: Column) -> Column:
    """Return 'MAD' if the text has a dirham symbol, even with an invalid amount, else null."""
    return when(upper(price_text).rlike("|".join(DIRHAM_SYMBOLS)), "MAD")


def to_absolute_url(href: Column, base_url: str) -> Column:
    """Prefix ``href`` with ``base_url`` unless it already starts with 'http'."""
    return when(href.startswith("http"), href).otherwise(concat(lit(base_url), href))
