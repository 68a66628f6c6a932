"""Casting rules and data quality checks for the two business datasets, defined in one place.

In a declaration, columns ending in ``_initial(e)`` hold the values declared by the importer, and
their unsuffixed counterparts hold the values assessed by customs.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnan, isnull, trim

from quayside.functions.casts import to_date, to_price, to_value, to_weight, trim_upper
from quayside.operators.checks import Check
from quayside.operators.standardize import Dataset, DuplicateKey

# Default shop to scrape and the labels applied to its prices.
SHOP_URL = "https://www.bazar.example"
SHOP_NAME = "bazar.example"
PRICE_TYPE = "RETAIL_TTC"
HOME_CURRENCY = "MAD"

BUSINESS_RULES = {
    "date_depot": to_date,
    "valeur_initiale": to_value,
    "valeur": to_value,
    "poids": to_weight,
    "poids_initial": to_weight,
    "code_ngp": trim,
    "code_ngp_initial": trim,
    "pays": trim,
    "devise": trim,
}
BUSINESS_COLUMNS = tuple(BUSINESS_RULES)
AMOUNT_COLUMNS = ("valeur_initiale", "valeur", "poids", "poids_initial")

PRICE_RULES = {
    "marque": trim,
    "modele": trim,
    "prix": to_price,
    "devise": trim_upper,
    "type_prix": trim,
    "site_source": trim,
    "url": trim,
    "date_scraping": to_date,
    "categorie": trim,
}
PRICE_COLUMNS = tuple(PRICE_RULES)

DECLARATIONS = Dataset(
    name="declarations",
    rules={"id": lambda key: key.try_cast("bigint"), **BUSINESS_RULES},
    duplicate_key=DuplicateKey("duplicates", BUSINESS_COLUMNS),
    expected_rows=5000,
)


class Shop(NamedTuple):
    """A shop's base URL and the labels applied to its prices."""

    url: str = SHOP_URL
    name: str = SHOP_NAME
    price_type: str = PRICE_TYPE


def build_price_dataset(shop_url: str) -> Dataset:
    """Build the price dataset definition for the shop with base URL ``shop_url``."""
    return Dataset(
        name="web_prices",
        rules=PRICE_RULES,
        duplicate_key=DuplicateKey("duplicate_url", ("url",)),
        expected_rows=58,
        checks=(
            Check(
                "invalid_url",
                "url",
                lambda url: url.isNull() | ~url.startswith(shop_url),
            ),
            Check("invalid_price", "prix", lambda price: price.isNull() | (price <= 0)),
        ),
    )


WEB_PRICES = build_price_dataset(SHOP_URL)


def _is_null_or_nan(amount: Column) -> Column:
    return amount.isNull() | isnan(amount)


# Constraints on raw declarations: business columns must be non-null and amounts positive.
DECLARATION_CONSTRAINTS = (
    *(
        Check("not_null", name, _is_null_or_nan if name in AMOUNT_COLUMNS else isnull)
        for name in BUSINESS_COLUMNS
    ),
    *(Check("positive", name, lambda amount: amount <= 0) for name in AMOUNT_COLUMNS),
)
