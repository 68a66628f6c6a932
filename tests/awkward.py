"""Builds a test dataset with edge cases and skewed keys. The corrupted rows are synthetic."""

import itertools
import math
from pathlib import Path

from quayside.sources.tables import SCHEMAS
from tests.samples import (
    CSV_HEADER,
    at,
    make_csv_record,
    make_price_file,
    read_rows,
    write_tables,
)

EDGE_CASE_DATES = [
    "2025-1-5",
    "2025-02-30",
    "2025-01-05 10:00",
    " 2025-06-02 ",
    "\t2025-06-02",
    "",
]
EDGE_CASE_DATES += ["2025-06-02\n", "2024-02-29", "2027-05-01", "٢٠٢٥-٠٦-٠٢"]
EDGE_CASE_AMOUNTS = [
    0.0004,
    0.004,
    0.005,
    1.005,
    2.675,
    99999999.995,
    9999999999.99,
    1e12,
    math.inf,
]
EDGE_CASE_TEXTS = ["", "   ", " eur ", "\tEUR", "\N{NO-BREAK SPACE}", "Côte d'Or", "🙂"]
EDGE_CASE_TEXTS += ['a,"b"\r\nc\\', "x y " * 3000]
INVALID_AMOUNTS = [None, math.nan, 0.0, -0.0, -1.0, -math.inf]
FIRST_KEY = 10**12


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy a dataset, adding edge cases to every column and hot keys with a third of the rows."""
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    amount_cols = ("valeur_initiale", "valeur", "poids", "poids_initial")
    text_cols = ("code_ngp", "code_ngp_initial", "pays", "devise")

    declarations = tables["declarations"]
    hot_id = declarations[500]["id"]
    edge_cases = (
        {"date_depot": EDGE_CASE_DATES}
        | dict.fromkeys(amount_cols, EDGE_CASE_AMOUNTS)
        | dict.fromkeys(text_cols, EDGE_CASE_TEXTS)
    )
    duplicates = [declarations[500]] * (len(declarations) // 2)
    declarations += _assign_new_keys(
        _make_edge_case_rows(declarations, edge_cases) + duplicates, "id"
    )

    feed = tables["declaration_feed"]
    edge_cases = {name: [None, *values] for name, values in edge_cases.items()}
    edge_cases |= dict.fromkeys(amount_cols, EDGE_CASE_AMOUNTS + INVALID_AMOUNTS)
    feed += _assign_new_keys(
        _make_edge_case_rows(feed, edge_cases) + _make_skewed_rows(feed, id=hot_id),
        "message_id",
    )
    feed += [feed[7]] * (len(feed) // 2)

    goods = tables["declared_goods"]
    edge_cases = {
        "id": [None, -1],
        "designation": [None, *EDGE_CASE_TEXTS],
        "quantite": [None, 0, -1],
        "montant": EDGE_CASE_AMOUNTS + INVALID_AMOUNTS,
    }
    goods += _assign_new_keys(
        _make_edge_case_rows(goods, edge_cases) + _make_skewed_rows(goods, id=hot_id),
        "line_id",
    )

    prices = tables["web_prices"]
    edge_cases = dict.fromkeys(prices[0], [None, *EDGE_CASE_TEXTS])
    edge_cases |= {
        "prix": EDGE_CASE_AMOUNTS + INVALID_AMOUNTS,
        "date_scraping": [None, *EDGE_CASE_DATES],
    }
    prices += _make_edge_case_rows(prices, edge_cases) + _make_skewed_rows(
        prices, url="/hot", marque="Hot", modele="Item 1"
    )

    files = tables["price_files"]
    edge_case_files = [
        make_price_file(0),
        make_price_file(
            0, "", CSV_HEADER, "", make_csv_record('"55"" TV,\r\n4K\\"', " 1e3 "), ","
        ),
        make_price_file(
            0,
            CSV_HEADER,
            make_csv_record("NA", "5D"),
            make_csv_record("a,b"),
            make_csv_record('""', ""),
        ),
        make_price_file(0, CSV_HEADER.upper(), make_csv_record()),
        make_price_file(0, ",".join(sorted(CSV_HEADER.split(","))), make_csv_record()),
        {"landed_at": at(0), "csv_text": None},
    ]
    files += _assign_new_keys(
        edge_case_files
        + _make_skewed_rows(files, csv_text=edge_case_files[2]["csv_text"]),
        "file_id",
    )
    return write_tables(output_dir, tables)


def _make_edge_case_rows(rows: list[dict], edge_cases: dict[str, list]) -> list[dict]:
    """Return copies of sampled rows, each with one column set to an edge-case value."""
    overrides = [
        {name: value} for name, values in edge_cases.items() for value in values
    ]
    return [
        row | override
        for row, override in zip(itertools.cycle(rows[::17]), overrides * 2)
    ]


def _make_skewed_rows(rows: list[dict], **overrides) -> list[dict]:
    return [row | overrides for row in rows[::2]]


def _assign_new_keys(rows: list[dict], key: str) -> list[dict]:
    return [row | {key: FIRST_KEY + offset} for offset, row in enumerate(rows)]
