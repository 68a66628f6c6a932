"""Slow, simple reference implementations of the collection jobs, built on a full DOM tree."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pandas as pd

from quayside.datasets import SHOP_URL


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data.strip()


def cards_of(html: str | None) -> list[dict]:
    """Extract the raw fields of each product card on a well-formed page."""
    parser = _TreeParser()
    parser.feed(html or "")
    parser.close()
    parents = {child: parent for parent in parser.open[0].iter() for child in parent}

    def matches(element: Element, tag: str, css_class: str) -> bool:
        return element.tag == tag and css_class in element.get("class", "").split()

    def find_text(link: Element, css_class: str) -> str | None:
        return next(
            (
                "".join(e.itertext())
                for e in link.iter()
                if matches(e, "div", css_class)
            ),
            None,
        )

    return [
        {
            "href": link.get("href"),
            "brand_attr": link.get("data-ga4-item_brand"),
            "name_attr": link.get("data-ga4-item_name"),
            "name_text": find_text(link, "name"),
            "price_text": find_text(link, "prc"),
        }
        for link in parser.open[0].iter()
        if matches(link, "a", "core") and matches(parents[link], "article", "prd")
    ]


def amount_of(label: str | None) -> float | None:
    """Parse the amount from a price label, without rounding."""
    digits = re.sub(
        "DHS|MAD|DH|[\N{NO-BREAK SPACE} ,]", "", (label or "").upper()
    ).strip()
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d\d?)?", digits, re.ASCII)
    return float(digits) if is_number else None


def get_usable_pages(pages: list[dict]) -> pd.DataFrame:
    """Return the HTTP 200 pages before each run's first 403 or 429, in order, with their ``cards``."""
    crawl_log = pd.DataFrame(pages).sort_values(["run_id", "seq"])
    is_blocked = (
        crawl_log["http_status"].isin([403, 429]).groupby(crawl_log["run_id"]).cummax()
    )
    usable = crawl_log[~is_blocked & (crawl_log["http_status"] == 200)]
    return usable.assign(
        cards=usable["html"].map(cards_of), day=usable["fetched_at"].dt.date
    )


def extract_expected_offers(pages: list[dict]) -> pd.DataFrame:
    """Return each card on the usable pages with ``accepted``, ``kept`` and ``repeated`` flags."""
    cards = (
        get_usable_pages(pages)
        .explode("cards")
        .dropna(subset="cards")
        .reset_index(drop=True)
    )
    raw = pd.DataFrame(cards["cards"].tolist()).fillna("")
    name_attr = raw["name_attr"].str.strip()
    offers = cards[["run_id", "categorie", "day"]].assign(
        marque=raw["brand_attr"].str.strip(),
        modele=name_attr.where(name_attr != "", raw["name_text"]),
        prix=raw["price_text"].map(amount_of),
        href=raw["href"],
        url=raw["href"].str.replace("^(?!http)", SHOP_URL, regex=True),
    )
    is_valid = (
        (offers["href"] != "") & (offers["modele"] != "") & offers["prix"].notna()
    )
    within_cap = is_valid & (
        is_valid.groupby([offers["run_id"], offers["categorie"]]).cumsum() <= 20
    )
    offers = offers.assign(accepted=is_valid, kept=within_cap)
    return offers.assign(
        repeated=within_cap & offers.duplicated(["run_id", "url", "kept"])
    )
