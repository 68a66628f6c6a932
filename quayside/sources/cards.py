"""Extract product cards from stored listing pages.

A card is an ``a.core`` element directly inside an ``article.prd``. Distinguishing direct children
from other descendants requires a stack of open elements, which no built-in Spark function provides,
so each page is parsed once in Python, in Arrow batches. All downstream processing stays in the JVM.
"""

import re
import sys
from collections.abc import Iterator
from html import entities, unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.operators.groups import spread
from quayside.session import limit_arrow_batches

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Map each output field to its source in the HTML: a card attribute or the class of a nested div.
ATTRIBUTE_FIELDS = {
    "href": "href",
    "brand_attr": "data-ga4-item_brand",
    "name_attr": "data-ga4-item_name",
}
TEXT_FIELDS = {"name_text": "name", "price_text": "prc"}
CARD_FIELDS = (*ATTRIBUTE_FIELDS, *TEXT_FIELDS)

# HTML elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_PATTERN_TEMPLATE = r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | {} (?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+) (?:>|\Z)
           | [!?][^>]*+>? )"""
# Skip raw text elements. Inside SVG, title is a normal element and any tag can be self-closing.
_MARKUP, _SVG_MARKUP = (
    re.compile(
        _TAG_PATTERN_TEMPLATE.format(raw_text_pattern),
        re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
    )
    for raw_text_pattern in (
        "(script|style|textarea|title)",
        "(script|style)(?![^>]*+(?<=/)>)",
    )
)
_SVG = re.compile("<svg", re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[xX]?[0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)


def extract_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card: page columns except ``html``, then ``card_no`` and the raw fields.

    Caps the session's Arrow batch size, as each task holds a batch of pages and its cards in memory.
    """
    limit_arrow_batches(pages.sparkSession)
    passthrough_cols = [name for name in pages.columns if name != "html"]
    schema = StructType([pages.schema[name] for name in passthrough_cols]).add(
        "card_no", "integer"
    )
    for name in CARD_FIELDS:
        schema.add(name, "string")
    output_cols = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_indices, card_numbers, cards = [], [], []
            for page_index, html in enumerate(batch["html"]):
                page_cards = parse_page_cards(html.as_py())
                page_indices += [page_index] * len(page_cards)
                card_numbers += range(1, len(page_cards) + 1)
                cards += page_cards
            columns = (
                batch.select(passthrough_cols)
                .take(pa.array(page_indices, pa.int32()))
                .columns
            )
            columns.append(pa.array(card_numbers, pa.int32()))
            columns += [
                pa.array([card[field] for card in cards], pa.string())
                for field in CARD_FIELDS
            ]
            yield pa.RecordBatch.from_arrays(columns, names=output_cols)

    return spread(pages.filter(col("html").isNotNull())).mapInArrow(
        parse_batches, schema
    )


def parse_page_cards(html: str) -> list[dict]:
    """Parse a page's cards in document order. Never raises on malformed HTML."""
    cards, class_cache = [], {}
    # Parallel stacks: each open element's tag and scope (is product, enclosing cards, text buffers).
    open_tags, scopes = [""], [(False, (), ())]
    for tag, raw_attributes, text in _tokenize_html(html, open_tags):
        tag = tag.lower() if tag else ""
        if tag.startswith("/"):
            if open_tags[-1] == tag[1:] or tag[1:] in open_tags:
                while open_tags.pop() != tag[1:]:
                    pass
                del scopes[len(open_tags) :]
        elif tag and tag not in _VOID_ELEMENTS:
            scope = _enter(tag, raw_attributes, scopes[-1], cards, class_cache)
            if raw_attributes != "/" and not raw_attributes.endswith(
                (" /", '"/', "'/")
            ):
                open_tags.append(tag)
                scopes.append(scope)
        if text and scopes[-1][2]:
            for text_buffer in scopes[-1][2]:
                text_buffer.append(_safe_unescape(text).strip())
    for card in cards:
        for field in TEXT_FIELDS:
            card[field] = "".join(card[field]) if field in card else None
    return cards


def _tokenize_html(html: str, open_tags: list[str]) -> Iterator[tuple]:
    """Yield (tag name, raw attributes, following text) tuples. The caller updates ``open_tags``."""
    if not _SVG.search(html):
        parts = _MARKUP.split(html)
        yield from zip(parts[2::4], parts[3::4], parts[4::4])
        return
    pos = 0
    while match := (_SVG_MARKUP if "svg" in open_tags else _MARKUP).search(html, pos):
        yield None, None, html[pos : match.start()]
        yield match[2], match[3], None
        pos = match.end()
    yield None, None, html[pos:]


def _enter(
    tag: str,
    raw_attributes: str,
    parent_scope: tuple,
    cards: list[dict],
    class_cache: dict,
) -> tuple:
    """Return the scope of a newly opened element, appending to ``cards`` if it starts a card."""
    parent_is_product, enclosing_cards, text_buffers = parent_scope
    if tag == "article":
        return (
            "prd" in _get_class_tokens(raw_attributes, class_cache),
            enclosing_cards,
            text_buffers,
        )
    if tag == "a" and parent_is_product:
        attributes = _parse_attributes(raw_attributes)
        if "core" in _CLASS_TOKEN.findall(attributes.get("class", "")):
            cards.append(
                {
                    field: attributes.get(name)
                    for field, name in ATTRIBUTE_FIELDS.items()
                }
            )
            enclosing_cards += (cards[-1],)
    elif tag == "div" and enclosing_cards:
        classes = _get_class_tokens(raw_attributes, class_cache)
        for field, token in TEXT_FIELDS.items():
            if token in classes:
                text_buffers += tuple(
                    card.setdefault(field, [])
                    for card in enclosing_cards
                    if field not in card
                )
    return False, enclosing_cards, text_buffers


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        raw_attributes
    ):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(),
            _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value,
        )
    return attributes


def _get_class_tokens(
    raw_attributes: str, class_cache: dict[str, list[str]]
) -> list[str]:
    """Return an element's class tokens, cached because a page repeats the same few tags."""
    if raw_attributes not in class_cache:
        class_cache[raw_attributes] = _CLASS_TOKEN.findall(
            _parse_attributes(raw_attributes).get("class", "")
        )
    return class_cache[raw_attributes]


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode only numeric references and exact entity names, so '?a=1&copy=2' stays intact."""
    return (
        _safe_unescape(match[0])
        if match[1][0] == "#" or match[1] in entities.html5
        else match[0]
    )


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return text
