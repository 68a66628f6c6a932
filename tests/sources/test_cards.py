"""Tests for product card extraction. All pages, including malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.sources.cards import parse_page_cards
from tests.by_hand import cards_of
from tests.samples import make_card

LINK = '<a class="core" href="/x"></a>'
ICONS = [
    '<svg><title/><path d="M0"/></svg>',
    '<SVG><style type="text/css"/><g><title>Pro</title></g></SVG>',
    "<svg><style>.a{fill:red}</style><script /></svg>",
]
LEAVES = [" a ", "&lt;", "<br>", "<!-- c -->", make_card("/y"), *ICONS[:2]]
FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!--",
    "-->",
    '"',
    "'",
    "=",
    "&#",
    "9" * 5000,
    "<script>",
    " ",
    "/",
]
FRAGMENTS += [
    "<article class=prd>",
    "<a class=core>",
    "<div class=prc>",
    "</a>",
    "</div>",
    "</>",
]


@pytest.mark.parametrize(
    "html",
    [
        f'<article class="x\tprd y">{LINK}</article>',
        "<ARTICLE CLASS=prd><A HREF='/x' title='a > b' class='core'></A></ARTICLE>",
        f'<article class="prd"><br><img src="a"><a class="other"></a>{LINK}</article>',
        f'<script>if (a<b) x = "<!--";</script><article class="prd">{LINK}',
    ],
)
def test_parses_card_markup_variants(html):
    assert [card["href"] for card in parse_page_cards(html)] == ["/x"]


@pytest.mark.parametrize(
    "html",
    [
        f'<article class="prd"><div>{LINK}</div></article>',
        f'<article class="prdx">{LINK}</article>',
        f'<article class="PRD">{LINK}</article>',
        f'<div class="prd">{LINK}</div>',
        f'<article class="prd"></article>{LINK}',
        f"<!-- {make_card('/x')} -->",
        f"<script>'{make_card('/x')}'</script>",
        f"<svg></svg><title>{make_card('/x')}</title>",
        f"<p title='{make_card('/x')}'></p>",
    ],
)
def test_ignores_non_card_markup(html):
    assert parse_page_cards(html) == []


def test_strips_and_concatenates_text_but_preserves_attribute_whitespace():
    html = """<article class=prd>
        <a class=core href="/x?a=1&amp;b=2&copy=3" data-ga4-item_name=" N ">
        <div class="name"> <b>T&eacute;l&#233;</b> 55&quot; <!-- old --> 4K&nbsp;</div>
        <div class="name">second</div></a><div class="prc">outside the card</div></article>"""
    assert parse_page_cards(html) == [
        {
            "href": "/x?a=1&b=2&copy=3",
            "brand_attr": None,
            "name_attr": " N ",
            "name_text": 'Télé55"4K',
            "price_text": None,
        }
    ]


def elements(children):
    def render_element(tag: str, contents: list[str]) -> str:
        return f"<{tag}>{''.join(contents)}</{tag.split()[0]}>"

    tags = ["article class=prd", "a class=core href=/x", "div class='name prc'", "b"]
    return st.builds(render_element, st.sampled_from(tags), st.lists(children))


@pytest.mark.parametrize("icon", ICONS)
def test_inline_svg_preserves_cards_and_title_text(icon):
    names = [
        card["name_text"]
        for card in parse_page_cards(icon + make_card("/x", f"A {icon} B") * 3)
    ]
    assert names == ["AProB" if "Pro" in icon else "AB"] * 3


@settings(database=None, deadline=None, derandomize=True)
@given(st.recursive(st.sampled_from(LEAVES), elements))
def test_matches_dom_parser_on_well_formed_pages(html):
    assert parse_page_cards(html) == cards_of(html)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_malformed_markup_leaves_earlier_cards_intact(malformed_html):
    assert (
        parse_page_cards(make_card("/first") + malformed_html)[0]
        == parse_page_cards(make_card("/first"))[0]
    )
