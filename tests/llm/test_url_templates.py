"""Tests for URL classification. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from quayside.llm.queries import URL_RULES, url_verdicts
from quayside.llm.url_templates import has_spam_word, classify_urls
from quayside.sources.tables import from_records
from tests.compare import assert_distributed, assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES

URL_RULE_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://", "", "", None, "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/y", "a.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "HTTP://É.Example.NET/en/A#b/c",
        "É.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    (
        "http://example.com/de/\n1?q",
        "example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://a.org/fr/y://b.net/", "a.org", "/fr/y://b.net/", "org/fr/", "allow"),
    ("x://a.b" + "/z" * 50_000, "a.b", "/z" * 50_000, None, "allow"),
]


def apply_url_rules(spark, rows, rules=()):
    pages = from_records(spark, rows, "page_id long, url string, is_bad boolean")
    pages = pages.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "host", "path"], lit("clash"))
    )
    return classify_urls(pages, rules, col("is_bad"))


def test_longest_matching_rule_takes_precedence(spark):
    result = apply_url_rules(
        spark, [(None, case[0], None) for case in URL_RULE_CASES * 2], URL_RULES
    )
    expected = [case[1:] for case in URL_RULE_CASES * 2]
    assert_same_rows(result.select("host", "path", "rule", "verdict"), expected)


def test_templates_propagate_labels_to_unlabelled_urls(spark, any_size):
    def make_slug(n: int) -> str:
        return "".join(chr(ord("g") + int(digit)) for digit in str(n))

    labelled = [(f"/tag/{make_slug(n)}/{n}", n % 10 > 0) for n in range(40)]
    labelled += [(f"/news/{n}.html", n % 20 == 0) for n in range(100)]
    labelled += [
        (f"/shop/{category}/cart", True)
        for category in ("toys", "tools")
        for _ in range(6)
    ]
    labelled += [
        (f"/shop/{category}/item", False)
        for category in ("toys", "tools")
        for _ in range(2)
    ]
    rows = [(0, f"http://a.example{path}", is_bad) for path, is_bad in labelled]
    unlabelled = ["/tag/unseen/77", "/news/5000.html", "/shop/hats/cart"]
    rows += [
        (1 + n, f"http://a.example{path}", None) for n, path in enumerate(unlabelled)
    ]
    rows += [(4, "http://b.example/tag/unseen/77", None)]

    result = (
        apply_url_rules(spark, rows).filter("page_id > 0").orderBy("page_id").collect()
    )
    assert [(row.template, row.verdict) for row in result] == [
        ("a.example/tag/*/{n}", "block"),
        ("a.example/news/{n}.html", "allow"),
        ("a.example/shop/*/cart", "block"),
        ("b.example/*/*/*", "allow"),
    ]
    base_rate = (36 + 5 + 12) / 156
    assert result[0].purity == pytest.approx((36 + 3 * base_rate) / (40 + 3))
    assert result[3].purity == pytest.approx(base_rate)


def test_bad_path_prefix_is_separated_from_siblings_at_any_depth(spark):
    base_urls = [
        f"{host}.example" + "/x" * depth for host, depth in (("a", 7), ("b", 300))
    ]
    suffixes = "ghijklmnopqrstuvwxyz"
    verdicts = {"news/top": "allow", "tag/odds": "block", "tag/toys": "allow"}
    cases = [
        (f"{base}/{path}", verdict)
        for base in base_urls
        for path, verdict in verdicts.items()
    ]
    rows = [
        (0, f"x://{prefix}/{suffix}", verdict == "block")
        for prefix, verdict in cases
        for suffix in suffixes
    ]
    expected = [(f"{prefix}/*", verdict) for prefix, verdict in cases for _ in suffixes]
    assert_same_rows(
        apply_url_rules(spark, rows).select("template", "verdict"), expected
    )


def test_single_bad_url_does_not_block_its_template(spark):
    rows = [(0, f"http://a.example/{n}", False) for n in range(50)] + [
        (1, "x://b.example/", True)
    ]
    assert apply_url_rules(spark, rows).filter("verdict = 'block'").isEmpty()


def test_has_spam_word_matches_whole_words_only(spark):
    urls = ["x://Casino-7.example", "x://roads.example", None]
    df = from_records(spark, zip(urls), "url string")
    assert [row[0] for row in df.select(has_spam_word(df.url)).collect()] == [
        True,
        False,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(spark, [], URL_RULES).isEmpty()


def test_every_sample_page_gets_a_verdict(spark, small_dir):
    result = url_verdicts(spark, small_dir)
    assert_distributed(result)
    assert result.filter("verdict IN ('allow', 'block')").count() == result.count() > 0
