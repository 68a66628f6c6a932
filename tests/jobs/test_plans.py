"""Tests for the physical plans of queries over the largest table."""

import re

from quayside.datasets import DECLARATIONS
from quayside.plans.collection.pages import crawl_page_outcomes, product_card_extract
from quayside.plans.gold.valuation import read_valued_declarations
from quayside.plans.quality.assertions import currency_coherence
from quayside.plans.staging import read_typed
from tests.compare import get_physical_plan


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", fields) for fields in re.findall("ReadSchema: (.*)", plan)
    ]


def test_type_casting_uses_single_codegen_projection(spark, small_dir):
    plan = get_physical_plan(read_typed(spark, small_dir, DECLARATIONS))
    assert plan.count("Project") == plan.count("*(1) Project") == 1
    assert "Exchange" not in plan


def test_valuation_does_not_shuffle_or_sort_declarations(spark, small_dir):
    plan_above_scan = get_physical_plan(
        read_valued_declarations(spark, small_dir)
    ).partition("FileScan parquet [id")[0]
    main_branch = [
        line for line in plan_above_scan.splitlines() if not re.search(r": +: ", line)
    ]
    assert sum("BroadcastHashJoin" in line for line in main_branch) == 2
    assert not any(re.search("Exchange|Sort", line) for line in main_branch)


def test_scans_prune_unused_columns(spark, small_dir):
    assert get_scanned_columns(get_physical_plan(currency_coherence(spark, small_dir)))[
        0
    ] == ["pays", "devise"]
    assert "html" not in get_physical_plan(crawl_page_outcomes(spark, small_dir))


def test_http_status_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(http_status,200)" in get_physical_plan(
        product_card_extract(spark, small_dir)
    )
