"""Tests that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside import definitions
from quayside.jobs import JOBS
from quayside.session import overriding
from tests.compare import assert_distributed, assert_matches_sql
from tests.conftest import SCALE_CONFIGS

SQL_DEFINITIONS = {
    name: statement for name, statement in definitions.load().items() if name in JOBS
}

JOBS_WITH_LARGE_GROUPS = (
    "declaration_correction_log",
    "declaration_history",
    "duplicate_declaration_groups",
    "goods_line_valuation",
    "product_clusters",
    "unit_value_outliers",
)
CASES = [(name, "as_if_huge") for name in JOBS_WITH_LARGE_GROUPS]
CASES += [(name, "ordinary") for name in sorted(SQL_DEFINITIONS)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def compare(name: str, size: str) -> None:
        session = spark.newSession()
        with overriding(session, SCALE_CONFIGS[size]):
            result = JOBS[name](session, awkward_dir)
            assert_distributed(result)
            assert_matches_sql(result, SQL_DEFINITIONS[name], awkward_dir)

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params) for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "size"), CASES)
def test_job_matches_sql_definition(request, comparisons, name, size):
    comparisons[request.node.name].result()
