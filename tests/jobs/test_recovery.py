"""Tests that results are unchanged when shuffle output is lost, as after an executor failure."""

import pytest

from quayside import definitions
from quayside.jobs import JOBS
from tests.compare import assert_matches_sql
from tests.faults import losing_shuffles


@pytest.mark.parametrize("name", ["product_matching", "silver_declarations_upsert"])
def test_lost_shuffle_output_is_recomputed(spark, medium_dir, name):
    with losing_shuffles(spark):
        assert_matches_sql(
            JOBS[name](spark, medium_dir), definitions.load()[name], medium_dir
        )
