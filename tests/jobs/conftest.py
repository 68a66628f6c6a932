"""Checks that every DataFrame a job writes, including intermediate ones, has a distributed plan."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_distributed


@pytest.fixture(autouse=True, scope="package")
def only_distributed_writes():
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_distributed(df)
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield
