"""Tests for filtering out irrelevant rows before a shuffle."""

import pytest
from pyspark.sql.functions import col, sha2

from quayside.datasets import DECLARATIONS
from quayside.operators import joins
from quayside.operators.standardize import count_duplicate_rows
from quayside.plans.silver.sync import diff_declarations
from quayside.plans.staging import read_typed
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows
from tests.samples import make_declaration
from tests.usage import measured


def test_count_duplicate_rows_avoids_shuffling_unique_rows(spark, as_if_huge):
    key = col("id") % 4990
    df = spark.range(5000).select(
        [sha2((key + n).cast("string"), 512) for n in (0, 9000)]
    )
    with measured(spark) as usage:
        assert count_duplicate_rows(df.toDF("a", "b"), ("a", "b")).first() == (20, 5000)
    assert 0 < usage.shuffled < 5000 * 50


@pytest.mark.parametrize("bitmap_rows", [1, 1 << 20], ids=["crowded", "roomy"])
def test_duplicate_count_is_exact_despite_hash_collisions(
    spark, as_if_huge, monkeypatch, bitmap_rows
):
    monkeypatch.setattr(joins, "BITMAP_ROWS", bitmap_rows, raising=False)
    duplicate_rows = [(None, None), (float("nan"), 1.0)] * 2 + [(0.0, 2.0), (-0.0, 2.0)]
    unique_rows = [(None, 3.0), (3.0, None), *((n + 0.5, 4.0) for n in range(200))]
    df = from_records(spark, duplicate_rows + unique_rows, "a double, b double")
    assert count_duplicate_rows(df, ("a", "b")).first() == (6, 208)


def test_diff_against_empty_table_avoids_shuffle(spark, tables):
    before = read_typed(spark, tables(declarations=[]), DECLARATIONS)
    after = read_typed(
        spark, tables(declarations=[make_declaration(1), {"id": 2}]), DECLARATIONS
    )
    with measured(spark) as usage:
        changes = sorted(diff_declarations(before, after).collect())
    assert changes == [(1, "INSERTED", None, 100), (2, "INSERTED", None, None)]
    assert usage.shuffled == 0
