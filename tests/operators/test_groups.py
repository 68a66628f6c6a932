import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from quayside.operators import groups
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows, get_physical_plan

SCHEMA = "key string, at int, value int"
KEYS = ["hot"] * 1200 + [None] * 45 + ["pair", "pair", "alone"]
RNG = random.Random(2)
ROWS = [(key, i, RNG.choice([None, *range(9)])) for i, key in enumerate(KEYS)]
RNG.shuffle(ROWS)


@pytest.fixture
def rows(spark):
    return from_records(spark, ROWS, SCHEMA)


def test_split_by_group_size_keeps_groups_intact(rows):
    regular_df, skewed_df = groups.split_by_group_size(rows, ["key"], limit=20)
    assert_same_rows(regular_df, [row for row in ROWS if row[0] in ("pair", "alone")])
    assert_same_rows(skewed_df, [row for row in ROWS if row[0] in ("hot", None)])
    assert groups.split_by_group_size(rows, ["key"])[1] is None


def test_sampling_detects_skewed_group(spark):
    df = spark.range(900_000).select(expr("if(id % 3 = 0, -1, id % 10)").alias("key"))
    _, skewed_df = groups.split_by_group_size(df, ["key"])
    assert_same_rows(skewed_df.groupBy("key").count(), [(-1, 300_000)])


def test_drop_singleton_groups_keeps_all_rows_of_larger_groups(rows):
    result = groups.drop_singleton_groups(rows, ["key"])
    assert_same_rows(result, [row for row in ROWS if row[0] != "alone"])


@pytest.mark.parametrize("n", [1, 30, 1100])
def test_top_n_per_group_matches_brute_force(rows, n):
    expected = [
        (*row, rank)
        for key in set(KEYS)
        for rank, row in enumerate(sorted(r for r in ROWS if r[0] == key)[:n], start=1)
    ]
    assert_same_rows(groups.top_n_per_group(rows, ["key"], ["at"], n), expected)


def test_top_n_per_group_applies_limit_before_shuffle(rows):
    plan = get_physical_plan(groups.top_n_per_group(rows, ["key"], ["at"], 5))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_with_preceding_aggregates_matches_window_functions(rows, any_size):
    aggs = {name: (getattr(F, name), col("value")) for name in ("sum", "min", "max")}
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumns(
        {name: f(arg).over(window) for name, (f, arg) in aggs.items()}
    )
    assert_same_rows(
        groups.with_preceding_aggregates(rows, ["key"], ["at"], aggs), expected
    )


def test_skewed_group_stays_split_across_partitions(rows, as_if_huge):
    totals_df = groups.with_preceding_aggregates(
        rows, ["key"], ["at"], {"total": (F.sum, col("at"))}
    )
    partition_counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count("total").alias("n")
    )
    assert max(row.n for row in partition_counts_df.collect()) < 60


def test_spread_does_not_repartition_large_input(spark):
    assert "Exchange" in get_physical_plan(groups.spread(spark.range(1000)))
    assert "Exchange" not in get_physical_plan(groups.spread(spark.range(10**12)))
