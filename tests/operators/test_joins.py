import datetime
import random

import pytest

from quayside.operators import joins
from quayside.operators.calendars import as_of_join, fill_calendar
from quayside.sources.scratch import materialize
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows, get_physical_plan

KEYS = (
    ["hot"] * 2000
    + [None] * 500
    + ["unknown"] * 500
    + [f"k{n % 300}" for n in range(900)]
)
ROWS = list(zip(KEYS, range(len(KEYS))))
LOOKUP_VALUES = {"hot": -1, None: -2} | {f"k{n}": n for n in range(100, 400)}
EXPECTED = {
    "left": [(*row, LOOKUP_VALUES.get(row[0])) for row in ROWS],
    "inner": [(*row, LOOKUP_VALUES[row[0]]) for row in ROWS if row[0] in LOOKUP_VALUES],
    "left_semi": [row for row in ROWS if row[0] in LOOKUP_VALUES],
    "left_anti": [row for row in ROWS if row[0] not in LOOKUP_VALUES],
}


def day(number: int) -> datetime.date:
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=number)


@pytest.mark.parametrize("how", EXPECTED)
def test_materialize_and_join_is_null_safe(spark, any_size, how):
    df = from_records(spark, ROWS, "key string, n int")
    lookup_df = from_records(spark, LOOKUP_VALUES.items(), "key string, fact int")
    assert_same_rows(
        joins.materialize_and_join(df, lookup_df, ["key"], how), EXPECTED[how]
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_materialize_and_join_salts_hot_keys_and_scans_input_once(
    spark, as_if_huge, how
):
    df = from_records(spark, ROWS, "key string, n int")
    lookup_df = from_records(spark, LOOKUP_VALUES.items(), "key string, fact int")
    joined_df = joins.materialize_and_join(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert "_salt" in get_physical_plan(joined_df)
    assert get_physical_plan(joined_df).count("LocalTableScan") == 1
    assert_same_rows(joined_df, EXPECTED[how])


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_unique_keys_use_hash_join_only_for_small_partitions(
    spark, as_if_huge, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "HASHED_BYTES", limit)
    df = from_records(spark, ROWS, "key string, n int")
    lookup_df = materialize(
        from_records(spark, LOOKUP_VALUES.items(), "key string, fact int")
    )
    joined_df = joins.skew_safe_join(df, lookup_df, ["key"], "left", unique=True)
    assert join in get_physical_plan(joined_df)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, EXPECTED["left"])


def test_hot_keys_match_across_integer_types(spark, as_if_huge):
    df = spark.range(5000, numPartitions=8).selectExpr(
        "int(if(id < 3000, 7, id)) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "id AS fact")
    assert joins.materialize_and_join(df, lookup_df, ["key"], "inner").count() == 4000


def test_small_file_over_row_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50_000)
    lookup_df = materialize(spark.range(100_000))
    assert "Broadcast" not in get_physical_plan(
        joins.skew_safe_join(spark.range(9), lookup_df, ["id"], "left")
    )


def test_dimension_over_size_limit_is_not_broadcast(spark, as_if_huge, monkeypatch):
    dim_df = materialize(spark.range(1000))
    assert "Broadcast" in get_physical_plan(
        spark.range(10).join(joins.broadcast_if_small(dim_df), "id")
    )
    monkeypatch.setattr(joins, "DIMENSION_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        spark.range(10).join(joins.broadcast_if_small(dim_df), "id")
    )


def test_as_of_join_returns_latest_quote_on_or_before_date(spark):
    rng = random.Random(1)
    quotes = [(key, day(n), n) for key in "ab" for n in rng.sample(range(-60, 60), 25)]
    quotes += [("c", day(-400), 0), ("c", day(200), 1)]
    dates = [None, day(-5000), day(5000), *map(day, range(-70, 210))]
    rows = [(key, date) for key in ("a", "b", "c", "unquoted", None) for date in dates]

    def get_latest_quote(key, as_of) -> tuple:
        candidates = [
            quote[1:]
            for quote in quotes
            if as_of and quote[0] == key and quote[1] <= as_of
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        from_records(spark, rows, "key string, day date"),
        from_records(spark, quotes, "key string, quoted_on date, quote int"),
        "key",
        "day",
        "quoted_on",
    )
    assert_same_rows(joined_df, [(*row, *get_latest_quote(*row)) for row in rows])


def test_fill_calendar_zero_fills_missing_dates_and_keys(spark):
    counts_df = from_records(
        spark, [("a", day(1), 5), ("a", day(3), 7)], "key string, d date, n int"
    )
    keys_df = from_records(spark, [("a",), ("b",)], "key string")
    expected = {(key, day(n)): 0 for key in "ab" for n in (1, 2, 3)}
    expected |= {("a", day(1)): 5, ("a", day(3)): 7}
    assert_same_rows(
        fill_calendar(counts_df, keys_df, "d", "DAY"),
        [(*key_date, n) for key_date, n in expected.items()],
    )
