import random

import pytest
from pyspark.sql.functions import col

from quayside.operators.neighbours import find_earlier_neighbours
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows


def brute_force_neighbours(
    rows: list[tuple], max_days: int, max_percent: int
) -> list[tuple]:
    matches = []
    for row_id, key, day, amount in rows:
        earlier_ids = [
            other_id
            for other_id, other_key, other_day, other_amount in rows
            if other_id < row_id
            and other_key == key
            and abs(other_day - day) <= max_days
            and 100 * abs(other_amount - amount)
            <= max_percent * max(other_amount, amount)
        ]
        if earlier_ids:
            matches.append((row_id, min(earlier_ids), len(earlier_ids)))
    return matches


@pytest.mark.parametrize(("max_days", "max_percent"), [(3, 1), (0, 0)])
def test_neighbours_match_brute_force(spark, any_size, max_days, max_percent):
    rng = random.Random(6)
    points = [
        ("dense", rng.randint(-9, 9), rng.randint(9700, 10300)) for _ in range(700)
    ]
    points += [
        ("sparse", rng.randint(0, 400), rng.randint(95, 105)) for _ in range(200)
    ]
    points += [
        ("edge", 0, 9899),
        ("edge", 0, 9900),
        ("edge", 3, 10000),
        ("edge", 7, 10000),
    ]
    points += [("copies", 5, 999_999_999_999)] * 40 + [
        ("tiny", 0, 1),
        ("tiny", 0, 2),
    ] * 2
    rng.shuffle(points)
    rows = [(i * 3 - 50, *point) for i, point in enumerate(points)]

    df = from_records(spark, rows, "id long, key string, day int, amount long")
    result = find_earlier_neighbours(df, ["key"], max_days, max_percent)
    assert_same_rows(result, brute_force_neighbours(rows, max_days, max_percent))


def test_large_duplicate_group_is_counted_without_pairwise_join(spark):
    duplicates_df = spark.range(300_000).selectExpr(
        "id", "'a' AS key", "7 AS day", "500L AS amount"
    )
    result = find_earlier_neighbours(duplicates_df, ["key"], 3, 1)
    is_correct = (col("n_earlier") == col("id")) & (col("first_id") == 0)
    assert_same_rows(result.groupBy(is_correct).count(), [(True, 299_999)])
