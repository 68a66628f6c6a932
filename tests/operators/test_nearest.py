import random

import pytest

from quayside.operators.nearest import find_nearest_earlier
from quayside.sources.tables import from_records
from tests.compare import assert_distributed, assert_same_rows

SCHEMA = "lane string, id bigint, day int, position bigint, offer bigint"


def brute_force_nearest(rows: list[tuple], n: int) -> list[tuple]:
    matches = []
    for lane, row_id, day, position, _ in rows:
        candidates = [
            r for r in rows if r[0] == lane and r[2] < day and r[4] is not None
        ]
        ranked = sorted((abs(r[3] - position), -r[2], r[1], r[4]) for r in candidates)
        matches += [
            (row_id, rank, r[0], r[3]) for rank, r in enumerate(ranked[:n], start=1)
        ]
    return matches


@pytest.mark.parametrize(
    ("days", "positions", "n"), [(40, 10**6, 3), (4, 3, 3), (9, 30, 1)]
)
def test_skewed_groups_and_ties_match_brute_force(spark, any_size, days, positions, n):
    rng = random.Random(days)
    lanes = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (
            rng.choice(lanes),
            row_id,
            rng.randrange(-2, days),
            rng.randrange(positions),
            offer,
        )
        for row_id in rng.sample(range(-1000, 1000), 500)
        for offer in [rng.choice([row_id, row_id, None])]
    ]
    result = find_nearest_earlier(from_records(spark, rows, SCHEMA), ["lane"], n)
    assert_distributed(result)
    assert_same_rows(result, brute_force_nearest(rows, n))


def test_single_candidate_propagates_to_every_slice_of_its_group(spark, as_if_huge):
    rows = [("hot", row_id, 1, row_id, None) for row_id in range(200)] + [
        ("hot", 999, 0, 70, 999)
    ]
    result = find_nearest_earlier(from_records(spark, rows, SCHEMA), ["lane"], 3)
    assert_same_rows(
        result, [(row_id, 1, abs(row_id - 70), 999) for row_id in range(200)]
    )


@pytest.mark.parametrize(
    "rows", [[], [("a", 1, 0, 5, 1), ("a", 2, 0, 5, 2), ("b", 3, 1, 5, 3)]]
)
def test_returns_no_rows_without_earlier_candidates(spark, rows):
    assert find_nearest_earlier(
        from_records(spark, rows, SCHEMA), ["lane"], 3
    ).isEmpty()
