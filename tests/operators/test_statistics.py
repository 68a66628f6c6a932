import math
import random
from fractions import Fraction

import numpy as np
from pyspark.sql.functions import col

from quayside.operators.clipping import sigma_clip
from quayside.operators.quantiles import exact_quantiles
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}


def test_quantiles_are_exact_across_distributions(spark, any_size):
    rng = random.Random(3)
    samples = {
        "wide": [rng.lognormvariate(0, 8) for _ in range(400)],
        "narrow": [1000 + rng.random() * 1e-6 for _ in range(401)],
        "tied": [rng.choice([1.0, 2.0, 2.5]) for _ in range(300)],
        None: [rng.random() for _ in range(50)],
        "single": [7.0],
    }
    rows = [
        (key, value, rng.randint(1, 3)) for key in samples for value in samples[key]
    ]
    invalid_rows = [
        ("wide", value, 5) for value in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    df = from_records(spark, rows + invalid_rows, "key string, value double, n int")

    expected = []
    for key in samples:
        values = [value for k, value, n in rows if k == key for _ in range(n)]
        expected.append(
            (key, len(values), *np.quantile(values, [*QUANTILES.values()]).tolist())
        )
    result_df = exact_quantiles(df, ["key"], col("value"), QUANTILES, col("n"))
    assert_same_rows(result_df, expected, tolerance=1e-14)


def reference_sigma_clip(values: list[int]) -> tuple:
    remaining, iterations = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                float(mean),
                min(remaining),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clip_iterates_until_convergence(spark, any_size):
    rng = random.Random(4)
    samples = {
        "peeled": [rng.randint(900, 1100) for _ in range(200)]
        + [10**4, 10**6, 10**8, 10**10],
        "both_sides": [rng.randint(5000, 5100) for _ in range(100)] + [1, 10_000],
        "right_on_the_limit": [10] * 9 + [20],
        "just_beyond_it": [10] * 10 + [20],
        None: [3],
    }
    rows = [(key, value) for key, values in samples.items() for value in values]
    expected = {key: reference_sigma_clip(values) for key, values in samples.items()}
    assert [stats[2] for stats in expected.values()] == [4, 1, 0, 1, 0]

    result_df = sigma_clip(
        from_records(spark, rows, "key string, cents long"), ["key"], "cents", 3
    )
    assert_same_rows(result_df, [(key, *stats) for key, stats in expected.items()])
