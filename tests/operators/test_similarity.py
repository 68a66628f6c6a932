import itertools
import random
from unittest import mock

import pytest
from pyspark.sql.functions import col, format_string

from quayside.operators import similarity
from quayside.operators.similarity import find_best_matches, find_similar_pairs
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows


def make_similar_sets(seed: int, count: int) -> list[str]:
    """Generate near-duplicate token sets, from one token to well above the short-set limit."""
    vocabulary = [f"w{n}" for n in range(70)] + ["é", "هاتف"]
    base_sets = [
        random.Random(size).sample(vocabulary, size)
        for size in (1, 2, 4, 6, 9, 10, 12, 15, 40)
    ]
    rng, token_sets = random.Random(seed), {""}
    while len(token_sets) < count:
        base_tokens = [token for token in rng.choice(base_sets) if rng.random() < 0.9]
        noise_tokens = rng.sample(
            [*vocabulary, f"own{seed}x{len(token_sets)}"], rng.randint(0, 2)
        )
        token_sets.add(" ".join(sorted({*base_tokens, *noise_tokens})))
    return sorted(token_sets)


def score(left: str, right: str) -> float:
    a, b = set(left.split()), set(right.split())
    return len(a & b) / len(a | b) if a and b else 0.0


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_best_matches_agree_with_brute_force(spark, threshold):
    queries = make_similar_sets(1, 200)
    catalogue = make_similar_sets(2, 200)
    expected = []
    for query in queries:
        best_score = max(score(query, entry) for entry in catalogue)
        best_matches = [
            entry for entry in catalogue if score(query, entry) == best_score
        ]
        if best_score >= threshold:
            expected.append((query, best_score, min(best_matches), len(best_matches)))

    result_df = find_best_matches(
        from_records(spark, zip(queries), "tokens string"),
        from_records(spark, zip(catalogue, catalogue), "tokens string, choice string"),
        threshold,
    )
    assert len(expected) > 10
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_similar_pairs_agree_with_brute_force(spark, any_size, threshold):
    token_sets = make_similar_sets(3, 250)
    pairs = [(a, b, score(a, b)) for a, b in itertools.combinations(token_sets, 2)]
    result_df = find_similar_pairs(
        from_records(spark, zip(token_sets), "tokens string"), threshold
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] >= threshold])


@pytest.mark.parametrize("common", [4, 14])
def test_counts_tied_matches_without_enumerating_pairs(spark, common):
    group_size = 30_000
    prefix = " ".join(f"w{n:02}" for n in range(common))

    def make_titles(side: str):
        titles = format_string(f"{prefix} {side}%05d", "id")
        return spark.range(group_size).select(titles.alias("tokens"))

    result_df = find_best_matches(
        make_titles("x"), make_titles("y").withColumn("choice", col("tokens")), 0.6
    )
    assert_same_rows(
        result_df.groupBy("score", "choice", "n_best").count(),
        [(common / (common + 2), f"{prefix} y00000", group_size, group_size)],
    )


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_long_titles_with_frequent_tokens_yield_few_candidate_pairs(spark, threshold):
    def make_title(rng: random.Random) -> str:
        return " ".join(
            sorted(f"p{n}w{rng.randrange(20)}" for n in range(rng.randint(12, 20)))
        )

    titles_df = from_records(
        spark, [(make_title(random.Random(n)),) for n in range(4000)], "tokens string"
    )
    with mock.patch.object(
        similarity, "_meetings", wraps=similarity._meetings
    ) as candidates_spy:
        find_similar_pairs(titles_df, threshold)
    candidates_df = (
        similarity._meetings(*candidates_spy.call_args.args)
        .filter("id_a < id_b")
        .distinct()
    )
    assert candidates_df.count() < 4000


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        find_similar_pairs(from_records(spark, [], "tokens string"), 0)
