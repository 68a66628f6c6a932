"""Tests for label ranking by weighted word voting."""

import random
from collections import Counter

import pytest

from quayside.models import words
from quayside.sources.tables import from_records
from tests.usage import measured


def rank_labels(spark, examples: list[tuple], texts: list[tuple]) -> dict:
    examples = from_records(spark, examples, "label string, words array<string>")
    texts = from_records(spark, texts, "key int, words array<string>")
    rows = words.rank_labels(
        examples, texts, examples.select("label").distinct(), "key", 3
    )
    rows = rows.collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_frequent_word_votes_are_not_shuffled_per_text(spark):
    examples = [(f"m{n:03}", ["lot", f"w{n}"]) for n in range(500)]
    with measured(spark) as metrics:
        rankings = rank_labels(
            spark, examples, [(n, ["lot", f"w{2 + n % 498}"]) for n in range(2000)]
        )
    assert rankings == {n: [f"m{2 + n % 498:03}", "m000", "m001"] for n in range(2000)}
    assert 0 < metrics.shuffled < 1_000_000


@pytest.mark.parametrize("copied_votes", [0, 50, 5000])
def test_broadcast_and_joined_votes_match_reference_implementation(
    spark, monkeypatch, copied_votes
):
    for name, value in {"COPIED_VOTES": copied_votes, "STEP_VOTES": 30}.items():
        monkeypatch.setattr(words, name, value, raising=False)
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(40)]
    examples = [
        (rng.choice([*"abcZé", None]), rng.sample(vocabulary[:30], 2))
        for _ in range(50)
    ]
    texts = [
        (rng.choice([*range(40), None]), rng.sample(vocabulary, n % 4))
        for n in range(90)
    ]

    def sort_labels(scores: Counter) -> list[str]:
        return sorted(filter(None, scores), key=lambda label: (-scores[label], label))

    scores_by_key = {key: Counter() for key, _ in texts}
    for key, word in ((key, word) for key, text in texts for word in text):
        counts = Counter(label for label, example in examples if word in example)
        n = counts.total()
        purity = sum((count / n) ** 2 for count in counts.values())
        for label, count in counts.items():
            scores_by_key[key][label] += int(count / n * purity * n / (n + 1) * 1e9)
    fallback_labels = sort_labels(Counter(label for label, _ in examples))
    expected = {
        key: [*dict.fromkeys(sort_labels(scores) + fallback_labels)][:3]
        for key, scores in scores_by_key.items()
    }
    assert rank_labels(spark, examples, texts) == expected


def test_returns_empty_rankings_without_training_examples(spark):
    assert rank_labels(spark, [], [(1, ["lot"]), (2, None)]) == {1: [], 2: []}
