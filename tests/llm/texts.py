"""Test documents and text generators. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.sources.tables import from_records

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row_key fingerprint score kept count digest id tie ids spans slice shard signatures
    label shape template rare row root mask start length bytes cut vector n""".split()

SYLLABLES = "ka lo mi ren tu sa vé nor pli dak ßu 語".split()
STOP_WORDS = "the of and to a in is".split()


def make_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def make_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(STOP_WORDS) if rng.random() < 0.25 else synthetic_word

    separators = rng.choices([" ", ", ", ".\n"], [12, 1, 1], k=n_words)
    return (
        "".join(make_word() + separator for separator in separators)
        .capitalize()
        .strip()
    )


def make_near_duplicate(text: str, seed: int, n_changes: int) -> str:
    """Return a copy of `text` with up to `n_changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


# Nulls, empty and very long texts, ties, duplicate rows and unusual characters.
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, make_text(1, 70)),
    (1004, make_text(1, 70)),
    (None, make_text(2, 50)),
    (1005, make_text(3, 60)),
    (1005, make_text(3, 60)),
    (1006, make_text(4, 60)),
    (1006, make_text(5, 60)),
    (1007, make_text(6, 30_000)),
    (1008, "a" * 5_000),
    (1009, "one"),
    (1010, "ÉA\u00a0b \u2003 c\x00\x1c 😀 it's  'll\n\n x <|endoftext|> 12,5  "),
    (-(2**63), "Two words"),
    (2**63 - 1, "two   WORDS"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    docs = from_records(spark, rows, "doc_id bigint, text string")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))
