import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import suffix_array
from quayside.llm.corpus import read_corpus
from quayside.llm.multikey import multikey_quicksort
from quayside.llm.suffix_array import remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text, make_near_duplicate

# Many documents share a line shorter than the window, or a passage longer than it.
LINE = make_text(50, 22)
PASSAGE = make_text(51, 50)
SHARED_PASSAGE_ROWS = [
    (n, make_text(n, n % 50) + (LINE, PASSAGE)[n % 2] + make_text(-n - 999, 30))
    for n in range(200)
]
SHARED_PASSAGE_ROWS += [
    (300 + n, make_near_duplicate(make_text(52, 200), n, 3)) for n in range(30)
]


def compute_expected(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        is_repeated = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                is_repeated[i : i + window] = True
        bounds = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "length": end - start} for start, end in bounds]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_repeated].tobytes(),
            )
        )
    return results


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0" * 9, b"\xff", b" ", b"ab" * 20])),
    st.integers(1, 90),
)
def test_multikey_quicksort_sorts_and_groups_equal_prefixes(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    order, run_offsets = multikey_quicksort(
        np.frombuffer(text, np.uint8), starts, depth
    )
    expected = sorted(text[i : i + depth] for i in starts)
    assert [text[i : i + depth] for i in order] == expected
    assert np.diff(run_offsets).tolist() == [
        len(list(run)) for _, run in itertools.groupby(expected)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS + SHARED_PASSAGE_ROWS],
    ids=["empty", "blank", "odd"],
)
def test_span_removal_matches_brute_force(spark, rows):
    assert_same_rows(
        remove_repeated_spans(documents(spark, rows)), compute_expected(rows, 200)
    )


def test_matches_require_full_window_within_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=900))
    rows = [(1, text), (2, f"<{text[:199]}>"), (3, f"<{text[300:500]}>")]
    rows += [(4, text[600:750]), (5, text[750:])]
    removed_bytes_df = remove_repeated_spans(documents(spark, rows)).selectExpr(
        "doc_id", "n_bytes - length(kept)"
    )
    assert_same_rows(removed_bytes_df, [(1, 200), (2, 0), (3, 200), (4, 0), (5, 0)])


@pytest.mark.parametrize(
    "sample_bytes", [1 << 26, 20_000], ids=["ranges", "hashed_ranges"]
)
def test_frequent_prefixes_are_compared_across_bucket_boundaries(
    spark, monkeypatch, sample_bytes
):
    monkeypatch.setattr(suffix_array, "SAMPLE_BYTES", sample_bytes)
    rows = SHARED_PASSAGE_ROWS[:60] + SHARED_PASSAGE_ROWS[-8:] + [(999, "ab" * 400)]
    assert_same_rows(
        remove_repeated_spans(documents(spark, rows), bucket_rows=4),
        compute_expected(rows, 200),
    )


@pytest.mark.parametrize("window", [5, 12, 45])
def test_custom_window_sizes_on_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices(["a", "b", "abaab" * 3], k=n))) for n in range(60)]
    result = remove_repeated_spans(documents(spark, rows), window, bucket_rows=16)
    assert_same_rows(result, compute_expected(rows, window))


def test_whole_characters_extends_spans_to_utf8_boundaries(spark):
    docs = documents(spark, [(1, "xé0123456789語y"), (2, "Ω0123456789誰")])
    result = remove_repeated_spans(docs, 10, whole_characters=True).select(
        "doc_id", "kept"
    )
    assert_same_rows(result, [(1, b"xy"), (2, b"")])


def test_sample_corpus_matches_brute_force(spark, small_dir):
    docs = read_corpus(spark, small_dir).select("doc_id", "text")
    assert_same_rows(
        remove_repeated_spans(docs, bucket_rows=200),
        compute_expected(docs.collect(), 200),
    )
