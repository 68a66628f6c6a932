import itertools
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from quayside.llm import spot_signatures as spots
from quayside.llm.corpus import read_corpus, row_key, materialize_table
from tests.compare import assert_distributed, assert_same_rows, get_physical_plan
from tests.llm.groups import find_connected_components
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text, make_near_duplicate
from tests.usage import measured

COMMON = set(spots.COMMON_WORDS)
CORPUS_ROWS = (
    EDGE_CASE_ROWS
    + [(3 * n, make_text(n, n % 40)) for n in range(200)]
    + [(7, "x")] * 60
)


def signatures(text: str | None, distance: int = 1, chain_length: int = 2) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchored_signatures = set()
    for i, word in enumerate(words):
        content_words = (
            words[n] for n in range(i + 1, len(words)) if words[n] not in COMMON
        )
        chain = list(
            itertools.islice(
                content_words, distance - 1, distance * chain_length, distance
            )
        )
        if word in COMMON and chain:
            anchored_signatures.add((word, *chain))
    shingles = {
        tuple(words[i : i + distance * chain_length + 1 : distance])
        for i in range(len(words))
    }
    return anchored_signatures or shingles or {text or ""}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_signatures_skip_stop_words_and_ignore_unanchored_text(spark):
    rows = [
        (1, "Home News Login. The cat sat on a mat"),
        (2, "Shop Cart: the CAT, sat on a mat!"),
        (3, "The cat sat on a rug"),
    ]
    signatures_df = documents(spark, rows).select(spots.spot_signatures(col("text")))
    first, second, third = (set(row[0]) for row in signatures_df.collect())
    assert len(first) == 3 and first == second and len(first & third) == 1


@pytest.mark.parametrize(("distance", "chain"), [(2, 2), (1, 3)])
def test_custom_distance_and_chain_length(spark, distance, chain):
    signatures_col = spots.spot_signatures(col("text"), distance=distance, chain=chain)
    expected = [
        (doc_id, len(signatures(text, distance, chain)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", size(signatures_col)),
        expected,
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[5:6], CORPUS_ROWS], ids=["empty", "single", "many"]
)
def test_similarity_to_next_and_edited_text_matches_reference(spark, rows):
    docs = documents(spark, rows)
    ordered = docs.orderBy(row_key()).select("doc_id", "text").fillna("").collect()
    expected = []
    for (doc_id, text), (_, next_text) in zip(ordered, ordered[1:] + ordered[:1]):
        similarities = [
            jaccard(signatures(text), signatures(other))
            for other in (next_text, text[:200])
        ]
        expected.append((doc_id, next_text, *similarities, similarities[1] >= 0.8))
    paired_df = spots.compare_with_next(docs).withColumn(
        "edited_text", F.left("text", lit(200))
    )
    columns = "doc_id", "next_text", "near_next", "near_edited", "still_matches"
    assert_same_rows(spots.compare_versions(paired_df).select(*columns), expected)


def test_clustering_matches_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (n, make_near_duplicate(make_text(n % 4, 200), n, n % 13)) for n in range(120)
    ]
    rows += [(200 + n, make_text(9, 400)[: 2000 - 90 * n]) for n in range(20)]
    signature_sets = [signatures(text) for _, text in rows]
    cluster_ids = find_connected_components(
        [row[0] for row in rows], signature_sets, lambda *pair: jaccard(*pair) >= 0.8
    )
    expected = [(row[0], cluster_id) for row, cluster_id in zip(rows, cluster_ids)]
    assert_same_rows(spots.cluster_near_duplicates(documents(spark, rows)), expected)


def test_clustering_empty_input_returns_no_rows(spark):
    assert spots.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_compare_with_next_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    result = spots.compare_with_next(read_corpus(spark, small_dir))
    assert_distributed(result)
    assert get_physical_plan(result).count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_clustering_bounds_shuffle_bytes_per_signature(spark):
    rows = [(n, " ".join(f"the w{n}x{i}" for i in range(200))) for n in range(500)]
    docs = materialize_table(documents(spark, rows))
    with measured(spark) as usage:
        clusters = spots.cluster_near_duplicates(docs).collect()
    assert sorted(clusters) == [(n, n) for n in range(500)]
    assert 0 < usage.shuffled < 500 * 200 * 32
