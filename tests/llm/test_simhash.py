import itertools
import random

import numpy as np
import pytest
import xxhash

from quayside.llm.simhash import (
    build_covering_masks,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows
from tests.llm.groups import find_connected_components
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    make_near_duplicate,
    tokenize_words,
)


def simhash(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    bit_combinations = itertools.combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, bit_combinations), np.uint64)
    for mask in build_covering_masks(radius, 0).view(np.uint64):
        differences = differences[differences & mask != 0]
    assert not len(differences)


def test_near_duplicate_groups_match_brute_force(spark, any_size):
    rows = EDGE_CASE_ROWS + [
        (n, make_near_duplicate(make_text(n % 5, 300), n, n % 7)) for n in range(150)
    ]
    ids = [row[0] for row in rows]
    fingerprints = [simhash(text) for _, text in rows]
    components = find_connected_components(
        ids, fingerprints, lambda *pair: hamming_distance(*pair) <= 4
    )
    assert 15 < len(set(components)) < len(set(fingerprints)) - 15
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    columns = "doc_id", "fingerprint", "component_id"
    assert_same_rows(groups_df.select(*columns), zip(ids, fingerprints, components))


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(1)
    fingerprints = sorted(
        {sum(1 << bit for bit in rng.sample(range(24), 5)) for _ in range(500)}
    )
    df = from_records(spark, zip(fingerprints), "fingerprint long")
    edges = {
        frozenset(edge)
        for edge in find_near_duplicate_edges(df, radius=2, bucket_rows=12).collect()
    }
    actual = find_connected_components(
        fingerprints, fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert actual == find_connected_components(
        fingerprints, fingerprints, lambda *pair: hamming_distance(*pair) <= 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
