import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import crc32

from quayside import definitions
from quayside.llm import exact_dedup
from quayside.llm.exact_dedup import Snapshot, find_exact_duplicates, ingest
from quayside.llm.fuse_filter import FuseFilter
from quayside.llm.queries import exact_duplicate_groups
from quayside.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"
ROWS = EDGE_CASE_ROWS + [(n, make_text(n % 40 if n % 3 else 0, 20)) for n in range(300)]
ROWS += [
    (400, "a b"),
    (399, "a\t\n b"),
    (401, " a b"),
    (402, "a\u00a0b"),
    (403, "A b"),
    (404, " "),
]


def compute_expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            position == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for position, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50, 11_500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.arange(n_keys) * 7
    fuse_filter = FuseFilter.build(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(np.arange(100_000) * 7 + 1).mean() < 1.3 / 256
    assert n_keys < 100_000 or len(fuse_filter.slots) < 1.2 * n_keys


def test_keeps_smallest_id_per_duplicate_group(spark, as_if_huge):
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS), 3).select(*COLUMNS),
        compute_expected(ROWS),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda sha256: crc32(sha256) % 3)
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS)).select(*COLUMNS),
        compute_expected(ROWS),
    )


def test_reloaded_snapshot_takes_precedence_over_smaller_new_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 2)
    existing_docs = documents(spark, [(100 + n, f"text {n}") for n in range(10)])
    Snapshot.seal(existing_docs, ingest(existing_docs), str(tmp_path), shard_digests=4)
    new_docs = documents(spark, [(n, f"text  {n % 20}") for n in range(40)])
    result = ingest(new_docs, [Snapshot(existing_docs, str(tmp_path))]).select(
        "doc_id", "keep_id", "kept"
    )
    keep_ids = [n % 20 + 100 * (n % 20 < 10) for n in range(40)]
    assert_same_rows(
        result, [(n, keep_id, n == keep_id) for n, keep_id in enumerate(keep_ids)]
    )


def test_handles_empty_table_and_empty_snapshot(spark, tmp_path):
    empty_docs = documents(spark, [])
    result = find_exact_duplicates(empty_docs)
    assert result.isEmpty()
    snapshot = Snapshot.seal(empty_docs, result, str(tmp_path))
    assert ingest(documents(spark, [(1, "a")]), [snapshot]).first().kept


def test_sample_corpus_matches_sql_definition(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(small_dir, "documents")).create_view("documents")
        expected = conn.sql(definitions.load()["exact_duplicate_groups"]).fetchall()
    assert_same_rows(exact_duplicate_groups(spark, small_dir), expected)
