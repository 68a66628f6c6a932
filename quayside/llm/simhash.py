"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Each bit position gets a label of ``radius + 1`` bits, and each non-zero vector of that size defines
a mask: the positions whose label has an odd dot product with it. For any ``radius`` positions, at
least one vector is orthogonal to all their labels, so two fingerprints within that Hamming distance
match under its mask. This form of locality-sensitive hashing therefore has no false negatives.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from quayside.llm import arrays
from quayside.llm.corpus import row_key, materialize_table, select_texts
from quayside.llm.words import tokenize_on_whitespace
from quayside.operators.components import connected_components
from quayside.operators.groups import split_by_group_size, union_all
from quayside.operators.joins import skew_safe_join

BLOCK_BYTES = 1 << 20
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4, bucket_rows: int = 8192
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``row_key``, ``fingerprint`` (a long), ``component_id``
    (the group's smallest id; null if all its ids are null) and ``kept`` (true for the row with the
    group's smallest ``row_key`` and for exact duplicates of that row). A text that is null or has no
    words gets fingerprint 0 and is matched like any other. Other columns are ignored.
    """
    fingerprints = materialize_table(compute_fingerprints(docs, shingle_size))
    first_row = F.min(struct("row_key", "doc_id")).alias("first")
    distinct = materialize_table(fingerprints.groupBy("fingerprint").agg(first_row))
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), radius, bucket_rows)
    )
    with_root = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = materialize_table(
        with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical = materialize_table(
        with_root.groupBy("root").agg(F.min("first").alias("first"))
    )
    with_canonical = materialize_table(
        skew_safe_join(with_root.drop("first"), canonical, ["root"], "inner").drop(
            "root"
        )
    )
    return skew_safe_join(
        fingerprints, with_canonical, ["fingerprint"], "inner"
    ).select(
        "doc_id",
        "row_key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first.row_key") == col("row_key")).alias("kept"),
    )


def compute_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return the ``doc_id``, ``row_key`` and SimHash ``fingerprint`` of each row.

    A bit is set if it is set in over half the XXH64 hashes of the text's shingles, counting
    duplicates. A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch(batches, BLOCK_BYTES):
            fingerprints = _compute_majority_bits(
                *_hash_shingles(block["text"], shingle_size)
            )
            yield block.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    texts = select_texts(docs).withColumn("row_key", row_key())
    schema = "doc_id long, row_key struct<id: long, tie: long>, fingerprint long"
    return texts.mapInArrow(fingerprint_batches, schema)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges over distinct fingerprints with the same components as all pairs within ``radius``.

    Fingerprints that match under a mask form a bucket, which emits at most one edge per member.
    A bucket with more than about ``bucket_rows`` rows is subdivided: its members can only differ
    outside its mask, and another family of covering masks halves those bits.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bucket_offsets in _iter_complete_buckets(batches):
            yield _build_spanning_edges(values, bucket_offsets, radius)

    bucket_keys, edge_dfs = ["masked", "mask"], []
    oversized = fingerprints.withColumn("mask", lit(0).cast("long"))
    for level in count():
        masks = explode(lit(build_covering_masks(radius, level)))
        rows = oversized.withColumn("more", masks).selectExpr(
            "fingerprint", "mask | more AS mask"
        )
        rows = rows.distinct() if level else rows
        rows = rows.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))
        within_limit, oversized = split_by_group_size(rows, bucket_keys, bucket_rows)
        sorted_df = within_limit.repartition(*bucket_keys).sortWithinPartitions(
            *bucket_keys
        )
        edge_dfs.append(
            sorted_df.select("fingerprint", "mask").mapInArrow(
                build_edges, "a long, b long"
            )
        )
        if oversized is None:
            return union_all(edge_dfs)
        oversized = materialize_table(oversized.drop("masked"))


def build_covering_masks(radius: int, seed: int) -> np.ndarray:
    """Build masks of about 32 set bits such that any ``radius`` positions are all unset in some mask."""
    vectors = np.arange(1, 2 << radius)
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.resize(rng.permutation(vectors), 64))
    parity = np.bitwise_count(vectors[:, None] & labels) % 2
    return np.packbits(parity, axis=1).view(np.int64)[:, 0]


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words, doc_offsets = tokenize_on_whitespace(texts)
    delimited_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    data, byte_offsets = arrays.to_byte_buffer(delimited_words)
    n_words = np.diff(doc_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = arrays.concat_ranges(doc_offsets[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_size), n_shingles)
    slices = map(
        slice, memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1)
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().__getitem__, slices),
        repeat(HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(starts)), arrays.lengths_to_offsets(
        n_shingles
    )


def _compute_majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, counting one byte at a time."""
    n_texts = len(offsets) - 1
    bin_offsets = arrays.offsets_to_segment_ids(offsets) << 8
    bit_counts = [
        np.bincount(bin_offsets | byte, minlength=n_texts << 8).reshape(n_texts, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > np.diff(offsets)[:, None], axis=1
    ).view(np.int64)[:, 0]


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket offsets, buffering the last bucket in case it spans batches."""
    values = masks = np.empty(0, np.int64)
    for batch in batches:
        values = np.concatenate([values, batch["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        bucket_offsets = arrays.find_run_offsets(masks, values & masks)[:-1]
        yield values[: bucket_offsets[-1]], bucket_offsets
        values = values[bucket_offsets[-1] :]
        masks = masks[bucket_offsets[-1] :]
    yield values, np.array([0, len(values)])


def _build_spanning_edges(
    values: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Run union-find within each bucket and link each fingerprint to its component's first member."""
    left = np.arange(len(values))
    roots = left.copy()
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    for gap in range(1, np.diff(bucket_offsets).max(initial=0)):
        left = left[left + gap < bucket_ends[left]]
        candidates = left[roots[left] != roots[left + gap]]
        hamming_distances = np.bitwise_count(
            (values[candidates] ^ values[candidates + gap]).view(np.uint64)
        )
        matches = candidates[hamming_distances <= radius]
        while len(matches):
            left_roots = roots[matches]
            right_roots = roots[matches + gap]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while (roots != (ancestors := roots[roots])).any():
                roots = ancestors
            matches = matches[roots[matches] != roots[matches + gap]]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": values[non_roots], "b": values[roots[non_roots]]})
