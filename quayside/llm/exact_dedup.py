"""Incremental exact deduplication of a corpus that arrives in batches.

Each finished batch is sealed as an immutable snapshot: the digests of its retained texts and binary
fuse filters over them. A new batch's digests are prefiltered, and only the positives are joined to
the snapshot's exact digests. Texts are fetched and compared byte by byte only when a digest matches
the snapshot or is duplicated within the batch, so a hash collision never merges distinct texts.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    explode,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
)

from quayside.llm.corpus import (
    filter_by_row_keys,
    row_key,
    materialize_table,
    select_texts,
)
from quayside.llm.fuse_filter import FuseFilter
from quayside.operators.groups import union_all
from quayside.operators.joins import skew_safe_join
from quayside.sources.scratch import scratch_folder

SHARD_DIGESTS = 1 << 20
FILTER_SCHEMA = "shard long, seed long, segment_bits long, slots binary"
ENTRY_SCHEMA = "digest long, row_key struct<id: long, tie: long>"


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of ``documents`` and the ``folder`` containing its index."""

    documents: DataFrame
    folder: str

    @classmethod
    def seal(
        cls,
        batch: DataFrame,
        decisions: DataFrame,
        folder: str,
        shard_digests: int = SHARD_DIGESTS,
    ) -> "Snapshot":
        """Index the batch rows kept by ``ingest``. The folder must not already contain an index."""

        def build_shard_filter(key: tuple, digests: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(digests["digest"].to_numpy())
            return pa.Table.from_pylist(
                [{"shard": key[0].as_py(), **fuse_filter._asdict()}]
            )

        entries = decisions.filter("kept").select("digest", "row_key")
        entries.write.parquet(f"{folder}/entries")
        n_shards = entries.count() // shard_digests + 1
        sharded = entries.select("digest", pmod("digest", lit(n_shards)).alias("shard"))
        filters = sharded.groupBy("shard").applyInArrow(
            build_shard_filter, FILTER_SCHEMA
        )
        filters.withColumn("n_shards", lit(n_shards)).write.parquet(f"{folder}/filters")
        return cls(batch, folder)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter a materialized table of distinct digests to those the snapshot may contain.

        Each digest is checked against its shard's filter. If the input is larger than the snapshot,
        the filters are replicated so that no task gets much more than ``SHARD_DIGESTS`` digests.
        """

        def probe_filters(queries: pa.Table, filters: pa.Table) -> pa.Table:
            is_candidate = np.zeros(len(queries), bool)
            for row in filters.select(FuseFilter._fields).to_pylist():
                is_candidate |= FuseFilter(**row).may_contain(
                    queries["digest"].to_numpy()
                )
            return queries.select(["digest"]).filter(is_candidate)

        filters = self._read("filters", f"{FILTER_SCHEMA}, n_shards int")
        n_shards = (filters.select("n_shards").first() or [1])[0]
        n_replicas = digests.count() // (n_shards * SHARD_DIGESTS) + 1
        queries = digests.select(
            "digest", pmod("digest", lit(n_shards * n_replicas)).alias("part")
        )
        bucket_ids = sequence("shard", lit(n_shards * n_replicas - 1), lit(n_shards))
        replicated_filters = filters.withColumn("part", explode(bucket_ids)).groupBy(
            "part"
        )
        return (
            queries.groupBy("part")
            .cogroup(replicated_filters)
            .applyInArrow(probe_filters, "digest long")
        )

    def texts_with(self, digests: DataFrame) -> DataFrame:
        """Return the retained rows matching the materialized ``digests``, with normalized text."""
        matches = self._read("entries", ENTRY_SCHEMA).join(
            self.screen(digests), "digest", "left_semi"
        )
        return _fetch_by_keys(self.documents, materialize_table(matches))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.documents.sparkSession.read.schema(schema).parquet(
            f"{self.folder}/{name}"
        )


def ingest(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Flag duplicate texts in a new batch, both within the batch and against earlier snapshots.

    Returns one materialized row per input row: ``doc_id``, ``row_key``, ``digest``,
    ``text_sha256``, ``keep_id`` and ``keep_key`` (of the canonical row) and ``kept``. Snapshot rows
    take precedence, then the smallest new id, with nulls last. Exactly one of a set of identical
    rows is kept. Null text is treated as empty. Other columns are ignored.
    """
    digests = materialize_table(_with_digest(_with_row_key(batch)).drop("text"))
    digest_counts = materialize_table(digests.groupBy("digest").count())
    snapshot_matches = [
        materialize_table(snapshot.texts_with(digest_counts)) for snapshot in snapshots
    ]
    duplicate_digests = digest_counts.filter(col("count") > 1)
    candidate_digests = union_all(
        rows.select("digest") for rows in (duplicate_digests, *snapshot_matches)
    )
    candidate_keys = materialize_table(
        skew_safe_join(digests, candidate_digests, ["digest"], "left_semi").select(
            "row_key"
        )
    )
    candidates = materialize_table(
        _fetch_by_keys(batch, candidate_keys).withColumn(
            "serial", monotonically_increasing_id()
        )
    )

    def select_with_priority(
        rows: DataFrame, is_new: bool, row_id: Column
    ) -> DataFrame:
        priority = struct(
            lit(is_new).alias("is_new"), "row_key", row_id.alias("serial"), "doc_id"
        )
        return rows.select(
            "digest", col("text").alias("kept_text"), priority.alias("keeper")
        )

    snapshot_candidates = [
        select_with_priority(rows, False, lit(-1).cast("long"))
        for rows in snapshot_matches
    ]
    groups = union_all(
        [select_with_priority(candidates, True, col("serial")), *snapshot_candidates]
    )
    groups = materialize_table(
        groups.groupBy("digest", "kept_text").agg(F.min("keeper").alias("keeper"))
    )
    verified_rows = skew_safe_join(candidates, groups, ["digest"], "inner").filter(
        "text = kept_text"
    )
    verified_rows = verified_rows.select(
        *digests.columns,
        col("keeper.doc_id").alias("keep_id"),
        col("keeper.row_key").alias("keep_key"),
        (col("keeper.serial") == col("serial")).alias("kept"),
    )
    unique_rows = filter_by_row_keys(digests, candidate_keys, "left_anti").withColumns(
        {"keep_id": col("doc_id"), "keep_key": col("row_key"), "kept": lit(True)}
    )
    return materialize_table(verified_rows.unionByName(unique_rows))


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Flag duplicates across a whole table, ingesting it in ``batches`` ascending id ranges.

    Returns the columns of ``ingest`` plus ``group_size``, the number of rows with equal text.
    The smallest id in each group is kept, regardless of the number of batches.
    """
    doc_id = col("doc_id")
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        quantiles
        and docs.agg(percentile_approx(doc_id, quantiles, 100 * batches)).first()[0]
    )
    remaining, snapshots, decisions = docs, [], []
    for boundary in sorted(set(boundaries or ())):
        batch = remaining.filter(doc_id <= boundary)
        remaining = docs.filter((doc_id > boundary) | doc_id.isNull())
        decisions.append(ingest(batch, snapshots))
        folder = scratch_folder(docs.sparkSession, "snapshot")
        snapshots.append(Snapshot.seal(batch, decisions[-1], folder))
    all_decisions = union_all([*decisions, ingest(remaining, snapshots)])
    duplicate_counts = materialize_table(
        all_decisions.filter(~col("kept")).groupBy("keep_key").count()
    )
    with_counts = skew_safe_join(all_decisions, duplicate_counts, ["keep_key"], "left")
    return with_counts.withColumn("group_size", coalesce("count", lit(0)) + 1).drop(
        "count"
    )


def digest_of(sha256: Column) -> Column:
    """Return the first 60 bits of a hexadecimal SHA-256 as a long."""
    return conv(substring(sha256, 1, 15), 16, 10).cast("long")


def _with_row_key(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("row_key", row_key())


def _with_digest(rows: DataFrame) -> DataFrame:
    # Single spaces are already normalized, so the pattern skips them.
    rows = rows.withColumn("text", regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    rows = rows.withColumn("text_sha256", sha2("text", 256))
    return rows.withColumn("digest", digest_of(col("text_sha256")))


def _fetch_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return _with_digest(filter_by_row_keys(_with_row_key(docs), keys, "left_semi"))
