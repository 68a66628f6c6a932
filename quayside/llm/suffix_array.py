"""Exact substring deduplication (Lee et al., 2022) using a distributed sort of all suffixes.

Suffixes are range-partitioned into equally sized buckets by splitters sampled from their prefixes,
and each bucket is sorted independently. See ``stretches`` for the definition of a prefix; ``lead``
is its length in bytes. A hot prefix that fills several buckets is salted to spread it evenly across
them. Its suffixes are then compared across bucket boundaries by sorting again on longer prefixes,
until the prefix covers the whole window.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from quayside.llm import arrays, stretches
from quayside.llm.corpus import row_key, materialize_table, select_texts
from quayside.operators.groups import union_all
from quayside.session import get_shuffle_partitions

INITIAL_PREFIX_BYTES = 32
BLOCK_BYTES = 2 << 20
SAMPLES_PER_BUCKET = 32
SAMPLE_BYTES = 64 << 20

# Converts a partition's rows into batches of stretches.
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Splitters(NamedTuple):
    """The upper-bound prefix of each range. Each range is hash-partitioned into ``fan`` buckets
    when the corpus needs more buckets than a sample of ``SAMPLE_BYTES`` can resolve."""

    leads: np.ndarray
    fan: int

    @property
    def n_buckets(self) -> int:
        return (len(self.leads) + 1) * self.fan

    def place(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each stretch's bucket and whether its prefix spans multiple buckets."""
        prefixes = stretches.get_prefixes(rows, self.leads.itemsize)
        first_range = np.searchsorted(self.leads, prefixes, "left")
        n_ranges = np.searchsorted(self.leads, prefixes, "right") - first_range
        sub_bucket = 0
        if self.fan > 1:
            weights = arrays.mix64(np.arange(1, prefixes.itemsize + 1)).view(np.int64)
            sub_bucket = (
                prefixes.view(np.uint8).reshape(-1, prefixes.itemsize).dot(weights)
                % self.fan
            )
        salt = _deterministic_random(rows) % (np.maximum(n_ranges, 1) * self.fan)
        return (
            first_range * self.fan + np.where(n_ranges > 1, salt, sub_bucket),
            n_ranges > 1,
        )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 200,
    passthrough_cols: Sequence[str] = (),
    whole_characters: bool = False,
    bucket_rows: int = 1 << 15,
    n_passes: int = 2,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte UTF-8 substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    All occurrences are removed, so duplicate texts and rows of at least ``window`` bytes end up empty.

    Returns one row per input row, including null ids: ``doc_id``, the ``passthrough_cols``,
    ``n_bytes``, ``removed`` (the maximal runs, as ``start`` and ``length``) and ``kept`` (the
    remaining bytes). With ``whole_characters``, runs are extended to character boundaries so that
    valid UTF-8 stays valid. Null text is treated as empty. Other columns are ignored.

    Each bucket holds about ``bucket_rows`` stretches. Buckets are shuffled in ``n_passes``
    sequential passes; each extra pass rescans the texts but lowers peak disk usage.
    """
    if window < 2:
        raise ValueError("a repeated passage has at least two bytes")
    texts = select_texts(docs, passthrough_cols).withColumn("row_key", row_key())
    spans = _find_repeated_spans(
        texts.select("row_key.*", "text"), window, bucket_rows, n_passes
    )
    spans_by_doc = spans.groupBy(struct("id", "tie").alias("row_key"))
    spans_by_doc = spans_by_doc.agg(
        array_sort(collect_set(struct("start", "length"))).alias("spans")
    )

    def remove_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch(batches, BLOCK_BYTES):
            removed_spans, remaining_bytes = _remove_spans(
                batch["text"], batch["spans"], whole_characters
            )
            passthrough = batch.drop_columns(["text", "spans"])
            yield passthrough.append_column("removed", removed_spans).append_column(
                "kept", remaining_bytes
            )

    joined = texts.join(spans_by_doc, "row_key", "left").drop("row_key")
    joined = joined.withColumns(
        {
            "spans": coalesce("spans", array()),
            "n_bytes": octet_length("text").cast("long"),
        }
    )
    added_fields = StructType.fromDDL(
        "removed array<struct<start: long, length: long>>, kept binary"
    )
    return joined.mapInArrow(
        remove_partition_spans,
        StructType([*joined.drop("text", "spans").schema, *added_fields]),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_rows: int, n_passes: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    pending = texts
    lead = min(window, INITIAL_PREFIX_BYTES)
    transform = _make_text_transform(window, lead)
    span_dfs = []
    while True:
        result = _sort_in_buckets(
            pending, transform, window, lead, bucket_rows, n_passes
        )
        span_dfs.append(result.filter(col("bytes").isNull()))
        pending = result.filter(col("bytes").isNotNull())
        if pending.isEmpty():
            return union_all(span_dfs)
        if lead == window:
            # Each bucket has emitted one copy of the suffix it shares with adjacent buckets.
            duplicates = pending.groupBy("bytes").count().filter(col("count") > 1)
            return union_all(
                [*span_dfs, pending.join(duplicates, "bytes", "left_semi")]
            )
        n_candidates = window - lead + 1
        lead = window - math.isqrt(n_candidates) + 1 if n_candidates > 16 else window
        transform = _make_boundary_transform(window, lead)


def _make_text_transform(window: int, lead: int) -> BatchTransform:
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch(batches, BLOCK_BYTES):
            yield from stretches.from_texts(batch, window, lead)

    return transform


def _make_boundary_transform(window: int, lead: int) -> BatchTransform:
    return lambda batches: (
        stretches.extend_prefixes(batch, window, lead) for batch in batches
    )


def _deterministic_random(rows: pa.RecordBatch) -> np.ndarray:
    """Return a pseudorandom number per row that is stable across task retries."""
    return (arrays.mix64(rows["tie"].to_numpy() + rows["start"].to_numpy()) >> 1).view(
        np.int64
    )


def _sample_splitters(
    rows: DataFrame, transform: BatchTransform, lead: int, bucket_rows: int
) -> Splitters:
    samples_per_bucket = min(SAMPLES_PER_BUCKET, bucket_rows)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in transform(batches):
            distinct, _ = stretches.deduplicate_stretches(batch)
            is_sampled = (
                _deterministic_random(distinct)
                < samples_per_bucket / bucket_rows * 2**63
            )
            prefixes = stretches.get_prefixes(distinct, lead)[is_sampled]
            offsets = np.arange(len(prefixes) + 1) * lead
            yield pa.record_batch(
                {"lead": arrays.from_byte_buffer(prefixes.view(np.uint8), offsets)}
            )

    samples = materialize_table(rows.mapInArrow(sample_prefixes, "lead binary"))
    fanout = samples.count() * lead // SAMPLE_BYTES + 1
    prefixes = samples.sample(1 / fanout, seed=0).toArrow()["lead"].combine_chunks()
    prefixes = np.sort(arrays.to_byte_buffer(prefixes)[0].view(f"S{lead}"))
    return Splitters(prefixes[samples_per_bucket::samples_per_bucket].copy(), fanout)


def _sort_in_buckets(
    rows: DataFrame,
    transform: BatchTransform,
    window: int,
    lead: int,
    bucket_rows: int,
    n_passes: int,
) -> DataFrame:
    """Return the repeated spans found within buckets, plus the stretches on bucket boundaries."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    splitters = _sample_splitters(rows, transform, lead, bucket_rows)
    n_buckets = splitters.n_buckets
    n_passes = min(n_passes, math.ceil(n_buckets / (2 * parallelism)))
    buckets_per_pass = math.ceil(n_buckets / n_passes)
    n_tasks = min(
        buckets_per_pass,
        max(
            get_shuffle_partitions(rows.sparkSession),
            min(buckets_per_pass // 4, 1 << 20),
        ),
    )

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sort_bucket(batches, window, lead, 4 * bucket_rows)

    def run_pass(pass_index: int) -> DataFrame:
        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in transform(batches):
                distinct, spans = stretches.deduplicate_stretches(batch)
                random_assignment = _deterministic_random(spans) % n_buckets, np.zeros(
                    len(spans), bool
                )
                assignments = (distinct, *splitters.place(distinct)), (
                    spans,
                    *random_assignment,
                )
                for output, bucket, on_boundary in assignments:
                    output = output.append_column(
                        "bucket", pa.array(bucket // n_passes, pa.int32())
                    )
                    output = output.append_column("on_boundary", pa.array(on_boundary))
                    yield output.filter(bucket % n_passes == pass_index)

        bucketed = rows.mapInArrow(
            assign_buckets, f"{stretches.SCHEMA}, bucket int, on_boundary boolean"
        )
        buckets = bucketed.repartitionById(n_tasks, "bucket").groupBy("bucket")
        return materialize_table(buckets.applyInArrow(sort_bucket, stretches.SCHEMA))

    return union_all(map(run_pass, range(n_passes)))


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], window: int, lead: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket. If oversized, process it in chunks and treat all stretches as boundary rows."""
    chunks = arrays.rebatch(
        batches, max_rows, lambda batch: np.ones(len(batch), np.int64)
    )
    first_chunk = next(chunks)
    for chunk in chain([first_chunk], chunks):
        is_span = chunk["bytes"].is_null().to_numpy(zero_copy_only=False)
        distinct, spans = stretches.deduplicate_stretches(chunk.filter(~is_span))
        is_deferred = distinct["on_boundary"].to_numpy(zero_copy_only=False) | (
            len(first_chunk) == max_rows
        )
        yield chunk.filter(is_span).select(spans.column_names)
        yield distinct.filter(is_deferred).select(spans.column_names)
        yield spans
        yield stretches.find_repeated_spans(distinct.filter(~is_deferred), window, lead)


def _remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> tuple[pa.Array, pa.Array]:
    """Merge each text's sorted spans into maximal runs; return the runs and the remaining bytes."""
    data, offsets = arrays.to_byte_buffer(texts)
    row_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts, ends = (
        starts + offsets[row_indices],
        starts + offsets[row_indices] + lengths,
    )
    for _ in range(3 if whole_characters else 0):
        # A UTF-8 character has up to three continuation bytes (10xxxxxx).
        starts -= (data[starts] >> 6 == 2) & (starts > offsets[row_indices])
        ends += (data.take(ends, mode="clip") >> 6 == 2) & (
            ends < offsets[row_indices + 1]
        )

    # Add a virtual one-byte gap after each text so that runs from adjacent texts are not merged.
    starts = starts + row_indices
    max_ends = np.maximum.accumulate(ends + row_indices)
    run_offsets = arrays.find_run_offsets(np.cumsum(starts > np.roll(max_ends, 1)))
    row_indices = row_indices[run_offsets[:-1]]
    starts = starts[run_offsets[:-1]] - row_indices
    ends = max_ends[run_offsets[1:] - 1] - row_indices

    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - starts], ["start", "length"]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    remaining_bytes = arrays.from_byte_buffer(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )
    return pa.ListArray.from_arrays(span_offsets, removed_spans), remaining_bytes
