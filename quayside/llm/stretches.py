"""A compact shuffle encoding for suffixes, and repeated-span detection within a bucket.

Only the first ``window`` bytes of a suffix are compared. Its *anchor* is a position determined by
those bytes alone, and its *prefix* is the ``prefix_len`` bytes starting at the anchor, so equal
suffixes have equal prefixes. Adjacent suffixes usually share an anchor and are shuffled as one
contiguous *stretch* of text, which costs about three bytes per suffix instead of ``window``.

In each row, ``id`` and ``tie`` identify the document, and ``start`` and ``length`` the byte range.
``anchor`` is relative to ``start``. A row with null ``bytes`` is a span known to be repeated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import arrays
from quayside.llm.multikey import multikey_quicksort

SCHEMA = "id long, tie long, start int, length int, anchor int, bytes binary"

# Number of suffixes processed per chunk.
SLICE = 1 << 17


def from_texts(
    batch: pa.RecordBatch, window: int, prefix_len: int
) -> Iterator[pa.RecordBatch]:
    """Encode all suffixes of at least ``window`` bytes as stretches anchored at their minimizers."""
    data, offsets = arrays.to_byte_buffer(batch["text"])
    source_batch = batch.append_column(
        "start", pa.array(np.zeros(len(batch), np.int32))
    )
    ngrams = arrays.sliding_byte_view(data, "<u8" if prefix_len >= 8 else "u1")
    n_candidates = window - prefix_len + 1
    for chunk_start in range(0, len(data) - window + 1, SLICE):
        starts = np.clip(offsets[:-1], chunk_start, chunk_start + SLICE)
        ends = np.clip(offsets[1:] - window + 1, starts, chunk_start + SLICE)
        suffixes = arrays.concat_ranges(starts, ends - starts)
        anchors = _find_minimizers(
            ngrams[chunk_start : chunk_start + SLICE + n_candidates], n_candidates
        )
        yield _group_by_anchor(
            source_batch,
            data,
            offsets,
            suffixes,
            chunk_start + anchors[suffixes - chunk_start],
            window,
        )


def extend_prefixes(
    batch: pa.RecordBatch, window: int, prefix_len: int
) -> pa.RecordBatch:
    """Re-encode the same suffixes as shorter stretches with longer prefixes."""
    data, offsets = arrays.to_byte_buffer(batch["bytes"])
    suffix_counts = np.diff(offsets) - window + 1
    suffixes = arrays.concat_ranges(offsets[:-1], suffix_counts)
    distances = (
        np.repeat(offsets[:-1] + batch["anchor"].to_numpy(), suffix_counts) - suffixes
    )
    return _group_by_anchor(
        batch,
        data,
        offsets,
        suffixes,
        suffixes + distances % (window - prefix_len + 1),
        window,
    )


def get_prefixes(batch: pa.RecordBatch, prefix_len: int) -> np.ndarray:
    """Return the prefix of each stretch as a fixed-width NumPy byte string."""
    data, offsets = arrays.to_byte_buffer(batch["bytes"])
    return arrays.sliding_byte_view(data, f"S{prefix_len}")[
        offsets[:-1] + batch["anchor"].to_numpy()
    ]


def deduplicate_stretches(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the distinct stretches, and the spans of all stretches that occur more than once."""
    codes = pc.dictionary_encode(batch["bytes"]).indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicates = np.flatnonzero(counts[codes] > 1)
    starts, lengths = (
        batch[name].to_numpy()[duplicates] for name in ("start", "length")
    )
    return batch.take(first_indices) if len(duplicates) else batch, _build_span_batch(
        batch, duplicates, starts, starts + lengths
    )


def find_repeated_spans(
    batch: pa.RecordBatch, window: int, prefix_len: int
) -> pa.RecordBatch:
    """Sort a bucket's suffixes and return the spans of the duplicates.

    Stretches are sorted by prefix first. Only those that share a prefix are expanded into suffixes,
    which are sorted by distance to the anchor and then by their bytes.
    """
    data, offsets = arrays.to_byte_buffer(batch["bytes"])
    max_distances = batch["anchor"].to_numpy()
    anchors = offsets[:-1] + max_distances
    order, run_offsets = multikey_quicksort(data, anchors, prefix_len)
    shares_prefix = np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))
    order = order[shares_prefix]
    run_ids = arrays.offsets_to_segment_ids(run_offsets)[shares_prefix]
    suffix_counts = np.diff(offsets)[order] - window + 1
    distance_ends = max_distances[order] + 1

    is_repeated = np.zeros(len(data), bool)
    band_size = max(window * SLICE // max(suffix_counts.sum(), 1), 1)
    for band_start in range(0, window - prefix_len + 1, band_size):
        min_distances = np.clip(
            distance_ends - suffix_counts, band_start, band_start + band_size
        )
        band_counts = (
            np.clip(distance_ends, min_distances, band_start + band_size)
            - min_distances
        )
        distances = arrays.concat_ranges(min_distances, band_counts)
        suffixes = np.repeat(anchors[order], band_counts) - distances
        group_ids = np.repeat(run_ids * window, band_counts) + distances
        suffix_order, match_offsets = multikey_quicksort(
            data, suffixes, window, group_ids
        )
        is_repeated[
            suffixes[
                suffix_order[
                    np.repeat(np.diff(match_offsets) > 1, np.diff(match_offsets))
                ]
            ]
        ] = True

    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
    return _build_span_batch(
        batch, row_indices, starts + shift, ends + shift + window - 1
    )


def _find_minimizers(ngrams: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of ``n_candidates`` n-grams."""
    minimizers = (ngrams + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return minimizers.view(np.int64) & 0xFFFFFFFF


def _group_by_anchor(
    source_batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    suffixes: np.ndarray,
    anchors: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build one stretch for each run of suffixes that share an anchor."""
    run_offsets = arrays.find_run_offsets(anchors)
    buffer_starts = suffixes[run_offsets[:-1]]
    lengths = np.diff(run_offsets) + window - 1
    row_indices = np.searchsorted(offsets, buffer_starts, "right") - 1
    starts = (
        source_batch["start"].to_numpy()[row_indices]
        + buffer_starts
        - offsets[row_indices]
    )
    views = pa.LargeListViewArray.from_arrays(buffer_starts, lengths, data)
    payload = arrays.from_byte_buffer(
        views.flatten().to_numpy(), arrays.lengths_to_offsets(lengths)
    )
    return _build_record_batch(
        source_batch,
        row_indices,
        starts,
        lengths,
        anchors[run_offsets[:-1]] - buffer_starts,
        payload,
    )


def _build_span_batch(
    source_batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build rows for repeated spans, merging each span into the previous one if it extends it."""
    extends_previous = (
        (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
        & (ends[:-1] <= ends[1:])
    )
    group_ids = arrays.lengths_to_offsets(~extends_previous)[: len(starts)]
    run_offsets = arrays.find_run_offsets(
        group_ids,
        *(source_batch[name].to_numpy()[row_indices] for name in ("id", "tie")),
    )
    row_indices, starts, ends = (
        row_indices[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        ends[run_offsets[1:] - 1],
    )
    null_payload = pa.nulls(len(row_indices), pa.binary())
    return _build_record_batch(
        source_batch,
        row_indices,
        starts,
        ends - starts,
        np.zeros_like(starts),
        null_payload,
    )


def _build_record_batch(
    source_batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
    payload: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": source_batch["id"].take(row_indices),
            "tie": source_batch["tie"].take(row_indices),
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors.astype(np.int32),
            "bytes": payload,
        }
    )
