"""Task-local ragged arrays: many short segments in one flat array, delimited by ``offsets``."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead in bytes, so that empty texts also count toward the batch size.
ROW_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    positions = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets for a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def text_weights(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate each row's size as the byte length of ``text`` plus the per-row overhead."""
    return pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES


def rebatch(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], np.ndarray] = text_weights,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches smaller than ``target_size`` plus one row."""
    buffered, buffered_size = [], 0
    for batch in batches:
        offsets = buffered_size + lengths_to_offsets(size_fn(batch))
        for start, end in pairwise(find_run_offsets(offsets[:-1] // target_size)):
            buffered.append(batch[start:end])
            if offsets[end] // target_size > offsets[start] // target_size:
                yield pa.concat_batches(buffered)
                buffered = []
        buffered_size = offsets[-1] % target_size
    if buffered:
        yield pa.concat_batches(buffered)
