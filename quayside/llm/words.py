"""Vectorized word tokenization of text batches that avoids creating a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import arrays

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        _SPACE if b <= 32 else _LETTER if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TermMatrix(NamedTuple):
    """A CSR document-term matrix holding each row's sorted ``terms`` and their ``values``."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def hash_words(
    texts: pa.Array, prefix_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, ...]:
    """Return 64-bit word hashes, per-text offsets and one hash array per prefix length.

    A word is a run of letters, digits and non-ASCII characters, or a run of punctuation, with A-Z
    lowercased. Prefix lengths are in bytes. Each word or prefix is hashed from its length and its
    first and last eight bytes.
    """
    data, text_offsets = arrays.to_byte_buffer(pc.ascii_lower(texts))
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != _SPACE)
    starts = run_offsets[word_runs]
    word_lengths = run_offsets[word_runs + 1] - starts
    uint64_view = arrays.sliding_byte_view(np.pad(data, (0, 8)), "<u8")

    def hash_prefixes(lengths: np.ndarray) -> np.ndarray:
        n_bytes = np.minimum(lengths, 8)
        mask = _LOW_BYTE_MASKS[n_bytes]
        head_hash = arrays.mix64(uint64_view[starts] & mask) + lengths.view(np.uint64)
        return arrays.mix64(
            head_hash ^ (uint64_view[starts + lengths - n_bytes] & mask)
        )

    prefix_hashes = (
        hash_prefixes(np.minimum(word_lengths, length)) for length in prefix_lengths
    )
    return (
        hash_prefixes(word_lengths),
        np.searchsorted(starts, text_offsets),
        *prefix_hashes,
    )


def count_terms(
    hashes: np.ndarray, row_ids: np.ndarray, n_rows: int, bits: int
) -> TermMatrix:
    """Count term frequencies per row, using the top ``bits`` bits of each hash as the term ID."""
    keys = (row_ids << bits) | (hashes >> (64 - bits)).view(np.int64)
    keys.sort()
    run_offsets = arrays.find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    row_offsets = np.searchsorted(keys, np.arange(n_rows + 1) << bits)
    return TermMatrix(keys & ((1 << bits) - 1), np.diff(run_offsets), row_offsets)
