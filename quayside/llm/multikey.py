"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across each level's partitions."""

import numpy as np

from quayside.llm import arrays

KEY_BYTES = 40


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int, groups: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the sort order and the offsets of its runs of equal suffixes. With ``groups``, suffixes
    are sorted by group first. Each level partitions every unsorted run three ways around a pivot
    key, and only the suffixes equal to the pivot advance to their next key.
    """
    groups = np.zeros(len(starts), np.int8) if groups is None else groups
    order = np.argsort(groups)
    group_offsets = arrays.find_run_offsets(groups[order])
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[group_offsets] = True

    key_width = min(depth, KEY_BYTES)
    key_view = arrays.sliding_byte_view(data, f"S{key_width}")
    rng = np.random.default_rng(0)
    run_starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    matched_bytes = np.zeros(len(run_starts), np.int64)
    while (is_unsorted := (sizes > 1) & (matched_bytes < depth)).any():
        run_starts = run_starts[is_unsorted]
        sizes = sizes[is_unsorted]
        matched_bytes = matched_bytes[is_unsorted]
        positions = arrays.concat_ranges(run_starts, sizes)
        suffix_ids = order[positions]
        offsets = arrays.lengths_to_offsets(sizes)
        run_ids = arrays.offsets_to_segment_ids(offsets)
        keys = key_view[
            starts[suffix_ids] + np.minimum(matched_bytes, depth - key_width)[run_ids]
        ]
        pivots = np.repeat(keys[offsets[:-1] + rng.integers(1 << 32) % sizes], sizes)
        partition_ids = 3 * run_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = suffix_ids[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids)
        nonempty_ids = np.flatnonzero(sizes)
        sizes = sizes[nonempty_ids]
        run_starts = positions[arrays.lengths_to_offsets(sizes)[:-1]]
        matched_bytes = matched_bytes[nonempty_ids // 3] + key_width * (
            nonempty_ids % 3 == 1
        )
        is_boundary[run_starts] = True
    return order, np.flatnonzero(is_boundary)
