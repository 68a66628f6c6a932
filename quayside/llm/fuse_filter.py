"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 9 bits per key.

Each key maps to one slot in each of three consecutive segments, and those slots XOR to its 8-bit
fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import mix64


class FuseFilter(NamedTuple):
    """A serialized filter, where ``slots`` consists of segments of ``2 ** segment_bits`` bytes."""

    seed: int
    segment_bits: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``, which may contain duplicates. Sizing follows the paper."""
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment_bits = min(int(math.log(n, 3.33) + 2.25), 18)
        capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6, n))
        n_slots = max(math.ceil(capacity / 2**segment_bits), 3) << segment_bits
        for seed in count():
            slot_indices, fingerprints = _locate_slots(
                keys, seed, segment_bits, n_slots
            )
            layers = _peel(slot_indices, n_slots)
            if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
                break
        slots = np.zeros(n_slots, np.uint8)
        for key_indices, assigned_slots in reversed(layers):
            slots[assigned_slots] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
                slots[slot_indices[:, key_indices]]
            )
        return cls(seed, segment_bits, slots.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely not in the set."""
        slots = np.frombuffer(self.slots, np.uint8)
        slot_indices, fingerprints = _locate_slots(
            keys, self.seed, self.segment_bits, len(slots)
        )
        return np.bitwise_xor.reduce(slots[slot_indices]) == fingerprints


def _locate_slots(
    keys: np.ndarray, seed: int, segment_bits: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot indices, with shape ``(3, len(keys))``, and their fingerprints."""
    hashes = mix64(mix64(keys) + np.uint64(seed))
    segment = ((hashes >> 32) * np.uint64((n_slots >> segment_bits) - 2)) >> 32
    offset_hashes = mix64(hashes)
    slot_indices = [
        ((segment + i) << segment_bits)
        | ((offset_hashes >> 21 * i) & (2**segment_bits - 1))
        for i in range(3)
    ]
    return np.array(slot_indices).view(np.int64), hashes.astype(np.uint8)


def _peel(
    slot_indices: np.ndarray, n_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys in singleton slots, returning each layer's key and slot indices."""
    key_counts = np.bincount(slot_indices.ravel(), minlength=n_slots)
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(
        key_index_sums,
        slot_indices.ravel(),
        np.tile(np.arange(slot_indices.shape[1]), 3),
    )
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slot_indices[:, key_indices].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(key_indices, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
