"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm."""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlewright.llm.text_arrays import raw_bytes, span_hashes


class PerfectHash:
    """Maps n distinct keys onto n slots without collisions, so a lookup is a single probe.

    Buckets are processed largest first, and each gets the first multiplier that maps all its keys
    to free slots. Single-key buckets come last and directly encode a remaining free slot.
    """

    def __init__(self, keys: pa.Array):
        self._keys = keys
        size = len(keys)
        hashes = _hash_strings(keys)
        if size == 0 or len(set(hashes.tolist())) < size:
            raise ValueError("keys must be present and distinct")
        buckets = defaultdict(list)
        for key_hash in hashes.tolist():
            buckets[key_hash % size].append(key_hash)
        free_slots = set(range(size))
        self._displacements = np.ones(size, np.int64)
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                self._displacements[bucket] = ~free_slots.pop()
                continue
            for multiplier in count(1, 2):
                slots = {
                    _compute_slots(key_hash, multiplier, size) for key_hash in members
                }
                if len(slots) == len(members) and slots <= free_slots:
                    break
            self._displacements[bucket] = multiplier
            free_slots -= slots
        self._key_in_slot = np.argsort(self.slots(keys))

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. Unknown strings map to an arbitrary key's slot."""
        hashes = _hash_strings(strings)
        size = len(self._keys)
        displacements = self._displacements[hashes % size]
        displaced_slots = _compute_slots(
            hashes, displacements.view(np.uint64), size
        ).view(np.int64)
        return np.where(displacements < 0, ~displacements, displaced_slots)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the keys, or -1 if it is not found."""
        candidates = self._key_in_slot[self.slots(strings)]
        is_key = pc.equal(self._keys.take(candidates), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, candidates, -1)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    raw = raw_bytes(strings)
    return span_hashes(raw.values, raw.offsets[:-1], raw.lengths)


def _compute_slots(hashes, multiplier, size: int):
    return ((hashes * multiplier) >> 32 & 0xFFFFFFFF) % size
