"""Helpers for the work inside tasks, on Arrow and numpy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays are many times the size of their text, so a task takes on this much text at a time.
CHUNK_BYTES = 1 << 19

# 2**64 over the golden ratio: multiplying by it mixes all bits of a number into its high ones.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some items starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs of whole items, each no larger than `limit` but for its last item."""
    runs = lengths_to_offsets(sizes)[:-1] // limit
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut strings or binaries into runs of about `limit` bytes."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Lists of the given lengths from values that are laid end to end."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class HashTable:
    """A fixed map from distinct 64-bit keys to 32-bit values, with linear probing for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = (3 * len(keys) + 1).bit_length()
        self._missing = missing
        self._shift = np.uint64(64 - bits)
        homes = self._homes(keys)
        steps = np.arange(len(keys))
        order = np.argsort(homes)
        # In the order of their homes, each key takes its home or the slot after the key before it.
        slots = np.maximum.accumulate(homes[order] - steps) + steps
        size = slots.max(initial=1 << bits) + 2
        self._keys = np.zeros(size, np.uint64)
        self._values = np.full(size, missing, np.int32)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or `missing`."""
        slots = self._homes(keys)
        found = self._values[slots]
        probing = np.flatnonzero((self._keys[slots] != keys) & (found != self._missing))
        while len(probing):
            slots[probing] += 1
            found[probing] = self._values[slots[probing]]
            probing = probing[
                (self._keys[slots[probing]] != keys[probing])
                & (found[probing] != self._missing)
            ]
        return found

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)
