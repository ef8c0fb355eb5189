"""Small numpy building blocks for the code that runs inside tasks."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers, the same on every machine."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments begins, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers from each start on, ``counts`` of them, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, as floats; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][filled], dtype=np.float64
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """A mask of the elements that differ from the one before."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each segment, and the offsets of these shorter segments."""
    ordered = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        ordered[start:end].sort()
    is_new = run_starts(ordered)
    is_new[offsets[offsets < len(ordered)]] = True
    kept = np.flatnonzero(is_new)
    return ordered[kept], np.searchsorted(kept, offsets)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets that links connect. ``roots`` names the least member of each element's set."""
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots[:] = jumped


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Segments as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Named arrays as an Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists, as one row per list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class IntegerMap:
    """A dictionary of non-negative integers that looks up a whole array at once, by linear probing.

    A slot holds a key and its value in 63 bits, so most lookups touch memory once.
    """

    def __init__(self, items: Mapping[int, int], default: int):
        self._default = default
        self._value_bits = max(items.values(), default=0).bit_length()
        slot_bits = (4 * len(items) + 1).bit_length()
        self._shift = np.uint64(64 - slot_bits)
        slots = [-1] * (2**slot_bits + len(items))
        for (key, value), slot in zip(
            items.items(),
            self._home(np.array([*items], np.int64)).tolist(),
            strict=True,
        ):
            while slots[slot] >= 0:
                slot += 1
            slots[slot] = key << self._value_bits | value
        self._slots = np.array(slots, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN) >> self._shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        found = self._slots.take(slots)
        probing = np.flatnonzero((found >> self._value_bits != keys) & (found >= 0))
        while len(probing):
            slots[probing] += 1
            found[probing] = probed = self._slots[slots[probing]]
            probing = probing[
                (probed >> self._value_bits != keys[probing]) & (probed >= 0)
            ]
        all_ones = 2**self._value_bits - 1
        return (found & all_ones) + (found < 0) * (self._default - all_ones)
