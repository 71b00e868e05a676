"""Moving between Arrow columns and flat NumPy arrays inside tasks, with no loop over values."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of all lists, one list after the other."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value in consecutive segments of these lengths, its segment and its place there."""
    segments = np.repeat(np.arange(len(lengths)), lengths)
    return segments, np.arange(len(segments)) - segment_offsets(lengths)[segments]


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    starts = np.ones(len(ordered), dtype=bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(starts)


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """`np.argsort` of 64-bit integers, in half the time if they are hashes.

    A plain sort with each key's place in its low bits leaves next to nothing for the exact sort.
    """
    low_bits = (1 << len(keys).bit_length()) - 1
    nearly = np.sort(keys & ~low_bits | np.arange(len(keys))) & low_bits
    return nearly[np.argsort(keys[nearly], kind="stable")]


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the `distinct` ones."""
    ranks = np.zeros(len(keys), np.intp)
    if (keys != keys[:1]).any():
        order = argsort_keys(keys)
        ranks[order[1:]] = np.cumsum(np.diff(keys[order]) != 0)
    return ranks


def search_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: which of `wanted` are in `ordered`, and the places of those that are."""
    places = np.searchsorted(ordered, wanted)
    found = places < len(ordered)
    found[found] = ordered[places[found]] == wanted[found]
    return found, places[found]


def slice_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split texts into even runs of about `size` bytes at most. No text is ever cut."""
    starts = segment_offsets(pc.binary_length(texts).to_numpy() + 1)
    runs = -(-starts[-1] // size)
    cuts = run_starts(starts[:-1] * runs // max(starts[-1], 1))
    return (slice(*ends) for ends in pairwise([*cuts.tolist(), len(texts)]))
