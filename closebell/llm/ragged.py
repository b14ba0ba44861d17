"""Ragged array utilities. Variable-length lists are stored as a flat NumPy array plus each list's start offset."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Sums of uint64 hashes wrap around on overflow."""
    totals = np.zeros(
        len(offsets) - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each distinct value."""
    return run_starts(np.maximum.accumulate(factorize(values)))


def hash64(values: np.ndarray, salts: np.ndarray | None = None) -> np.ndarray:
    """Compute SplitMix64 hashes of integers, with an optional salt per value."""
    hashes = values.astype(np.uint64)
    hashes += (
        GOLDEN_GAMMA
        if salts is None
        else (salts.astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to buckets using their upper 32 bits."""
    scaled = (hashes >> np.uint64(32)) * np.asarray(n_buckets).astype(np.uint64)
    return (scaled >> np.uint64(32)).view(np.int64)


def histograms(
    list_indices: np.ndarray, bins: np.ndarray, n_lists: int, n_bins: int
) -> np.ndarray:
    """Return a normalized histogram per list, giving the fraction of its elements in each bin."""
    counts = np.bincount(
        list_indices * n_bins + bins, minlength=n_lists * n_bins
    ).reshape(n_lists, n_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
