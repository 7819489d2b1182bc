"""Suffix bucketing by q-gram, followed by bucket-pointer refinement.

The refinement follows Schuermann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007), and stops once the depth reaches the minimum repeat length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from stockwatt.llm.kernels.arrays import ODD_MULTIPLIER, mark_run_starts, find_runs

# Two bucket pointers and a position fit into one sort key.
POSITION_BITS = 21
MAX_POSITIONS = 2**POSITION_BITS
INITIAL_DEPTH = 5
WINDOWS_PER_BATCH = 2**16


class WindowSegments(NamedTuple):
    """Runs of windows sharing an initial bucket; ``anchors`` counts each run's q-gram positions."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray
    anchors: np.ndarray


def initial_buckets(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[WindowSegments]:
    """Assign each window (the first ``length`` bytes of a suffix) to a q-gram bucket.

    The bucket key is the window's minimizer rather than its first q-gram. Identical windows still
    share a bucket, and so do long runs of adjacent windows, which can then be shuffled as one row.
    Windows that cross a text boundary are dropped.
    """
    view = memoryview(data)
    q = _choose_qgram_length(length)
    splits = np.concatenate((bounds, bounds - length + 1))
    for low in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        anchors = low + find_window_anchors(
            data[low : low + WINDOWS_PER_BATCH + length - 1], length
        )
        high = low + len(anchors)
        starts = np.union1d(
            low + find_runs(anchors)[0], splits[(low < splits) & (splits < high)]
        )
        ends = np.append(starts[1:], high) + length - 1
        rows = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = ends <= bounds[rows + 1]
        rows, starts, ends = rows[in_bounds], starts[in_bounds], ends[in_bounds]
        q_grams = (
            view[anchor : anchor + q] for anchor in anchors[starts - low].tolist()
        )
        buckets = np.fromiter(map(xxhash.xxh3_64_intdigest, q_grams), np.uint64).view(
            np.int64
        )
        first, run_lengths = find_runs(rows, buckets)
        last = first + run_lengths - 1
        yield WindowSegments(
            rows[first], starts[first], ends[last], buckets[first], run_lengths
        )


def find_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Locate each window's leftmost minimizer, ordering q-grams by a hash of the leading bytes."""
    q = _choose_qgram_length(length)
    hashes = _leading_bytes(data, min(q, 8))[: len(data) - q + 1] * ODD_MULTIPLIER
    min_keys = (hashes >> POSITION_BITS << POSITION_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered, qgrams_per_window = 1, length - q + 1
    while covered < qgrams_per_window:
        step = min(covered, qgrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return (min_keys & (MAX_POSITIONS - 1)).astype(np.int64)


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array of ``data``.

    Two suffixes share a bucket if their first ``depth`` bytes are equal. Initial buckets use a
    short prefix. Each pass then sorts the non-singleton buckets by the pointers at a later offset,
    which are already refined to the same depth, so the depth doubles (prefix doubling). Pointers
    are undefined for suffixes shorter than ``depth``.
    """
    if len(data) > MAX_POSITIONS:
        raise ValueError(f"At most {MAX_POSITIONS} suffixes can be refined at once.")
    current_depth = min(INITIAL_DEPTH, depth)
    keys = _leading_bytes(data, current_depth).astype(np.int64)
    suffixes = slots = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int32)
    while True:
        sorted_keys = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = sorted_keys & (MAX_POSITIONS - 1)
        is_bucket_start = mark_run_starts(sorted_keys >> POSITION_BITS)
        buckets = np.maximum.accumulate(slots * is_bucket_start)
        pointers[suffixes] = buckets
        needs_refinement = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        if current_depth == depth or not needs_refinement.any():
            return pointers[: len(data)]
        suffixes = suffixes[needs_refinement]
        slots = slots[needs_refinement]
        offset = min(current_depth, depth - current_depth)
        keys = buckets[needs_refinement] << POSITION_BITS | pointers[offset:][suffixes]
        current_depth += offset


def _leading_bytes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Read the first ``n_bytes`` bytes (at most eight) of each suffix as a big-endian integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64) >> (
        64 - 8 * n_bytes
    )


def _choose_qgram_length(length: int) -> int:
    """Choose the q-gram length. Longer q-grams give smaller buckets but more, shorter segments."""
    return length // 3 + 1
