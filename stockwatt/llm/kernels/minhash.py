"""Shingle sets and one-permutation MinHash signatures.

Empty bins are filled as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing" (2017).
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwatt.llm.kernels.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    mark_run_starts,
    mix64,
    parent_indices,
)
from stockwatt.llm.kernels.words import split_words, hash_windows

EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text."""
    words = split_words(pc.ascii_lower(texts))
    hashes, positions = hash_windows(
        words.hashes(), words.counts, width, short_as_one=True
    )
    bounds = np.searchsorted(positions, lengths_to_offsets(words.counts)).tolist()
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(bounds))
    return [shingles[mark_run_starts(shingles)] for shingles in sorted_hashes]


def compute_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Take the minimum hash in each of ``n_bins`` equal ranges, then densify the empty bins.

    Each empty bin follows its own pseudorandom probe sequence, shared by all sets, and copies the
    first bin that was non-empty before densification. Only empty sets are left with empty bins.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    min_hashes = np.full(len(shingle_sets) * n_bins, EMPTY_BIN)
    flat_indices = parent_indices(sizes) * n_bins + _hashes_to_bins(hashes, n_bins)
    is_bin_start = mark_run_starts(flat_indices)
    min_hashes[flat_indices[is_bin_start]] = hashes[is_bin_start]
    min_hashes = min_hashes.reshape(len(shingle_sets), n_bins)

    signatures = min_hashes.copy()
    rows, empty_bins = np.nonzero((min_hashes == EMPTY_BIN) & (sizes > 0)[:, None])
    for attempt in count(1):
        if not len(rows):
            return signatures
        probes = np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)
        probed = min_hashes[
            rows, _hashes_to_bins(mix64(probes * ODD_MULTIPLIER), n_bins)[empty_bins]
        ]
        signatures[rows, empty_bins] = probed
        rows = rows[probed == EMPTY_BIN]
        empty_bins = empty_bins[probed == EMPTY_BIN]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band and its index to an LSH bucket key. Bins are interleaved across bands."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * ODD_MULTIPLIER + values)
    return keys.view(np.int64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets. ``right`` must be non-empty."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _hashes_to_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * n_bins >> 32).astype(np.int64)
