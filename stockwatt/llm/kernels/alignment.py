"""Sequence alignment: batched Smith-Waterman and longest common subsequence (LCS)."""

from collections.abc import Sequence

import numpy as np

from stockwatt.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
)

MATCH, MISMATCH, GAP = 2, -1, -1
CELLS_PER_BATCH = 2**15

# Sequences stored in one flat array, as (values, starts, lengths).
Sequences = tuple[np.ndarray, np.ndarray, np.ndarray]


def smith_waterman(
    queries: Sequences, targets: Sequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query-target pair's best local alignment score and its earliest end position.

    Sequences must be non-empty. The end is exclusive, relative to the target, and 0 for score 0.
    """
    query_values, query_starts, query_lengths = queries
    target_values, target_starts, target_lengths = targets
    scores, ends = np.zeros((2, len(query_starts)), np.int64)
    longest_first = np.argsort(-query_lengths, kind="stable")
    for chunk in chunk_by_size(target_lengths[longest_first], CELLS_PER_BATCH):
        pairs = longest_first[chunk]
        scores[pairs], ends[pairs] = _align_batch(
            (query_values, query_starts[pairs], query_lengths[pairs]),
            (target_values, target_starts[pairs], target_lengths[pairs]),
        )
    return scores, ends


def reverse_sequences(sequences: Sequences) -> Sequences:
    """Reverse the elements of each sequence."""
    values, starts, lengths = sequences
    return values[::-1], len(values) - starts - lengths, lengths


def _align_batch(
    queries: Sequences, targets: Sequences
) -> tuple[np.ndarray, np.ndarray]:
    """Fill all pairs' scoring matrices row by row; queries must be sorted longest first."""
    query_values, query_starts, query_lengths = queries
    target_values, target_starts, lengths = targets
    offsets = lengths_to_offsets(lengths)
    pair_idx = parent_indices(lengths)
    col_idx = concat_ranges(0, lengths)
    target_words = target_values[target_starts[pair_idx] + col_idx]
    query_start = query_starts[pair_idx]
    # The bias lets a cumulative maximum apply gap penalties along a row without crossing pairs.
    bias = pair_idx * (MATCH * query_lengths[0]) - GAP * np.arange(len(pair_idx))
    row, best = np.zeros((2, len(pair_idx)), np.int64)
    for query_pos in range(query_lengths[0]):
        num_active = np.count_nonzero(query_lengths > query_pos)
        num_cells = offsets[num_active]
        diagonal = np.roll(row[:num_cells], 1)
        diagonal[offsets[:num_active]] = 0
        is_match = (
            target_words[:num_cells]
            == query_values[query_start[:num_cells] + query_pos]
        )
        row = np.maximum(
            diagonal + np.where(is_match, MATCH, MISMATCH), row[:num_cells] + GAP
        ).clip(0)
        row = np.maximum.accumulate(row + bias[:num_cells]) - bias[:num_cells]
        np.maximum(best[:num_cells], row, out=best[:num_cells])
    scores = np.maximum.reduceat(best, offsets[:-1])
    best_ends = np.where(best == scores[pair_idx], col_idx + 1, len(pair_idx))
    return scores, np.minimum.reduceat(best_ends, offsets[:-1]) * (scores > 0)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    Uses Hirschberg's linear-space algorithm. The split step is rarely needed, because values unique
    to one side are removed and common prefixes and suffixes are matched first.
    """
    lcs_indices: list[int] = []
    stack = [(range(len(left)), right)]
    while stack:
        left_indices, right_values = stack.pop()
        shared_values = set(right_values).intersection(left[i] for i in left_indices)
        left_indices = [i for i in left_indices if left[i] in shared_values]
        right_values = [value for value in right_values if value in shared_values]
        for _ in ("end", "start"):
            while (
                left_indices
                and right_values
                and left[left_indices[-1]] == right_values[-1]
            ):
                lcs_indices.append(left_indices.pop())
                right_values.pop()
            left_indices.reverse()
            right_values.reverse()
        if left_indices and right_values:
            left_values = [left[i] for i in left_indices]
            mid = len(left_indices) // 2
            forward = _lcs_lengths(left_values[:mid], right_values)
            backward = _lcs_lengths(left_values[mid:][::-1], right_values[::-1])
            split = int(np.argmax(forward + backward[::-1]))
            stack += [
                (left_indices[:mid], right_values[:split]),
                (left_indices[mid:], right_values[split:]),
            ]
    return sorted(lcs_indices)


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_values == value))
        )
    return row
