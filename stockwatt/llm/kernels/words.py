"""Vectorized word tokenization and sliding-window hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockwatt.llm.kernels.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order.

    ``codes`` holds each word's index in ``distinct``, ``rows`` holds the index of its text, and
    ``counts`` holds the number of words per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        return np.bincount(self.rows, values[self.codes], len(self.counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def each_followed_by(self, end_token: str) -> "Words":
        """Append ``end_token`` to each text. It must not already be in ``distinct``."""
        distinct = pa.concat_arrays(
            [self.distinct, pa.array([end_token], self.distinct.type)]
        )
        codes = np.insert(self.codes, np.cumsum(self.counts), len(self.distinct))
        return Words(distinct, codes, parent_indices(self.counts + 1), self.counts + 1)


def encode_words(words: pa.Array, rows: np.ndarray, n_texts: int) -> Words:
    """Dictionary-encode ``words``, where ``rows`` maps each word to one of ``n_texts`` texts."""
    encoded = words.dictionary_encode()
    counts = np.bincount(rows, minlength=n_texts)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    rows = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return encode_words(words.filter(non_empty), rows, len(texts))


def hash_windows(
    word_ids: np.ndarray, counts: np.ndarray, width: int, *, short_as_one: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of each sliding window of ``width`` words in a text.

    ``word_ids`` identifies each word, and ``counts`` holds the number of words per text. Texts
    shorter than ``width`` have no windows unless ``short_as_one`` is set, in which case each
    non-empty one is hashed as a single window.
    """
    n_windows = np.maximum(counts - width + 1, (counts > 0) & short_as_one)
    padded_bounds = lengths_to_offsets(counts + width)
    padded = np.zeros(padded_bounds[-1] + width, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], counts)] = word_ids
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(width):
        hashes *= ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    return mix64(hashes[concat_ranges(padded_bounds[:-1], n_windows)]), concat_ranges(
        lengths_to_offsets(counts)[:-1], n_windows
    )
