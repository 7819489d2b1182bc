"""Benchmark decontamination using rare n-gram seeds and Smith-Waterman alignment.

Benchmark items are processed in size-bounded blocks, each compared against all documents.
The first pass counts corpus frequencies of the block's words to identify rare n-grams (seeds).
The second joins every corpus n-gram to those seeds and aligns the passage around each hit with its
item at word level, so substitutions, insertions and deletions only lower the score.
The corpus is never shuffled, so even a passage shared by a third of it creates no hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatt.llm.batches import ROW_BYTES, map_rows, flat_map_slices
from stockwatt.llm.documents import sanitize_text
from stockwatt.llm.kernels.alignment import (
    GAP,
    MATCH,
    reverse_sequences,
    smith_waterman,
)
from stockwatt.llm.kernels.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    join_sorted,
    chunk_by_size,
    concat_ranges,
    find_runs,
)
from stockwatt.llm.kernels.words import Words, split_words, hash_windows
from stockwatt.operators.joins import union_all
from stockwatt.operators.ordered import with_running_sums
from stockwatt.session import materialize

BLOCK_BYTES = 8 * 1024**2
HITS_AT_ONCE = 2**19
LEAK_FIELDS = ("item_id", "score", "similarity", "start_word", "end_word")
LEAKS_SCHEMA = (
    "leaks array<struct<"
    "item_id: bigint, score: bigint, similarity: double, start_word: bigint, end_word: bigint>>"
)


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for seed selection and leak detection.

    Seeds are the rare n-grams of each length in ``seed_words``. An n-gram is rare if its estimated
    probability is at most ``rare_rate`` or it is expected at most once in the corpus, regardless of
    how many items contain it. The estimate uses corpus word frequencies, which copies of an item
    barely affect. The rarest maximum-length n-gram in each ``least_words``-word window is always
    a seed.

    A leak must score at least ``similarity`` times the score of an exact copy. This threshold is
    clamped between ``least_words`` and ``enough_words`` matching words, then capped at item length.
    """

    seed_words: tuple[int, ...] = (2, 3)
    rare_rate: float = 1e-6
    similarity: float = 0.4
    least_words: int = 8
    enough_words: int = 13

    def needed_scores(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum leak score for items with the given word counts."""
        min_matches = np.clip(
            self.similarity * lengths, self.least_words, self.enough_words
        )
        return np.ceil(MATCH * np.minimum(min_matches, lengths)).astype(np.int64)


DEFAULT_LEAK_CONFIG = LeakConfig()


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakConfig = DEFAULT_LEAK_CONFIG
) -> DataFrame:
    """Return a row for each document and benchmark item it contains as an exact or fuzzy match.

    ``items`` has an integer ``item_id`` and a ``text``. Words are lowercased runs of letters and
    digits. Each row has ``doc_id``, ``item_id``, the best alignment's ``score`` (2 per match, -1
    per substitution, insertion or deletion), its ``similarity`` (1 for an exact copy), and its
    ``start_word`` and exclusive ``end_word``. Ties resolve to the first alignment.

    Null or empty texts and items shorter than the longest seed never match. Long texts are not
    truncated. Null ids are preserved. Duplicate documents each produce their own rows, while items
    are deduplicated. Other columns are ignored, and an empty input produces no rows.
    """
    return union_all(
        docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))
        for leaks in _iter_leak_columns(docs, items, config)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakConfig = DEFAULT_LEAK_CONFIG
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags, preserving all columns."""
    clean_docs = docs
    for block_idx, leaks in enumerate(_iter_leak_columns(docs, items, config)):
        clean_docs = (materialize(clean_docs) if block_idx else clean_docs).where(
            F.size(leaks) == 0
        )
    return clean_docs


class _SeedIndex:
    """Index of a block's distinct items, their ids, and their seeds sorted by hash."""

    def __init__(
        self,
        item_ids: pa.ListArray,
        words: Words,
        corpus_counts: np.ndarray,
        config: LeakConfig,
    ):
        self.item_ids = item_ids
        self.seed_words = config.seed_words
        self.words = words.hashes()
        self.lengths = words.counts
        self.starts = lengths_to_offsets(words.counts)[:-1]
        self.needed = config.needed_scores(words.counts)
        seed_frames = [
            self._seeds(words, corpus_counts, config, n) for n in config.seed_words
        ]
        seeds = pd.concat(seed_frames).sort_values("hash")
        self.seeds = seeds["hash"].to_numpy()
        self.seed_items = seeds["item"].to_numpy()
        self.distinct_seeds = pd.Index(seeds["hash"].unique())

    def leaks(self, texts: pa.Array) -> tuple[pa.ListArray]:
        """Return the list of leaks found in each text."""
        words = _split_normalized_words(texts)
        word_hashes = words.hashes()
        offsets = lengths_to_offsets(words.counts)
        alignments = [
            self._align(
                word_hashes,
                offsets,
                *self._passages(words.rows[positions], items, positions, offsets)
            )
            for items, positions in self._hits(words, word_hashes)
        ]
        leaks = np.concatenate(alignments, axis=1)
        rows, items, scores, starts, ends = leaks[
            :, np.argsort(leaks[0], kind="stable")
        ]
        similarity = scores / (MATCH * self.lengths[items])
        ids = self.item_ids.take(items)
        leak_idx = pc.list_parent_indices(ids).to_numpy()
        fields = [
            ids.flatten(),
            *(x[leak_idx] for x in (scores, similarity, starts, ends)),
        ]
        leak_structs = pa.StructArray.from_arrays(fields, LEAK_FIELDS)
        leak_offsets = np.searchsorted(rows[leak_idx], range(len(texts) + 1))
        return (pa.ListArray.from_arrays(leak_offsets, leak_structs),)

    def _align(
        self, word_hashes: np.ndarray, offsets: np.ndarray, *passages: np.ndarray
    ) -> tuple:
        """Return row, item, score, start and end of each pair's best alignment, if it is a leak."""
        rows, items, starts, lengths = passages
        scores, ends = smith_waterman(
            self._items(items), (word_hashes, starts, lengths)
        )
        best = np.lexsort((starts, -scores, items, rows))
        best = best[
            mark_run_starts(rows[best], items[best])
            & (scores >= self.needed[items])[best]
        ]
        rows, items, starts, scores, ends = (
            x[best] for x in (rows, items, starts, scores, ends)
        )
        _, spans = smith_waterman(
            reverse_sequences(self._items(items)),
            reverse_sequences((word_hashes, starts, ends)),
        )
        ends += starts - offsets[rows]
        return rows, items, scores, ends - spans, ends

    def _seeds(
        self, words: Words, corpus_counts: np.ndarray, config: LeakConfig, n: int
    ) -> pd.DataFrame:
        """Return the ``hash`` and ``item`` of each seed n-gram of length ``n``."""
        hashes, positions = hash_windows(self.words, words.counts, n)
        word_idx = concat_ranges(positions, np.full(len(positions), n))
        total_words = max(corpus_counts.sum(), 1)
        probability = (
            (corpus_counts[words.codes[word_idx]] / total_words)
            .reshape(-1, n)
            .prod(axis=1)
        )
        ngrams = pd.DataFrame({"hash": hashes, "item": words.rows[positions]})
        is_seed = pd.Series(probability <= max(config.rare_rate, 1 / total_words))
        if n == max(config.seed_words):
            is_seed |= _mark_window_minima(
                pd.Series(probability), ngrams["item"], config.least_words - n + 1
            )
        has_min_length = self.lengths[ngrams["item"]] >= max(config.seed_words)
        return ngrams[is_seed & has_min_length].drop_duplicates()

    def _items(self, items: np.ndarray) -> tuple[np.ndarray, ...]:
        return self.words, self.starts[items], self.lengths[items]

    def _hits(
        self, words: Words, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join n-grams to seeds and yield sorted (item, position) hits in one or more chunks.

        A seed shared by many items fans out the join, so each chunk is limited to ``HITS_AT_ONCE``
        hits. An item is never split across chunks, even if it exceeds that limit.
        """
        ngrams = (hash_windows(word_hashes, words.counts, n) for n in self.seed_words)
        hashes, positions = map(np.concatenate, zip(*ngrams, strict=True))
        hit_idx = np.flatnonzero(self.distinct_seeds.get_indexer(hashes) >= 0)
        hit_idx = hit_idx[np.argsort(hashes[hit_idx])]
        hashes = hashes[hit_idx]
        positions = positions[hit_idx]
        run_starts, run_lengths = find_runs(hashes)
        run_idx, seed_idx = join_sorted(hashes[run_starts], self.seeds)
        item_order = np.argsort(self.seed_items[seed_idx])
        run_idx = run_idx[item_order]
        items = self.seed_items[seed_idx[item_order]]
        hit_counts = np.bincount(items, run_lengths[run_idx], minlength=1).astype(
            np.int64
        )
        for item_range in chunk_by_size(hit_counts, HITS_AT_ONCE):
            chunk = slice(*np.searchsorted(items, [item_range.start, item_range.stop]))
            hit_items = np.repeat(items[chunk], run_lengths[run_idx[chunk]])
            hit_positions = positions[
                concat_ranges(run_starts[run_idx[chunk]], run_lengths[run_idx[chunk]])
            ]
            hit_order = np.lexsort((hit_positions, hit_items))
            yield hit_items[hit_order], hit_positions[hit_order]

    def _passages(
        self,
        rows: np.ndarray,
        items: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple:
        """Return the row, item, start and length of the candidate passages around seed hits.

        Each passage covers the widest alignment through its hit that could still qualify as a leak.
        Overlapping passages for the same item are merged.
        """
        radius = (
            self.lengths[items]
            + (MATCH * self.lengths[items] - self.needed[items]) // -GAP
        )
        starts = np.maximum(positions - radius, offsets[rows])
        ends = np.minimum(positions + radius, offsets[rows + 1])
        is_start = mark_run_starts(items) | (starts >= np.roll(ends, 1))
        return (
            rows[is_start],
            items[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)] - starts[is_start],
        )


def _mark_window_minima(costs: pd.Series, items: pd.Series, size: int) -> pd.Series:
    """Mark each item's rolling minima over ``size`` costs; a shorter item is a single window."""
    ranks = costs.rank(method="first")
    by_item = ranks.groupby(items)
    rolling_min = by_item.rolling(max(size, 1), min_periods=1).min().to_numpy()
    return ranks.isin(
        rolling_min[(by_item.cumcount() >= size - 1) | (by_item.cumcount(False) == 0)]
    )


def _iter_leak_columns(
    docs: DataFrame, items: DataFrame, config: LeakConfig
) -> Iterator[Column]:
    """Yield one column per item block, listing each document's leaks from that block."""
    for block in _iter_item_blocks(items):
        item_ids, words = _deduplicate_items(block)
        corpus_counts = _count_corpus_words(docs, words.distinct)
        index = _SeedIndex(item_ids, words, corpus_counts, config)
        yield map_rows(index.leaks, LEAKS_SCHEMA, sanitize_text())["leaks"]


def _iter_item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """Collect items to the driver in one or more blocks of up to ``BLOCK_BYTES`` plus one item."""
    distinct_items = items.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + ROW_BYTES
    cumulative = with_running_sums(
        distinct_items, [], ["text", "item_id"], reached=item_bytes
    )
    with_block_id = cumulative.withColumn(
        "block", F.floor((F.col("reached") - item_bytes) / BLOCK_BYTES)
    )
    block_ids = sorted(
        block_id for (block_id,) in with_block_id.select("block").distinct().collect()
    )
    for block_id in block_ids or [0]:
        yield with_block_id.where(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _deduplicate_items(block: pa.Table) -> tuple[pa.ListArray, Words]:
    """Deduplicate items by normalized text and return each distinct item's ids and words."""
    words = _split_normalized_words(block["text"].combine_chunks())
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(words.counts), words.distinct.take(words.codes)
    )
    texts = pc.binary_join(
        word_lists, pa.scalar(" ", words.distinct.type)
    ).dictionary_encode()
    codes = texts.indices.to_numpy()
    ids = block["item_id"].combine_chunks().take(np.argsort(codes, kind="stable"))
    id_lists = pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(codes)), ids)
    return id_lists, split_words(texts.dictionary)


def _count_corpus_words(docs: DataFrame, wanted: pa.Array) -> np.ndarray:
    """Count each ``wanted`` word in ``docs``; the last entry is the total for all other words."""
    kernel = partial(_count_target_words, wanted)
    partial_counts = flat_map_slices(
        kernel, "word int, count bigint", docs.select(sanitize_text())
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(wanted) + 1)
    counts[totals["word"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_target_words(wanted: pa.Array, texts: pa.Array) -> Iterator[tuple]:
    """Count words by their index in ``wanted``; out-of-vocabulary words use ``len(wanted)``."""
    words = _split_normalized_words(texts)
    vocab_idx = pc.index_in(words.distinct, wanted).fill_null(len(wanted)).to_numpy()
    counts = np.bincount(vocab_idx[words.codes])
    yield np.flatnonzero(counts), counts[counts > 0]


def _split_normalized_words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
