"""Find passages (fixed-length word sequences) that occur in multiple rows.

1. A passage's *anchor* is its minimizer, the minimum hash of its word q-grams, so identical
   passages have the same anchor. Consecutive passages with the same anchor form a *segment*, which
   is shuffled as a digest.
2. Anchors with only one segment in the corpus are pruned, which eliminates most of them.
3. Identical segments are counted and deduplicated into a single *variant*.
4. If any variant of an anchor has no duplicate, the passages of all its variants are counted. Those
   found in only one row are unique (``lone``); every other passage of a common anchor is shared.

Words, passages and segments are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatt.llm.batches import map_rows, flat_map_slices
from stockwatt.llm.documents import KEY_TYPE, collect_sets_by_document
from stockwatt.llm.kernels.arrays import lengths_to_offsets, mark_run_starts, find_runs
from stockwatt.llm.kernels.spans import merged_spans
from stockwatt.llm.kernels.words import split_words, hash_windows
from stockwatt.operators.joins import join_large_lookup
from stockwatt.session import materialize_as_table

SEGMENTS_SCHEMA = f"doc {KEY_TYPE}, anchor bigint, digest bigint"
DOC_PASSAGES_SCHEMA = f"doc {KEY_TYPE}, passage bigint, copied boolean"
SHARED_SPANS_SCHEMA = "shared array<struct<start: int, end: int>>"
SLICE_BYTES = 512 * 1024


class Passages(NamedTuple):
    """Parallel arrays in passage order: row index, start word offset, hash, anchor, segment digest."""

    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray


def find_passage_markers(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``common`` anchors of each ``doc`` and their unique (``lone``) passages, one per row.

    ``texts`` must have ``doc`` and ``bytes`` columns. ``width`` is the passage length in words.
    """
    segments = materialize_as_table(
        flat_map_slices(
            partial(_extract_segments, width), SEGMENTS_SCHEMA, texts, SLICE_BYTES
        )
    )
    common = segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    candidates = materialize_as_table(
        join_large_lookup(segments, common, "anchor", "left_semi")
    )
    variants = materialize_as_table(
        candidates.groupBy("anchor", "digest").agg(
            (F.count("*") > 1).alias("copied"), F.min("doc").alias("doc")
        )
    )
    unresolved = variants.filter(~F.col("copied")).select("anchor").distinct()
    unique_passages = _find_unique_passages(
        join_large_lookup(variants, unresolved, "anchor", "left_semi"), texts, width
    )
    anchors = candidates.select("doc", F.col("anchor").alias("common"))
    return anchors.unionByName(unique_passages, allowMissingColumns=True)


def find_shared_spans(width: int) -> Column:
    """Return a struct of ``shared`` spans from a row's ``bytes``, ``common`` and ``lone`` columns."""
    content = F.when(F.size("common") > 0, F.col("bytes")).otherwise(F.lit(b""))
    kernel = partial(_shared_spans_kernel, width)
    return map_rows(
        kernel, SHARED_SPANS_SCHEMA, content, "common", "lone", slice_bytes=SLICE_BYTES
    )


def _find_unique_passages(
    variants: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    digests = variants.select(
        "doc",
        F.when(~F.col("copied"), F.col("digest")).alias("single"),
        F.when(F.col("copied"), F.col("digest")).alias("copied"),
    )
    variant_docs = texts.join(collect_sets_by_document(digests), "doc")
    return (
        flat_map_slices(
            partial(_extract_variant_passages, width),
            DOC_PASSAGES_SCHEMA,
            variant_docs,
            SLICE_BYTES,
        )
        .groupBy("passage")
        .agg(
            ((F.count("*") > 1) | F.bool_or("copied")).alias("shared"),
            F.struct(F.max("doc.id"), F.max("doc.content")).cast(KEY_TYPE).alias("doc"),
        )
        .filter(~F.col("shared"))
        .select("doc", F.col("passage").alias("lone"))
    )


def _extract_segments(width: int, docs: pa.Array, texts: pa.Array) -> Iterator[tuple]:
    passages = _passages(texts, width)
    indices = _deduplicate_per_row(
        passages.rows,
        passages.digests,
        mark_run_starts(passages.rows, passages.anchors),
    )
    yield docs.take(passages.rows[indices]), passages.anchors[
        indices
    ], passages.digests[indices]


def _extract_variant_passages(
    width: int,
    docs: pa.Array,
    texts: pa.Array,
    single: pa.ListArray,
    copied: pa.ListArray,
) -> Iterator[tuple]:
    passages = _passages(texts, width)
    for digests, is_duplicated in ((single, False), (copied, True)):
        indices = _deduplicate_per_row(
            passages.rows, passages.hashes, _is_in_any_list(passages.digests, digests)
        )
        yield docs.take(passages.rows[indices]), passages.hashes[indices], np.full(
            len(indices), is_duplicated
        )


def _shared_spans_kernel(
    width: int, texts: pa.Array, common: pa.ListArray, lone: pa.ListArray
) -> tuple[list]:
    passages = _passages(texts, width)
    is_shared = _is_in_any_list(passages.anchors, common) & ~_is_in_any_list(
        passages.hashes, lone
    )
    spans = [[] for _ in range(len(texts))]
    for run_start, run_length in zip(*find_runs(passages.rows, is_shared)):
        if is_shared[run_start]:
            start = passages.starts[run_start]
            spans[passages.rows[run_start]].append(
                (start, start + run_length + width - 1)
            )
    return (list(map(merged_spans, spans)),)


def _passages(texts: pa.Array, width: int) -> Passages:
    words = split_words(texts.cast(pa.large_binary()).view(pa.large_string()))
    word_hashes, q = words.hashes(), width // 3 + 1
    hashes, positions = hash_windows(word_hashes, words.counts, width)
    q_grams, q_positions = hash_windows(word_hashes, words.counts, q)
    min_hashes = q_grams.copy()
    for offset in range(1, width - q + 1):
        np.minimum(min_hashes[:-offset], q_grams[offset:], out=min_hashes[:-offset])
    rows = words.rows[positions]
    anchors = min_hashes[np.searchsorted(q_positions, positions)]
    run_starts, run_lengths = find_runs(rows, anchors)
    digests = np.repeat(np.add.reduceat(hashes, run_starts), run_lengths)
    signed = (column.view(np.int64) for column in (hashes, anchors, digests))
    return Passages(rows, positions - lengths_to_offsets(words.counts)[rows], *signed)


def _deduplicate_per_row(
    rows: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one index per distinct (row, value) pair among the entries selected by ``mask``."""
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(values[indices], kind="stable")]
    return np.sort(indices[mark_run_starts(values[indices], rows[indices])])


def _is_in_any_list(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Return a mask of the values found in any row's list.

    Flattening across rows is safe because a hash's classification holds for the whole corpus.
    """
    return pc.is_in(values, lists.flatten()).to_numpy(zero_copy_only=False)
