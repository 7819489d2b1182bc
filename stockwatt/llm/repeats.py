"""Exact deduplication of long substrings across a corpus, using suffix bucket refinement.

A *window* is the first ``length`` bytes of a suffix. It is a repeat if its suffix still shares a
suffix array bucket at that depth.

1. Each window is assigned an initial bucket by a q-gram. Adjacent windows in the same bucket form
   a *segment*, represented by its position and a 128-bit digest instead of its bytes.
2. A bucket whose q-gram was selected at only one position is resolved; this covers most of a corpus.
3. Identical segments are counted and deduplicated into a single *variant*.
4. The variants of unresolved buckets are joined to their bytes, and tasks refine those buckets
   using the bucket pointers of later offsets.
5. A bucket with too many variants for one task is split into partitions. Their final buckets are
   then matched so that no repeat is missed: first on a *core* shared by up to 16 adjacent windows,
   then, only if another partition has that core, on the few *margin* bytes around it.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatt.llm.batches import map_rows, flat_map_slices
from stockwatt.llm.documents import KEY_TYPE, document_key, collect_sets_by_document
from stockwatt.llm.kernels.arrays import (
    parent_indices,
    chunk_by_size,
    concat_ranges,
    as_byte_array,
    find_runs,
)
from stockwatt.llm.kernels.spans import around, merged_spans
from stockwatt.llm.kernels.suffixes import (
    WINDOWS_PER_BATCH,
    bucket_pointers,
    initial_buckets,
    find_window_anchors,
)
from stockwatt.llm.passages import find_passage_markers, find_shared_spans
from stockwatt.operators.joins import join_large_lookup
from stockwatt.session import materialize_as_table

MIN_REPEAT_BYTES = 400
PART_BYTES = 128 * 1024
WINDOWS_PER_CORE = 16
DOC_FIELD = f"doc {KEY_TYPE}"
SEGMENTS_SCHEMA = (
    f"{DOC_FIELD}, start int, size int, bucket bigint, anchors int, digest binary"
)
REFINED_SCHEMA = f"core binary, runs array<struct<{DOC_FIELD}, start int, size int, lead int, margins binary>>"
REMOVAL_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, passage_words: int | None = None
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once from the UTF-8 texts.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries. Each row has ``doc_id``, ``n_bytes``, the ``kept`` bytes (removal
    can split a character) and the maximal ``removed`` byte spans, sorted and end-exclusive.

    If ``passage_words`` is set, each row also has the maximal ``shared`` word spans covered by
    passages of that many words that appear in another row, ignoring whitespace differences.
    Passages are detected on the input and only reported, so they may be under ``length`` bytes.

    Null text is treated as empty, and long text is not truncated. Each row is a document regardless
    of its id, so a duplicate row counts as a copy. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 1 <= length <= WINDOWS_PER_BATCH:
        raise ValueError(
            f"A repeat is 1 to {WINDOWS_PER_BATCH} bytes long, not {length}."
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError(f"A passage has at least one word, not {passage_words}.")
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(document_key().alias("doc"), content.alias("bytes"))
    segments = materialize_as_table(
        flat_map_slices(partial(_extract_segments, length), SEGMENTS_SCHEMA, texts)
    )
    shared_buckets = (
        segments.groupBy("bucket")
        .agg(F.sum("anchors").alias("places"))
        .filter("places > 1")
    )
    candidates = materialize_as_table(
        join_large_lookup(
            segments, shared_buckets.select("bucket"), "bucket", "left_semi"
        )
    )
    variants = materialize_as_table(
        candidates.groupBy("bucket", "digest", "size")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "start")).alias("place")
        )
        .select("bucket", "digest", "size", "copies", "place.*")
    )
    duplicate_digests = variants.filter("copies > 1").select("digest")
    duplicate_segments = join_large_lookup(
        candidates, duplicate_digests, "digest", "left_semi"
    )
    repeated_runs = _find_repeated_runs(
        _split_unresolved_buckets(variants), texts, length
    )
    markers = repeated_runs.unionByName(
        duplicate_segments.select("doc", "start", "size")
    ).select("doc", F.array("start", F.col("start") + F.col("size")).alias("spans"))
    result_columns = {"cut": map_rows(_remove_spans, REMOVAL_SCHEMA, "bytes", "spans")}
    if passage_words is not None:
        markers = markers.unionByName(
            find_passage_markers(texts, passage_words), allowMissingColumns=True
        )
        result_columns["passages"] = find_shared_spans(passage_words)
    annotated = texts.join(
        collect_sets_by_document(markers), "doc", "left"
    ).withColumns(result_columns)
    n_bytes = F.octet_length("bytes").cast("bigint").alias("n_bytes")
    fields = (f"{name}.*" for name in result_columns)
    return annotated.select(F.col("doc.id").alias("doc_id"), n_bytes, *fields)


def _split_unresolved_buckets(variants: DataFrame) -> DataFrame:
    """Keep the buckets that have a variant occurring only once, and partition the large ones."""
    buckets = (
        variants.groupBy("bucket")
        .agg(
            F.min("copies").alias("fewest"),
            F.ceil(F.sum("size") / PART_BYTES).alias("parts"),
        )
        .filter("fewest = 1")
    )
    return join_large_lookup(variants, buckets, "bucket").select(
        "doc",
        "start",
        "size",
        "bucket",
        F.pmod(F.xxhash64("digest"), "parts").alias("part"),
        (F.col("parts") > 1).alias("divided"),
    )


def _find_repeated_runs(
    variants: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return ``doc``, ``start`` and ``size`` for each run of windows repeated in ``variants``."""
    content = F.substring("bytes", F.col("start") + 1, F.col("size")).alias("bytes")
    # Duplicate rows fan out in the join; collect a set so a partition stays within its size limit.
    parts = (
        texts.join(variants, "doc")
        .groupBy("bucket", "part")
        .agg(
            F.collect_set(F.struct("doc", "start", "divided", content)).alias(
                "variants"
            )
        )
    )
    refined = flat_map_slices(
        partial(_refine_partitions, length), REFINED_SCHEMA, parts.select("variants")
    )
    is_resolved = F.col("core").isNull()
    shift = F.col("shift")
    size = F.when(is_resolved, F.col("size")).otherwise(length)
    windows = (
        _filter_cross_partition_keys(
            refined, ["core"], exempt=is_resolved | (F.size("runs") > 1)
        )
        .select("core", F.inline("runs"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("size") - size)))
    )
    margin = F.substring("margins", shift + 1, F.lit(_margin_bytes(length)))
    matched = _filter_cross_partition_keys(
        windows, ["core", F.col("lead") - shift, margin], exempt=is_resolved
    )
    return matched.select(
        "doc", (F.col("start") + shift).alias("start"), size.alias("size")
    )


def _filter_cross_partition_keys(
    df: DataFrame, key: list[Column | str], exempt: Column
) -> DataFrame:
    """Keep rows whose ``key`` occurs in several partitions; each emits a key at most once.

    The ``exempt`` rows are always kept, and are salted by a hash of their content to avoid skew.
    """
    key_window = Window.partitionBy(*key, F.when(exempt, F.xxhash64(*df.columns)))
    return df.withColumn("parts", F.count("*").over(key_window)).filter(
        exempt | (F.col("parts") > 1)
    )


def _margin_bytes(length: int) -> int:
    return min(WINDOWS_PER_CORE, length) - 1


def _extract_segments(length: int, docs: pa.Array, texts: pa.Array) -> Iterator[tuple]:
    data, offsets = as_byte_array(texts)
    view = memoryview(data)
    for rows, starts, ends, buckets, anchors in initial_buckets(data, offsets, length):
        spans = map(slice, starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_128_digest(view[span]) for span in spans]
        yield docs.take(rows), starts - offsets[
            rows
        ], ends - starts, buckets, anchors, digests


def _refine_partitions(length: int, parts: pa.ListArray) -> Iterator[tuple]:
    """Refine small partitions in batches, never splitting a partition across batches."""
    variant_sizes = pc.binary_length(parts.flatten().field("bytes"))
    partition_sizes = np.bincount(pc.list_parent_indices(parts), variant_sizes)
    for chunk in chunk_by_size(partition_sizes, PART_BYTES):
        yield from _refine_variants(length, parts[chunk].flatten())


def _refine_variants(length: int, variants: pa.StructArray) -> Iterator[tuple]:
    """Yield the resolved runs of repeated windows, then the runs to match across partitions."""
    docs, starts, is_split, contents = variants.flatten()
    docs = docs.to_pylist()
    data, offsets = as_byte_array(contents)
    window_counts = np.diff(offsets) - length + 1
    windows = concat_ranges(offsets[:-1], window_counts)
    variant_indices = parent_indices(window_counts)
    text_positions = windows + (starts.to_numpy() - offsets[:-1])[variant_indices]
    buckets = bucket_pointers(data, length)[windows]

    def locate_run(first: int, count: int) -> tuple:
        return docs[variant_indices[first]], text_positions[first], count + length - 1

    is_repeated = np.bincount(buckets)[buckets] > 1
    resolved_runs = [
        locate_run(*run)
        for run in zip(*find_runs(variant_indices, is_repeated))
        if is_repeated[run[0]]
    ]
    yield [None], [[(*run, None, None) for run in resolved_runs]]

    unresolved = np.flatnonzero(
        is_split.to_numpy(zero_copy_only=False)[variant_indices]
    )
    if len(unresolved):
        representatives = np.sort(
            unresolved[np.unique(buckets[unresolved], return_index=True)[1]]
        )
        runs_by_core = defaultdict(list)
        for first, count, core, *rest in _iter_core_runs(
            data, windows[representatives], length
        ):
            runs_by_core[core].append(
                (*locate_run(representatives[first], count), *rest)
            )
        yield list(runs_by_core), list(runs_by_core.values())
        # A core with several runs may be a hot key, so an empty placeholder is matched by core instead.
        hot_cores = [core for core, runs in runs_by_core.items() if len(runs) > 1]
        yield hot_cores, [[]] * len(hot_cores)


def _iter_core_runs(
    data: np.ndarray, windows: np.ndarray, length: int
) -> Iterator[tuple]:
    """Yield first window, count, core digest, lead and margins of each run that shares a core.

    A window's anchor determines the offset of its core, so identical windows split identically.
    """
    margin = _margin_bytes(length)
    core_starts = windows + (find_window_anchors(data, length)[windows] - windows) % (
        margin + 1
    )
    content = data.tobytes()
    for first, count in zip(*find_runs(core_starts, windows - np.arange(len(windows)))):
        start = windows[first]
        end = windows[first + count - 1] + length
        core = slice(core_starts[first], core_starts[first] + length - margin)
        margins = content[start : core.start] + content[core.stop : end]
        yield first, count, xxhash.xxh3_128_digest(
            content[core]
        ), core.start - start, margins


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple[list, list]:
    removed = [merged_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]
    return [
        b"".join(pieces) for pieces in map(around, texts.to_pylist(), removed)
    ], removed
