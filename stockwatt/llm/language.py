"""Language identification by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent n-grams of a text or a language. Each text is assigned the language with the smallest
out-of-place distance to its profile. N-grams have one to three characters and are taken from
lowercased runs of letters padded with a space on each side.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatt.llm.batches import (
    ROW_BYTES,
    map_rows,
    flat_map_slices,
    with_struct_fields,
)
from stockwatt.llm.documents import sanitize_text
from stockwatt.llm.kernels.arrays import (
    CODE_POINT_BITS,
    decode_code_points,
    join_sorted,
    concat_ranges,
    find_runs,
)

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_PROFILE_ROWS = 2_000_000
SEPARATOR_ID = 1
# Number of characters that precede the last character of the longest n-gram.
LEFT_PADDING = 2
CHARACTERS_AT_ONCE = 2**18
# A text index and three character IDs fit into one 64-bit sort key.
LETTER_BITS = 18
SLICE_BYTES = ROW_BYTES * 2 ** (64 - 3 * LETTER_BITS)


class _Profiles(NamedTuple):
    """The ranked n-grams of all languages, sorted by n-gram."""

    names: list[str]
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray


class _NgramCounts(NamedTuple):
    """Sorted, distinct (group, n-gram) keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray


def fit_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Rank the ``size`` most frequent n-grams of each ``lang`` across all its texts.

    Returns ``lang``, ``gram`` (packed code points, 21 bits each) and a zero-based ``rank``, with
    ties broken by ``gram``. Rows with a null ``lang`` or no letters are ignored, and duplicate rows
    are each counted. Tasks pre-aggregate before the shuffle, so a dominant language does not
    create a hot key.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", _pad_text())
    schema = "lang string, gram bigint, n bigint"
    partial_counts = flat_map_slices(
        _count_ngrams_by_language, schema, labelled, SLICE_BYTES
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= size)
        .select("lang", "gram", (F.col("place") - 1).alias("rank"))
    )


def with_language(
    docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the closest language in ``profiles``, and a ``score`` from 0 to 1.

    The distance sums the rank differences of a text's ``size`` most frequent n-grams, with a
    penalty of ``size`` for each one missing from the language profile. The score is
    ``1 - distance / maximum distance``. Ties are broken by language name.

    Null texts, texts without letters, and all texts if ``profiles`` is empty, get ``und`` with
    score 0. Long texts are not truncated. Only ``text`` is read, so rows are independent. Existing
    output columns are overwritten, and empty input produces empty output.
    """
    kernel = partial(
        _detect_languages,
        _collect_profiles(profiles.filter(F.col("rank") < size)),
        size,
    )
    schema = "lang_pred string, score double"
    return with_struct_fields(
        docs, map_rows(kernel, schema, _pad_text(), slice_bytes=SLICE_BYTES)
    )


def _pad_text() -> Column:
    return F.concat(F.lit(" " * LEFT_PADDING), sanitize_text(), F.lit(" "))


def _collect_profiles(profiles: DataFrame) -> _Profiles:
    table = profiles.limit(MAX_PROFILE_ROWS + 1).toArrow().sort_by("gram")
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"The profiles exceed {MAX_PROFILE_ROWS} rows; is lang a language code?"
        )
    names, languages = np.unique(table["lang"].to_numpy(), return_inverse=True)
    return _Profiles(
        names.tolist(), table["gram"].to_numpy(), languages, table["rank"].to_numpy()
    )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code points to character IDs and back.

    IDs follow lowercased code point order. ID 0 means no character and left-pads short n-grams.
    All non-letters map to ``SEPARATOR_ID``.
    """
    id_lookup = np.zeros(code_points.max() + 1, np.uint64)
    id_lookup[code_points] = 1
    seen = np.flatnonzero(id_lookup)
    lowercased = [
        ord(char.lower()[0] if char.isalpha() else " ") for char in map(chr, seen)
    ]
    alphabet, char_ids = np.unique([0, *lowercased], return_inverse=True)
    id_lookup[seen] = char_ids[1:]
    return id_lookup, alphabet


def _count_ngrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return group, n-gram and count arrays for padded texts, sorted by group and n-gram.

    Long texts are processed in chunks to avoid holding all their n-grams in memory.
    """
    code_points, bounds = decode_code_points(texts)
    id_lookup, alphabet = _build_character_tables(code_points)
    group_keys = groups.astype(np.uint64) << 3 * LETTER_BITS

    def count_chunk(low: int) -> _NgramCounts:
        high = low + CHARACTERS_AT_ONCE
        group = np.repeat(group_keys, np.diff(bounds.clip(low, high)))
        return _count_ngram_keys(
            id_lookup[code_points[low - LEFT_PADDING : high]], group
        )

    keys, counts = reduce(
        _merge_counts,
        map(count_chunk, range(LEFT_PADDING, len(code_points), CHARACTERS_AT_ONCE)),
    )
    grams = sum(
        alphabet[(keys >> position * LETTER_BITS) % 2**LETTER_BITS]
        << position * CODE_POINT_BITS
        for position in range(3)
    )
    return (keys >> 3 * LETTER_BITS).astype(np.int64), grams, counts


def _count_ngram_keys(char_ids: np.ndarray, group: np.ndarray) -> _NgramCounts:
    """Count the n-grams that end after the first ``LEFT_PADDING`` characters.

    Each n-gram belongs to the group of its last character.
    """
    is_letter = char_ids > SEPARATOR_ID
    bigrams = char_ids[1:-1] << LETTER_BITS | char_ids[2:]
    trigrams = char_ids[:-2] << 2 * LETTER_BITS | bigrams
    keys = np.concatenate(
        [
            (group | char_ids[2:])[is_letter[2:]],
            (group | bigrams)[is_letter[1:-1] | is_letter[2:]],
            (group | trigrams)[is_letter[1:-1]],
        ]
    )
    keys.sort()
    run_starts, counts = find_runs(keys)
    return _NgramCounts(keys[run_starts], counts)


def _merge_counts(*tallies: _NgramCounts) -> _NgramCounts:
    keys, counts = map(np.concatenate, zip(*tallies, strict=True))
    order = np.argsort(keys, kind="stable")
    run_starts, _ = find_runs(keys[order])
    return _NgramCounts(
        keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)
    )


def _count_ngrams_by_language(languages: pa.Array, texts: pa.Array) -> Iterator[tuple]:
    encoded = languages.dictionary_encode()
    groups, grams, counts = _count_ngrams(texts, encoded.indices.to_numpy())
    yield encoded.dictionary.take(groups), grams, counts


def _detect_languages(
    profiles: _Profiles, size: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    rows, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    n_distinct = np.bincount(rows, minlength=len(texts))
    ranks = concat_ranges(0, n_distinct)
    top_indices = np.argsort((rows << 32) - counts, kind="stable")[ranks < size]
    rows = rows[top_indices]
    grams = grams[top_indices]
    ranks = ranks[ranks < size]

    names = np.array([*profiles.names, UNDETERMINED], object)
    gram_indices, profile_indices = join_sorted(grams, profiles.grams)
    gram_scores = size - np.abs(ranks[gram_indices] - profiles.ranks[profile_indices])
    flat_indices = rows[gram_indices] * len(names) + profiles.languages[profile_indices]
    scores = np.bincount(flat_indices, gram_scores, len(texts) * len(names)).reshape(
        len(texts), -1
    )
    nearest = np.where(n_distinct > 0, scores.argmax(axis=1), -1)
    return names[nearest], scores.max(axis=1) / (size * n_distinct.clip(1, size))
