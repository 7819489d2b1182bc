"""Quality filters with adaptive thresholds per language and source.

Every signal is summarized in a quantile sketch with logarithmic buckets, as in Masson, Rim and
Lee, "DDSketch" (2019). Sketches merge by adding their counts, so tasks, sources and crawls combine
exactly and in any order, and even a dominant source reduces to at most a few hundred rows per task.
Outlier thresholds are derived from the quartiles and then joined to the documents.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatt.llm.batches import map_rows, with_struct_fields
from stockwatt.llm.documents import pack_columns, sanitize_text
from stockwatt.llm.kernels.arrays import decode_code_points, count_marked, mix64
from stockwatt.llm.kernels.words import Words, split_words, hash_windows
from stockwatt.operators.joins import join_lookup
from stockwatt.operators.ordered import unbounded_frame, cumulative_frame
from stockwatt.session import materialize_as_table


class Signal(NamedTuple):
    """A ratio of two counts, its minimum interquartile range (IQR), and which tails to check."""

    part: str
    whole: str
    least_spread: float
    low: bool
    high: bool

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is 0."""
        return F.try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.3, low=True, high=True),
    "letter_share": Signal("n_letters", "word_chars", 0.04, low=True, high=False),
    "capital_share": Signal("n_capitals", "n_letters", 0.04, low=False, high=True),
    "symbols_per_word": Signal("n_symbols", "n_words", 0.025, low=False, high=True),
    "duplicate_line_share": Signal("n_dup_lines", "n_lines", 0.1, low=False, high=True),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

SKETCH_ERROR = 0.005
BUCKET_RATIO = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)
MIN_SKETCH_VALUE = 1e-6
IQR_MULTIPLIER = 4.0
MIN_GROUP_DOCS = 50
STABLE_SIGNAL_WORDS = 100


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each full text, and a ``base_failed`` flag.

    Words are split on ASCII whitespace, and characters are code points. Lines are split on line
    feeds and counted only if they contain a word; a duplicate line is identical to an earlier one.
    Repeated words are those covered by a 5-gram that occurs more than once in the text. A text fails
    the base rule if it has fewer than 10 words (including null or empty texts) or more than 20%
    repeated words. Existing columns with the same names are overwritten.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    doc_counts = with_struct_fields(
        docs, map_rows(_compute_quality_counts, schema, sanitize_text())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return doc_counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_signal_sketches(doc_counts: DataFrame) -> DataFrame:
    """Build a sketch of each ``signal`` by ``lang`` and ``source``, counting ``docs`` per ``bucket``.

    Texts that fail the base rule are excluded. Sketch tables can be merged with a union.
    """
    signal_columns = (signal.value().alias(name) for name, signal in SIGNALS.items())
    bucket = F.ceil(
        F.ln(F.greatest("value", F.lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_RATIO)
    )
    return (
        doc_counts.where(~F.col("base_failed"))
        .select("lang", "source", *signal_columns)
        .unpivot(["lang", "source"], list(SIGNALS), "signal", "value")
        .where(F.col("value").isNotNull())
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("docs"))
    )


def fit_thresholds(sketches: DataFrame, min_docs: int = MIN_GROUP_DOCS) -> DataFrame:
    """Return a ``quartiles`` map, keyed by signal, for each language and source ``group``.

    A group with fewer than ``min_docs`` documents falls back to the merged sketch for its language,
    or to the corpus-wide sketch if that is also too small.
    """
    null_string = F.lit(None).cast("string")
    levels = [
        (F.col("lang"), F.col("source")),
        (F.col("lang"), null_string),
        (null_string, null_string),
    ]
    scopes = [
        F.struct(
            F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")
        )
        for level, (lang, source) in enumerate(levels)
    ]
    scoped = materialize_as_table(sketches).withColumn(
        "scope", F.explode(F.array(*scopes))
    )
    bucket_window = Window.partitionBy("scope", "signal").orderBy("bucket")
    quartiles = (
        scoped.groupBy("scope", "signal", "bucket")
        .agg(F.sum("docs").alias("docs"))
        .withColumn("reached", F.sum("docs").over(cumulative_frame(bucket_window)))
        .withColumn("total", F.sum("docs").over(unbounded_frame(bucket_window)))
        .where((F.col("total") >= min_docs) | (F.col("scope.level") == len(levels) - 1))
        .groupBy("scope", "signal")
        .agg(
            F.struct(
                _estimate_quantile(0.25).alias("lower"),
                _estimate_quantile(0.75).alias("upper"),
            ).alias("pair")
        )
    )
    groups = scoped.select(_group_key().alias("group"), "scope", "signal").distinct()
    return materialize_as_table(
        join_lookup(groups, quartiles, ["scope", "signal"])
        .groupBy("group", "signal")
        .agg(F.min_by("pair", "scope.level").alias("pair"))
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "pair"))).alias(
                "quartiles"
            )
        )
    )


def with_quality_verdict(
    doc_counts: DataFrame, thresholds: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``failed_signals`` and a ``kept`` flag to each row.

    A signal fails if it lies more than ``iqr_multiplier`` IQRs outside its group's quartiles; a
    value exactly at the threshold passes. The filter therefore does not drop a fixed fraction of a
    clean source. Ratios are noisier for short texts, so their thresholds widen with the standard
    error, unless the signal is 0 up to the group's upper quartile and so shows no such variance.
    The IQR is floored at the signal's ``least_spread``. Groups missing from ``thresholds`` are
    checked against the base rule only.
    """
    signal_columns = {name: signal.value() for name, signal in SIGNALS.items()}
    noise_factor = F.sqrt(
        F.greatest(F.try_divide(F.lit(STABLE_SIGNAL_WORDS), "n_words"), F.lit(1))
    )
    rows = pack_columns(
        doc_counts, group=_group_key(), noise=noise_factor, **signal_columns
    )
    outlier_names = (
        F.when(_is_outlier(name, iqr_multiplier), name) for name in SIGNALS
    )
    failed_signals = F.array_compact(F.array(*outlier_names))
    passes_checks = ~F.col("row.base_failed") & (F.size(failed_signals) == 0)
    result_row = (
        F.col("row")
        .withField("failed_signals", failed_signals)
        .withField("kept", passes_checks)
    )
    return (
        join_lookup(rows, thresholds, "group", "left")
        .select(result_row.alias("row"))
        .select("row.*")
    )


def evaluate_quality(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, counts and verdict, reading texts once.

    A null language or source is treated as a regular group. Duplicate rows are all counted and
    returned, regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    doc_counts = with_quality_counts(docs.select("doc_id", "lang", "source", "text"))
    doc_counts = materialize_as_table(doc_counts.drop("text"))
    return with_quality_verdict(
        doc_counts, fit_thresholds(build_signal_sketches(doc_counts))
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Texts are read twice, not shuffled."""
    rows = pack_columns(
        docs, **{name: F.col(name) for name in ("lang", "source", "text")}
    )
    doc_counts = with_quality_counts(rows).drop("text")
    evaluated = with_quality_verdict(
        doc_counts, fit_thresholds(build_signal_sketches(doc_counts))
    )
    return evaluated.where("kept").select("row.*")


def _group_key() -> Column:
    return F.struct("lang", "source")


def _estimate_quantile(quantile: float) -> Column:
    bucket = F.min(
        F.when(F.col("reached") >= quantile * F.col("total"), F.col("bucket"))
    )
    return 2 * F.pow(F.lit(BUCKET_RATIO), bucket) / (BUCKET_RATIO + 1)


def _is_outlier(name: str, iqr_multiplier: float) -> Column:
    signal = SIGNALS[name]
    quartiles = F.col("quartiles")[name]
    has_nonzero_q3 = quartiles["upper"] > MIN_SKETCH_VALUE * BUCKET_RATIO
    adjusted_multiplier = iqr_multiplier * F.when(
        has_nonzero_q3, F.col("noise")
    ).otherwise(1)
    margin = adjusted_multiplier * F.greatest(
        quartiles["upper"] - quartiles["lower"], F.lit(signal.least_spread)
    )
    too_low = F.lit(signal.low) & (F.col(name) < quartiles["lower"] - margin)
    too_high = F.lit(signal.high) & (F.col(name) > quartiles["upper"] + margin)
    return too_low | too_high


def _compute_quality_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = split_words(texts)
    return (
        words.counts,
        *_count_characters(texts),
        *_count_lines(texts),
        _count_repeated_words(words),
    )


def _count_characters(texts: pa.Array) -> list[np.ndarray]:
    """Count the non-whitespace, symbol, alphabetic and uppercase characters in each text."""
    code_points, offsets = decode_code_points(texts)
    predicates = (
        lambda char: char not in WHITE_SPACE,
        SYMBOLS.__contains__,
        str.isalpha,
        str.isupper,
    )
    frequencies = np.bincount(code_points)
    flags = np.zeros(len(frequencies), np.uint8)
    for code_point in np.flatnonzero(frequencies):
        flags[code_point] = sum(
            predicate(chr(code_point)) << bit
            for bit, predicate in enumerate(predicates)
        )
    flags = flags[code_points]
    return [
        count_marked(flags & (1 << bit) > 0, offsets) for bit in range(len(predicates))
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(line_lists.flatten(), f"[^{WHITE_SPACE}]")
    rows = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    codes = (
        line_lists.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    line_counts = np.bincount(rows, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        np.unique(rows << 32 | codes) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    row_word_hashes = mix64((words.rows << 32 | words.codes).astype(np.uint64))
    hashes, positions = hash_windows(row_word_hashes, words.counts, REPEAT_WINDOW)
    duplicate_starts = positions[pd.Index(hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))
