"""Test quality counts, the quantile sketches used to fit thresholds, and filtering decisions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwatt.llm import quality, queries
from stockwatt.session import materialize_as_table
from tests.llm.corpus import (
    Doc,
    make_documents_df,
    make_documents_from_texts,
    make_edge_case_docs,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_counts_and_base_rule_match_hand_computed_values(spark):
    repeated_phrase = "a b c d e"
    texts = [
        "é😀 <b>\n\n \né😀 <b>\né😀 <b>\r\n \nX Y",
        "z " * 6,
        f"{repeated_phrase} {generate_text(1, 40)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(1, 39)} {repeated_phrase}",
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    rows = (
        quality.with_quality_counts(make_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [rows[0][name] for name in quality.COUNT_COLUMNS] == [
        7,
        18,
        6,
        8,
        2,
        4,
        1,
        0,
    ]
    assert [row.n_repeat_words for row in rows] == [0, 6, 10, 10, 0, 0]
    assert [row.base_failed for row in rows] == [True, True, False, True, True, False]


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    texts = [generate_text(seed, 20) for seed in range(201)]
    counts_df = materialize_as_table(
        quality.with_quality_counts(make_documents_from_texts(spark, texts))
    )
    partial_sketches = [
        quality.build_signal_sketches(counts_df.filter(f"doc_id {operator} 70"))
        for operator in ("<", ">=")
    ]
    (thresholds,) = quality.fit_thresholds(
        quality.build_signal_sketches(counts_df)
    ).collect()
    assert quality.fit_thresholds(
        partial_sketches[0].union(partial_sketches[1])
    ).collect() == [thresholds]
    exact_quartiles = np.quantile(
        [len(text.replace(" ", "")) / 20 for text in texts], [0.25, 0.75]
    )
    assert list(thresholds.quartiles["word_length"]) == pytest.approx(
        exact_quartiles, rel=quality.SKETCH_ERROR
    )


def test_outlier_thresholds_depend_on_source(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 200).replace(" ", "* ")

    rows = [Doc(seed, generate_text(seed, 200), "en", "web") for seed in range(300)]
    rows += [
        Doc(seed, generate_symbol_heavy_text(seed), "en", "code")
        for seed in range(300, 360)
    ]
    rows += [
        Doc(seed, generate_symbol_heavy_text(seed), "xx", f"site {seed}")
        for seed in range(360, 420)
    ]
    rows += [
        Doc(-1, generate_symbol_heavy_text(1), "en", "web"),
        Doc(-2, generate_symbol_heavy_text(2), "en", "tiny"),
    ]
    rows += [Doc(-3, generate_text(3, 200).upper(), "en", "web")]
    evaluated_df = quality.evaluate_quality(make_documents_df(spark, rows))
    rejected_df = evaluated_df.filter("NOT kept")
    assert collect_sorted_rows(
        rejected_df.select("doc_id", F.element_at("failed_signals", -1))
    ) == [
        (-3, "capital_share"),
        (-2, "symbols_per_word"),
        (-1, "symbols_per_word"),
    ]


def test_short_text_with_symbols_passes_only_if_source_uses_symbols(spark):
    rows = [Doc(seed, generate_text(seed, 100), "en", "plain") for seed in range(60)]
    rows += [
        Doc(seed, f"{generate_text(seed, 100)} *", "en", "starred")
        for seed in range(60, 120)
    ]
    # Synthetic test data: a short text corrupted with symbols.
    noisy_text = f"{generate_text(1, 12)}***"
    rows += [Doc(-1, noisy_text, "en", "plain"), Doc(-2, noisy_text, "en", "starred")]
    rejected_df = quality.evaluate_quality(make_documents_df(spark, rows)).filter(
        "NOT kept"
    )
    failed_signals = F.array_join("failed_signals", ",")
    assert collect_sorted_rows(rejected_df.select("doc_id", failed_signals)) == [
        (-1, "symbols_per_word")
    ]


def test_quality_filter_handles_edge_cases(odd_docs):
    verdicts = collect_sorted_rows(
        quality.evaluate_quality(odd_docs).select("doc_id", "kept")
    )
    expected_ids = [-(2**63), 8, 10, 10, 10, 11, 12, 12, None, None]
    assert len(verdicts) == len(make_edge_case_docs())
    assert [doc_id for doc_id, is_kept in verdicts if is_kept] == expected_ids
    filtered_df = quality.drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "kept")) == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_verdicts(no_docs):
    assert quality.evaluate_quality(no_docs).isEmpty()


def test_sample_counts_match_reference_sql(spark, sample_folder):
    expected = run_reference_sql("quality_counts", sample_folder)
    evaluated_df = queries.quality_verdicts(spark, sample_folder)
    assert_same_rows(evaluated_df.select(expected.column_names), expected)


def test_verdicts_agree_with_held_out_labels(spark, large_sample_folder):
    labels_df = spark.read.parquet(f"{large_sample_folder}/labels.parquet")
    evaluated_df = queries.quality_verdicts(spark, large_sample_folder).join(
        labels_df, "doc_id"
    )
    pass_rates_df = (
        evaluated_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    (_, low_quality_pass_rate), (_, clean_pass_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert low_quality_pass_rate < 0.05 and clean_pass_rate > 0.995
