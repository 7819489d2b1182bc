"""Tests for alignment against a full-matrix reference and leak detection in synthetic documents."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwatt.llm import decontamination, queries
from stockwatt.llm.decontamination import drop_contaminated, find_leaks
from stockwatt.llm.kernels.alignment import smith_waterman
from stockwatt.llm.kernels.arrays import lengths_to_offsets
from tests.llm.corpus import (
    make_documents_from_texts,
    make_edge_case_docs,
    generate_text,
    generate_words,
    read_sample_table,
)
from tests.support import collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment(query, target):
    scores = np.zeros((len(query) + 1, len(target) + 1), int)
    for i, query_token in enumerate(query, 1):
        for j, target_token in enumerate(target, 1):
            match_score = 2 if query_token == target_token else -1
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + match_score,
                scores[i - 1, j] - 1,
                scores[i, j - 1] - 1,
            )
    return scores.max(), scores.max(axis=0).argmax()


def flat(sequences):
    lengths = np.array([len(sequence) for sequence in sequences])
    return np.concatenate(sequences), lengths_to_offsets(lengths)[:-1], lengths


def make_items_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_full_matrix_reference(pairs):
    actual = smith_waterman(*map(flat, zip(*pairs)))
    assert list(zip(*actual)) == [reference_alignment(*pair) for pair in pairs]


def test_detects_exact_reformatted_and_edited_copies_but_not_shared_phrases(spark):
    item_words = generate_words(1, 30)
    variants = [
        item_words,
        [f"«{word.upper()}»," for word in item_words],
        ["other" if i % 4 == 3 else word for i, word in enumerate(item_words)],
        [*item_words[:10], "put", "in", *item_words[10:20], *item_words[23:]],
        item_words[10:17],
        Random(1).sample(item_words, len(item_words)),
    ]
    texts = [
        " ".join([generate_text(2, 200), *variant, generate_text(3, 200)])
        for variant in variants
    ]
    leaks = find_leaks(
        make_documents_from_texts(spark, texts),
        make_items_df(spark, [(7, " ".join(item_words))]),
    )
    assert collect_sorted_rows(leaks) == [
        (0, 7, 60, 1.0, 200, 230),
        (1, 7, 60, 1.0, 200, 230),
        (2, 7, 39, 39 / 60, 200, 230),
        (3, 7, 49, 49 / 60, 200, 229),
    ]


def test_rare_bigrams_detect_copy_with_every_third_word_changed(spark):
    item_words = generate_words(1, 30)
    edited_text = " ".join(
        "other" if i % 3 == 2 else word for i, word in enumerate(item_words)
    )
    docs = make_documents_from_texts(spark, [edited_text, generate_text(2, 20_000)])
    leaks = find_leaks(docs, make_items_df(spark, [(7, " ".join(item_words))]))
    assert collect_sorted_rows(leaks) == [(0, 7, 31, 31 / 60, 0, 29)]


def test_detects_thirteen_word_overlap_with_long_item(spark):
    item_words = generate_words(1, 200)
    docs = make_documents_from_texts(
        spark, [" ".join(item_words[90 : 90 + count]) for count in (12, 13)]
    )
    leaks = find_leaks(docs, make_items_df(spark, [(7, " ".join(item_words))]))
    assert collect_sorted_rows(leaks) == [(1, 7, 26, 13 / 200, 0, 13)]


def test_detects_heavily_duplicated_items(spark):
    texts = [
        f"{generate_text(seed, 5)} {generate_text(0, 20)}" for seed in range(1, 501)
    ]
    items = make_items_df(
        spark, [(item_id, generate_text(0, 20)) for item_id in range(20)]
    )
    assert (
        find_leaks(make_documents_from_texts(spark, texts), items).count() == 500 * 20
    )


@pytest.mark.parametrize("ending", ["same", "variant{}"])
def test_edited_copy_matches_every_overlapping_item(spark, ending):
    item_words = generate_words(1, 29)
    # Synthetic edit: replace every third word so that no n-gram longer than a bigram matches.
    edited_text = " ".join(
        "other" if i % 3 == 2 else word for i, word in enumerate(item_words)
    )
    docs = make_documents_from_texts(spark, [edited_text, generate_text(2, 20_000)])
    items = make_items_df(
        spark, [(n, " ".join([*item_words, ending.format(n)])) for n in range(20)]
    )
    assert collect_sorted_rows(find_leaks(docs, items)) == [
        (0, n, 31, 31 / 60, 0, 29) for n in range(20)
    ]


@pytest.mark.parametrize("hits_at_once", [1, 10**6])
def test_duplicate_items_are_indexed_once_and_found_at_any_batch_size(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    block = pa.table(
        {
            "item_id": [1, 2, None, 4],
            "text": [text_a, text_b, text_a, f"{text_a.upper()}!"],
        }
    )
    item_ids, words = decontamination._deduplicate_items(block)
    assert item_ids.to_pylist() == [[1, None, 4], [2]]
    counts = np.ones(len(words.distinct) + 1)
    index = decontamination._SeedIndex(
        item_ids, words, counts, decontamination.DEFAULT_LEAK_CONFIG
    )
    (leaks,) = index.leaks(pa.array([text_b, "", f"{text_b} {text_a} {text_a}"]))
    actual = [
        [(leak["item_id"], leak["start_word"]) for leak in row]
        for row in leaks.to_pylist()
    ]
    assert actual == [[(2, 0)], [], [(1, 20), (None, 20), (4, 20), (2, 0)]]


@pytest.mark.parametrize("block_bytes", [1000, 10**6])
def test_handles_edge_case_docs_and_items_at_any_block_size(
    spark, odd_docs, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    long_doc_suffix = " ".join(generate_words(8, 40_000)[-20:])
    rows = [
        (1, None),
        (2, ""),
        (3, "word"),
        *[(4, generate_text(10, 20))] * 2,
        (None, generate_text(14, 20)),
    ]
    items = make_items_df(spark, [*rows, (5, long_doc_suffix)])
    leaks = collect_sorted_rows(find_leaks(odd_docs, items).select("doc_id", "item_id"))
    assert leaks == [(8, 5), (10, 4), (10, 4), (10, 4), (11, 4), (None, None)]
    clean_docs = drop_contaminated(odd_docs, items)
    assert (clean_docs.columns, clean_docs.count()) == (
        odd_docs.columns,
        len(make_edge_case_docs()) - len(leaks),
    )


def test_empty_tables_have_no_leaks(spark, no_docs):
    assert find_leaks(
        no_docs, make_items_df(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_from_texts(spark, [generate_text(1, 20)]),
            make_items_df(spark, []),
        ).count()
        == 1
    )


def test_sample_leaks_match_substring_search(spark, sample_folder):
    def read_normalized_texts(table_name, id_column):
        rows = read_sample_table(sample_folder, table_name).to_pylist()
        return {
            row[id_column]: " ".join(re.findall(r"[^\W_]+", row["text"].lower()))
            for row in rows
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    leaks = queries.benchmark_leaks(spark, sample_folder)
    assert collect_sorted_rows(leaks.select("doc_id", "item_id")) == expected != []
