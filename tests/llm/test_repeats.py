"""Test repeated substring removal against brute-force sliding window counts."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwatt.llm import queries, repeats
from stockwatt.llm.kernels.suffixes import bucket_pointers
from stockwatt.llm.repeats import remove_repeats
from tests.llm.corpus import (
    make_documents_from_texts,
    make_edge_case_docs,
    generate_text,
    read_sample_table,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_remove_repeats(texts, length):
    """Yield the retained bytes and removed spans for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(encoded[i : i + length]) for i in range(len(encoded) - length + 1)]
        for encoded in encoded_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for encoded, doc_hashes in zip(encoded_texts, hashes_by_doc):
        removal_mask = bytearray(len(encoded))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(encoded, removal_mask) if not is_removed
        )
        yield kept_bytes, tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )


def assert_repeats_removed(docs_df, doc_ids, texts, length):
    rows = remove_repeats(docs_df, length).collect()
    assert Counter(
        (r.doc_id, r.kept, tuple(map(tuple, r.removed))) for r in rows
    ) == Counter(
        (doc_id, *expected)
        for doc_id, expected in zip(doc_ids, reference_remove_repeats(texts, length))
    )


def reference_shared_spans(texts, width):
    """Yield each text's word spans covered by passages that also occur in another text."""
    words_by_doc = [split_words(text) for text in texts]
    passages_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    doc_frequencies = Counter(
        passage for passages in passages_by_doc for passage in set(passages)
    )
    for words, passages in zip(words_by_doc, passages_by_doc):
        shared_mask = bytearray(len(words))
        for start, passage in enumerate(passages):
            if doc_frequencies[passage] > 1:
                shared_mask[start : start + width] = b"x" * width
        yield tuple(match.span() for match in re.finditer(b"x+", shared_mask))


def assert_kept_text_and_shared_spans(docs_df, doc_ids, texts, width):
    rows = remove_repeats(docs_df, passage_words=width).collect()
    expected_bytes = (
        kept_bytes for kept_bytes, _ in reference_remove_repeats(texts, 400)
    )
    assert Counter(
        (r.doc_id, r.kept, tuple(map(tuple, r.shared))) for r in rows
    ) == Counter(zip(doc_ids, expected_bytes, reference_shared_spans(texts, width)))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=1, max_size=200),
    st.integers(1, 30),
)
def test_bucket_pointers_order_suffixes_by_prefix(values, depth):
    pointers = bucket_pointers(np.array(values, np.uint8), depth)
    windows = [tuple(values[i : i + depth]) for i in range(len(values) - depth + 1)]
    assert [window for _, window in sorted(set(zip(pointers, windows)))] == sorted(
        set(windows)
    )
    assert len(set(pointers[: len(windows)])) == len(set(windows))


@pytest.mark.parametrize(
    ("length", "part_bytes"), [(1, 10), (13, 40), (30, 10**5), (30, 100)]
)
def test_dense_repeats_match_reference_with_and_without_bucket_splitting(
    spark, monkeypatch, length, part_bytes
):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    rng = Random(length)
    passages = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(60)]
    texts = ["".join(rng.choices(passages, k=rng.randint(0, 6))) for _ in range(80)]
    texts += ["ab" * 40 + "c", "z", "q" * length, "r" * (length + 1)]
    assert_repeats_removed(
        make_documents_from_texts(spark, texts), range(len(texts)), texts, length
    )


def test_repeat_requires_400_bytes_within_one_document(spark):
    passage = generate_text(1, 400).encode("ascii", "ignore").decode()
    too_short = passage[:399]
    at_threshold = passage[400:800]
    split_passage = passage[800:1200]
    texts = [
        f"<{too_short}>",
        f"({too_short})",
        f"<{at_threshold}>",
        f"({at_threshold})",
        split_passage[:200],
        split_passage[200:],
        split_passage,
    ]
    rows = collect_sorted_rows(
        remove_repeats(make_documents_from_texts(spark, texts)).select("doc_id", "kept")
    )
    assert [kept_bytes.decode() for _, kept_bytes in rows] == [
        *texts[:2],
        "<>",
        "()",
        *texts[4:],
    ]


def test_repeat_removal_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    doc_ids, texts, *_ = zip(*make_edge_case_docs())
    assert_repeats_removed(odd_docs, doc_ids, texts, 400)
    assert remove_repeats(no_docs).isEmpty()


def test_heavily_duplicated_row_does_not_skew_buckets_or_partitions(
    repeated_row, capsys
):
    result_df = remove_repeats(repeated_row).select(
        "doc_id", "kept", F.spark_partition_id()
    )
    doc_ids, kept_bytes, partition_ids = zip(*result_df.collect())
    assert Counter(zip(doc_ids, kept_bytes)) == {(0, b""): 4000, (1, b"!"): 1}
    assert max(Counter(partition_ids).values()) < 0.3 * len(partition_ids)
    # Both joins against the document texts reuse the same shuffle exchange.
    result_df.explain()
    assert re.search(r"ReusedExchange \[doc#\d+, bytes#", capsys.readouterr().out)


def test_reports_shared_passage_over_50_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit, intra_doc_repeat = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in zip("abc", (51, 50, 51))
    )
    texts = [
        f"< {over_limit} >",
        over_limit.replace(" ", "\n"),
        f"< {at_limit} >",
        f"( {at_limit} )",
        f"{intra_doc_repeat} - {intra_doc_repeat}",
    ]
    make_documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_substrings(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_removed", "n_shared_words")
    ) == [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]


@pytest.mark.parametrize("width", [1, 9, 51])
def test_dense_shared_passages_match_reference(spark, width):
    rng = Random(width)
    phrases = [" ".join(rng.choices("abé", k=rng.randint(1, 70))) for _ in range(90)]
    texts = ["\n".join(rng.choices(phrases, k=rng.randint(0, 5))) for _ in range(60)]
    texts += [*texts[:3], "q " * 3 * width, "r " * width, "r " * (width + 1)]
    assert_kept_text_and_shared_spans(
        make_documents_from_texts(spark, texts), range(len(texts)), texts, width
    )


def test_shared_passage_detection_handles_edge_cases(odd_docs, no_docs):
    doc_ids, texts, *_ = zip(*make_edge_case_docs())
    assert_kept_text_and_shared_spans(odd_docs, doc_ids, texts, 51)
    assert remove_repeats(no_docs, passage_words=51).isEmpty()
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeats(no_docs, passage_words=0)


def test_shared_passages_of_heavily_duplicated_row_do_not_skew_partitions(repeated_row):
    spans_df = remove_repeats(repeated_row, passage_words=51).select(
        "doc_id", F.inline("shared")
    )
    *span_columns, partition_ids = zip(
        *spans_df.select("*", F.spark_partition_id()).collect()
    )
    assert Counter(zip(*span_columns)) == {(0, 0, 200): 4000, (1, 0, 149): 1}
    assert max(Counter(partition_ids).values()) < 0.3 * len(partition_ids)


def test_sample_repeated_substrings_match_reference(spark, sample_folder):
    docs = read_sample_table(sample_folder, "documents").to_pydict()
    sizes = [len(text.encode()) for text in docs["text"]]
    reference_results = reference_remove_repeats(docs["text"], 400)
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for spans in reference_shared_spans(docs["text"], 51)
    ]
    assert collect_sorted_rows(queries.repeated_substrings(spark, sample_folder)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_shared_words,
        )
        for doc_id, size, (kept_bytes, spans), n_shared_words in zip(
            docs["doc_id"], sizes, reference_results, shared_word_counts
        )
    ]
