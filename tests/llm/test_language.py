"""Tests for language detection against a pure-Python reference and on held-out documents."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwatt.llm import language, queries
from stockwatt.llm.documents import read_corpus_table
from stockwatt.llm.language import fit_profiles, with_language
from tests.llm.corpus import (
    Doc,
    make_documents_df,
    make_documents_from_texts,
    make_edge_case_docs,
)
from tests.support import collect_sorted_rows

PROFILE_SIZE = 40


def build_ngram_profile(text):
    words = (
        f" {''.join(chars).lower()} "
        for is_alpha, chars in groupby(text, str.isalpha)
        if is_alpha
    )
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    ranked = sorted(
        ngram_counts.keys() - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:PROFILE_SIZE])}


def find_nearest_language(text, language_profiles):
    doc_profile = build_ngram_profile(text or "")
    if not doc_profile:
        return "und", 0
    distance, lang = min(
        (
            sum(
                abs(rank - ranks[ngram]) if ngram in ranks else PROFILE_SIZE
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in language_profiles.items()
    )
    return lang, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


def test_edge_case_predictions_minimize_out_of_place_distance(odd_docs):
    text_by_lang = defaultdict(str)
    for doc in make_edge_case_docs():
        text_by_lang[doc.lang] += f" {doc.text or ''}"
    language_profiles = {
        lang: build_ngram_profile(text) for lang, text in text_by_lang.items() if lang
    }
    predictions = with_language(
        odd_docs, fit_profiles(odd_docs, PROFILE_SIZE), PROFILE_SIZE
    )
    assert predictions.columns == odd_docs.columns
    rows = collect_sorted_rows(predictions.select("text", "lang_pred", "score"))
    assert len(rows) == len(make_edge_case_docs())
    assert [row[1:] for row in rows] == [
        find_nearest_language(row[0], language_profiles) for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé倉 1", max_size=30), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_counts_ngrams_across_chunk_boundaries(texts, chunk_size):
    padded_texts = pa.array([f"  {text} " for text in texts])
    row_indices = np.arange(len(texts))
    expected = language._count_ngrams(padded_texts, row_indices)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "CHARACTERS_AT_ONCE", chunk_size)
        assert np.array_equal(
            language._count_ngrams(padded_texts, row_indices), expected
        )


def test_breaks_language_ties_alphabetically(spark):
    docs = make_documents_df(
        spark, [Doc(1, "same text", "zz"), Doc(2, "same text", "aa")]
    )
    predictions = with_language(
        make_documents_from_texts(spark, ["SAME text", "倉庫"]), fit_profiles(docs)
    )
    assert collect_sorted_rows(predictions.select("lang_pred", "score")) == [
        ("aa", 0.0),
        ("aa", 1.0),
    ]


def test_language_is_undetermined_without_profiles(spark, no_docs):
    profiles = fit_profiles(no_docs)
    assert with_language(make_documents_from_texts(spark, ["text"]), profiles).first()[
        -2:
    ] == ("und", 0.0)
    assert with_language(no_docs, profiles).isEmpty()


def test_accuracy_on_held_out_documents(spark, large_sample_folder):
    labels = read_corpus_table(spark, large_sample_folder, "documents").select(
        "doc_id", "lang"
    )
    held_out = queries.document_languages(spark, large_sample_folder).filter("held_out")
    (accuracy,) = (
        held_out.join(labels, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()
    )
    assert accuracy > 0.98
