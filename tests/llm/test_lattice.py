"""Test token counts and likelihoods against a brute-force enumeration of segmentations."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from stockwatt.llm import queries
from stockwatt.llm.kernels import lattice
from stockwatt.llm.kernels.lattice import (
    viterbi_token_counts,
    build_trie,
    marginal_log_probs,
)
from stockwatt.llm.likelihood import PRIOR_COUNT, score_likelihood
from stockwatt.llm.token_counts import with_token_counts
from stockwatt.llm.vocabulary import Vocabulary, log_probabilities, read_pieces
from tests.llm.corpus import (
    lowered_words,
    make_documents_from_texts,
    make_edge_case_docs,
    read_sample_table,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows

RESERVED_SCORE = -9.0
PIECES = {
    " ": -3.0,
    " a": -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -3.0,
    "ba": -4.0,
    "aba": -6.5,
}
WORD_SETS = st.lists(st.text("abé😀", min_size=1, max_size=8), max_size=12, unique=True)
PIECE_SETS = st.dictionaries(
    st.text("abé", min_size=1, max_size=3), st.integers(-6, -1)
)


def enumerate_segmentations(word, pieces, byte_fallback=True):
    """Return the score and token count of every segmentation of a word."""
    if not word:
        return [(0.0, 0)]
    prefix_matches = [
        (len(piece), score, 1)
        for piece, score in pieces.items()
        if word.startswith(piece)
    ]
    if word[0] not in pieces:
        n_tokens = len(word[0].encode()) if byte_fallback else 1
        prefix_matches.append((1, n_tokens * RESERVED_SCORE, n_tokens))
    return [
        (score + suffix_score, n_tokens + n_suffix_tokens)
        for length, score, n_tokens in prefix_matches
        for suffix_score, n_suffix_tokens in enumerate_segmentations(
            word[length:], pieces, byte_fallback
        )
    ]


def marginal_log_likelihood(word, pieces, byte_fallback=True):
    return math.log(
        sum(
            math.exp(score)
            for score, _ in enumerate_segmentations(word, pieces, byte_fallback)
        )
    )


@given(WORD_SETS)
def test_trie_has_one_node_per_distinct_prefix(words):
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert len(build_trie(pa.array(words, pa.string())).parent) == len(prefixes) + 1


@settings(deadline=None)
@given(WORD_SETS, PIECE_SETS, st.booleans())
def test_viterbi_counts_and_marginals_match_brute_force(words, pieces, byte_fallback):
    word_array = pa.array(words, pa.string())
    vocab = Vocabulary(pieces, RESERVED_SCORE, byte_fallback)
    segmentations = [
        enumerate_segmentations(word, pieces, byte_fallback) for word in words
    ]
    expected_counts = [
        min(candidates, key=lambda seg: (-seg[0], seg[1]))[1]
        for candidates in segmentations
    ]
    assert viterbi_token_counts(word_array, vocab).tolist() == expected_counts
    expected_log_probs = [
        marginal_log_likelihood(word, pieces, byte_fallback) for word in words
    ]
    assert marginal_log_probs(word_array, vocab).tolist() == pytest.approx(
        expected_log_probs
    )


def test_log_probabilities_preserves_unigram_scores_and_normalizes_merge_ranks():
    assert log_probabilities({"a": -0.5, "b": -2.25}) == (
        {"a": -0.5, "b": -2.25},
        -2.25,
    )
    scores, reserved_score = log_probabilities(read_pieces()[0])
    assert sum(map(math.exp, scores.values())) + 257 * math.exp(
        reserved_score
    ) == pytest.approx(1)


def test_token_counts_match_unigram_tokenizer(spark, sample_folder):
    scores, reserved_score = log_probabilities(read_pieces()[0])
    entries = [("<unk>", reserved_score), ("\n", reserved_score), *scores.items()]
    tokenizer = Tokenizer(models.Unigram(entries, unk_id=0))
    docs = read_sample_table(sample_folder, "documents").to_pylist()
    expected = [
        (doc["doc_id"], len(tokenizer.encode(" " + doc["text"]))) for doc in docs
    ]
    assert (
        collect_sorted_rows(
            queries.token_counts(spark, sample_folder).drop("n_pre_tokens")
        )
        == expected
    )


def test_token_counts_handle_edge_cases_and_empty_input(odd_docs, no_docs):
    fallback_vocab = Vocabulary(
        {" ": -1.0, "xx": -1.0}, RESERVED_SCORE, byte_fallback=True
    )
    counts_df = with_token_counts(odd_docs, fallback_vocab)
    assert counts_df.columns == [*odd_docs.columns, "n_pre_tokens"]
    rows = collect_sorted_rows(counts_df.select("text", "n_tokens"))
    assert len(rows) == len(make_edge_case_docs())
    for text, n_tokens in rows:
        normalized = " " + text.replace("▁", " ") if text else ""
        assert n_tokens == len(normalized.encode()) - normalized.count("xx")
    assert with_token_counts(no_docs, fallback_vocab).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert (
        with_token_counts(invalid_utf8_df, Vocabulary(PIECES, RESERVED_SCORE, True))
        .collect()[0]
        .n_tokens
        == 4
    )


def test_score_marginalizes_over_segmentations_of_each_word(spark):
    texts = ["ABA  abab\nbé", None]
    vocab = Vocabulary(PIECES, RESERVED_SCORE, byte_fallback=True)
    scored_df = score_likelihood(
        make_documents_from_texts(spark, texts), vocab, held_out=F.lit(True)
    )
    words_log_prob = sum(
        marginal_log_likelihood(" " + word, PIECES) for word in ("aba", "abab", "bé")
    )
    text_score, null_score = (
        pytest.approx(score / math.log(10))
        for score in (words_log_prob + RESERVED_SCORE, RESERVED_SCORE)
    )
    assert collect_sorted_rows(scored_df) == [
        (0, True, 4, 0, 0, pytest.approx(0), text_score, text_score),
        (1, True, 1, 0, 0, pytest.approx(0), null_score, null_score),
    ]


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_adapted_score_backs_off_from_word_counts_to_lattice(spark, frequent_words):
    docs_df = make_documents_from_texts(spark, ["ab ab", "ab ba"])
    vocab = Vocabulary(PIECES, RESERVED_SCORE, True)
    scored_df = score_likelihood(docs_df, vocab, F.col("doc_id") == 1, frequent_words)
    token_stats = [
        (2, marginal_log_likelihood(" ab", PIECES)),
        (0, marginal_log_likelihood(" ba", PIECES)),
        (1, RESERVED_SCORE),
    ]
    expected = sum(
        math.log10((count + 2 * math.exp(score)) / 5) for count, score in token_stats
    )
    assert scored_df.filter("held_out").first().adapted_score == pytest.approx(expected)


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_base_scores_handle_edge_cases(odd_docs, vocabulary, frequent_words):
    rows = [
        (row.doc_id, [*lowered_words(row.text), " "]) for row in make_edge_case_docs()
    ]
    train_counts = Counter(
        token for doc_id, tokens in rows if doc_id not in (7, 12) for token in tokens
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id in (7, 12),
            "n_tokens": len(tokens),
            "n_known": sum(token in train_counts for token in tokens),
            "train_tokens": train_counts.total(),
            "base_score": sum(
                math.log10((train_counts[token] + 0.5) / smoothed_total)
                for token in tokens
            ),
        }
        for doc_id, tokens in rows
    ]
    scored_df = score_likelihood(
        odd_docs, vocabulary, F.col("doc_id").isin(7, 12), frequent_words
    )
    assert_same_rows(
        scored_df.drop("score", "adapted_score"), pa.Table.from_pylist(expected)
    )


def test_empty_input_returns_no_scores(no_docs, vocabulary):
    assert score_likelihood(no_docs, vocabulary, F.lit(False)).isEmpty()


def test_sample_base_scores_match_reference_sql(spark, sample_folder):
    doc_ids = read_sample_table(sample_folder, "documents")["doc_id"].to_pylist()
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % i) % 5 == 1 for i in doc_ids],
        }
    )
    scored_df = queries.lattice_likelihood(spark, sample_folder)
    expected = run_reference_sql("word_count_scores", sample_folder, folds=folds)
    assert_same_rows(scored_df.drop("score", "lattice_score"), expected)
    (gain,) = (
        scored_df.filter("held_out").selectExpr("sum(score - lattice_score)").first()
    )
    assert gain > 0


def test_held_out_scores_are_close_to_word_count_baseline(spark, sample_folder):
    rows = queries.lattice_likelihood(spark, sample_folder).filter("held_out").collect()
    assert all(-math.inf < row.score < 0 for row in rows)
    # The baseline maps all out-of-vocabulary words to one token; the lattice must segment each one.
    assert sum(row.score for row in rows) > 1.25 * sum(row.base_score for row in rows)


@pytest.mark.parametrize("nodes_at_once", [3, 1000])
def test_expected_piece_counts_sum_to_expected_token_count(monkeypatch, nodes_at_once):
    monkeypatch.setattr(lattice, "NODES_AT_ONCE", nodes_at_once)
    words = [" aba", " abab", " a", " bé😀ba"]
    piece_counts = lattice.expected_piece_counts(
        pa.array(words), Vocabulary(PIECES, RESERVED_SCORE, True)
    )
    expected = sum(
        n_tokens * math.exp(score - marginal_log_likelihood(word, PIECES))
        for word in words
        for score, n_tokens in enumerate_segmentations(word, PIECES)
    )
    assert (piece_counts[0], piece_counts.sum()) == pytest.approx((6, expected))


def test_fit_weights_pieces_by_expected_counts_in_training_words_only(spark):
    docs_df = make_documents_from_texts(spark, ["a A", "ab ba"])
    vocab = Vocabulary(PIECES, RESERVED_SCORE, True)
    scored_df = score_likelihood(docs_df, vocab, F.col("doc_id") == 1, fit_passes=1)
    single_piece_prob = math.exp(PIECES[" a"] - marginal_log_likelihood(" a", PIECES))
    piece_counts = Counter(
        {
            " a": single_piece_prob,
            " ": 1 - single_piece_prob,
            "a": 1 - single_piece_prob,
        }
    )
    fitted_scores = {
        piece: math.log(
            (piece_counts[piece] + PRIOR_COUNT * math.exp(score))
            / (piece_counts.total() + PRIOR_COUNT)
        )
        for piece, score in {**PIECES, "end": RESERVED_SCORE}.items()
    }
    expected = (
        marginal_log_likelihood(" ab", fitted_scores)
        + marginal_log_likelihood(" ba", fitted_scores)
        + fitted_scores["end"]
    )
    assert scored_df.filter("held_out").first().score == pytest.approx(
        expected / math.log(10)
    )


def test_fit_keeps_edge_case_scores_finite_and_handles_empty_input(
    odd_docs, no_docs, vocabulary
):
    rows = score_likelihood(
        odd_docs, vocabulary, F.col("doc_id") == 7, fit_passes=1
    ).collect()
    assert sum(math.isfinite(row.score + row.adapted_score) for row in rows) == len(
        make_edge_case_docs()
    )
    assert score_likelihood(no_docs, vocabulary, F.lit(False), fit_passes=1).isEmpty()
