"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stockwatt.llm import queries
from stockwatt.llm.kernels.minhash import (
    EMPTY_BIN,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from stockwatt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stockwatt.operators import joins
from tests.llm.corpus import (
    lowered_words,
    make_documents_from_texts,
    generate_text,
    generate_words,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows, task_totals


def brute_force_groups(texts, width, is_candidate_pair=lambda i, j: True):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and is_candidate_pair(i, j)
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            min_group, max_group = sorted((groups[i], groups[j]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def generate_near_duplicates(seed, n_docs, max_edits):
    rng = Random(seed)
    original_words = generate_words(seed, 100)
    for _ in range(n_docs):
        edit_positions = rng.sample(range(100), rng.randint(0, max_edits))
        yield " ".join(
            rng.choice("xy") if i in edit_positions else word
            for i, word in enumerate(original_words)
        )


@pytest.mark.parametrize("size", [9, 90, 9000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng, match_rates = np.random.default_rng(size), []
    for _ in range(40):
        union = rng.integers(2**64, size=size + size // 9, dtype=np.uint64)
        left, right = compute_signatures(
            [np.sort(union[:size]), np.sort(union[-size:])], 240
        )
        assert EMPTY_BIN not in left
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize("width", [2, 5])
def test_grouping_handles_clusters_chains_boilerplate_and_exact_threshold(spark, width):
    numbers = [str(number) for number in range(1000)]
    chain = [
        " ".join(numbers[start : start + 89 + width])
        for start in (40, 0, 30, 10, 20, 51)
    ]
    boilerplate = [
        f"{generate_text(1, 60)} {generate_text(seed, 12)}" for seed in range(100, 140)
    ]
    texts = [
        *chain,
        *boilerplate,
        *generate_near_duplicates(2, 120, 12),
        "A b",
        "a\tB",
        "é",
        "É",
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_from_texts(spark, texts), SimilarityConfig(shingle_words=width)
    )
    expected = brute_force_groups(texts, width)
    assert [group for _, _, group, _ in expected[:6]] == [0, 0, 0, 0, 0, 5]
    assert collect_sorted_rows(groups_df) == expected


def test_groups_similar_documents_that_do_not_match_bucket_representative(
    spark, as_if_large
):
    texts = list(generate_near_duplicates(3, 150, 10))
    buckets = compute_band_keys(
        compute_signatures(build_shingle_sets(pa.array(texts), 2), 1), 1
    ).ravel()
    groups_df = find_near_duplicate_groups(
        make_documents_from_texts(spark, texts),
        SimilarityConfig(2, bands=1, band_rows=1),
    )
    within_bucket_groups = brute_force_groups(
        texts, 2, lambda i, j: buckets[i] == buckets[j]
    )
    # Expect no false negatives within a bucket and no false positives overall.
    for finer, coarser in pairwise(
        [
            within_bucket_groups,
            collect_sorted_rows(groups_df),
            brute_force_groups(texts, 2),
        ]
    ):
        assert all(
            coarser[doc_id][2] == coarser[group][2] for doc_id, _, group, _ in finer
        )


def test_grouping_handles_edge_cases(odd_docs):
    groups_df = find_near_duplicate_groups(odd_docs).drop("n_shingles")
    singletons = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 6, 7, 8, 9, 12, None, None, -(2**63))
    ]
    grouped = [(4, 4, True), (5, 4, False), *[(10, 10, True)] * 3, (11, 10, False)]
    grouped += [(12, 12, True), (None, 12, False)]
    assert Counter(collect_sorted_rows(groups_df)) == Counter(singletons + grouped)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    doc_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ]
    assert doc_ids == [-(2**63), 1, 2, 3, 4, 6, 7, 8, 9, 10, 12, 12, None, None]


def test_heavily_duplicated_row_does_not_skew_shuffle(
    spark, repeated_row, configure, monkeypatch
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    with task_totals(spark) as task_metrics:
        deduplicated_df = drop_near_duplicates(repeated_row).select("doc_id")
        assert collect_sorted_rows(deduplicated_df) == [(0,), (1,)]
    assert task_metrics["most_fetched"] < repeated_row.count() / 3


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_sample_groups_match_reference_sql(spark, sample_folder):
    groups_df = queries.near_duplicates(spark, sample_folder)
    assert_same_rows(groups_df, run_reference_sql("near_duplicates", sample_folder))
