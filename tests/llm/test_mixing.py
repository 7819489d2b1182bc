"""Test source mixing against hand-computed targets and systematic sampling guarantees."""

import math
import re
from collections import Counter, defaultdict

import pytest

from stockwatt.llm import queries
from stockwatt.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    Doc,
    make_documents_df,
    largest_partition_share,
    make_edge_case_docs,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_source_documents(spark, doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents_df(
        spark,
        [
            Doc(doc_id, "word " * 10, source=source)
            for doc_id, source in enumerate(sources)
        ],
    )


def assert_sample_matches_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        sampling_rate = row.target / row.source_size if row.size else 0
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 3
    for rows in rows_by_source.values():
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows)


@pytest.mark.parametrize(
    ("weights", "scale", "targets"),
    [
        ((1, 2, 3), 1, {"B": 210, "a": 30, "é": 600, None: 210}),
        ({"a": 1, "B": 1, "unused": 5}, 0.5, {"B": 495, "a": 30, "é": 0, None: 0}),
        ({"a": 1, "é": 1}, 1, {"B": 0, "a": 30, "é": 600, None: 0}),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    spark, weights, scale, targets
):
    docs_df = make_source_documents(spark, {"a": 1, None: 44, "B": 40, "é": 20})
    plan_rows = plan_mix(docs_df, weights, scale).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert_sample_matches_targets(plan_rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = make_source_documents(spark, {"a": 200, "b": 150})
    baseline_rows = collect_sorted_rows(plan_mix(docs_df, [1, 2]))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_sorted_rows(plan_mix(docs_df.repartition(7), [1, 2])) == baseline_rows
    )
    assert collect_sorted_rows(plan_mix(docs_df, [1, 2], seed=1)) != baseline_rows


def test_mix_matches_plan_for_edge_cases(odd_docs):
    plan_rows = plan_mix(odd_docs, [1, 2, 3]).collect()
    expected_sizes = Counter(
        (row.doc_id, len(split_words(row.text))) for row in make_edge_case_docs()
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    assert_sample_matches_targets(plan_rows)
    mixed_df = mix_sources(odd_docs, [1, 2, 3])
    assert mixed_df.columns == odd_docs.columns
    expected_copies = Counter(
        (row.doc_id, copy + 1) for row in plan_rows for copy in range(row.copies)
    )
    assert (
        Counter(collect_sorted_rows(mixed_df.select("doc_id", "copy")))
        == expected_copies
    )


def test_heavily_duplicated_row_does_not_skew_plan_or_mix(repeated_row, configure):
    # Ranges are hash-partitioned, so with few partitions a chance collision would look like skew.
    configure({"spark.sql.shuffle.partitions": "24"})
    assert largest_partition_share(plan_mix(repeated_row, [1], scale=2)) < 0.3
    mixed_df = mix_sources(repeated_row, [1], scale=2)
    assert largest_partition_share(mixed_df) < 0.3
    assert collect_sorted_rows(mixed_df.groupBy("copy").count()) == [
        (1, 4001),
        (2, 4001),
    ]


def test_samples_nothing_from_empty_input_or_empty_text(spark, no_docs):
    assert plan_mix(no_docs, [1]).isEmpty()
    assert collect_sorted_rows(
        plan_mix(make_documents_df(spark, [Doc(1, "")]), [1])
    ) == [(1, "web", 0, 0, 0.0, 0, 0)]


def test_rejects_negative_weights(no_docs):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(no_docs, [1, -1])


def test_sample_targets_match_reference_sql_without_python_udfs(
    spark, sample_folder, capsys
):
    expected = run_reference_sql("source_targets", sample_folder)
    plan_df = queries.source_mix(spark, sample_folder)
    assert_same_rows(plan_df.select(expected.column_names), expected)
    assert_sample_matches_targets(plan_df.collect())
    plan_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
