"""Test the five-stage pipeline end to end on a synthetic corpus with one case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import Doc, make_documents_df, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(1000, 30)
# Fake password, used only for testing.
PASSWORD = "j8Vq2zL5xK"


def write_corpus_folder(spark, folder, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [Doc(seed, generate_text(seed, 200)) for seed in range(60)]
    dirty_docs = [
        Doc(100, generate_text(100, 200).replace(" ", "### ")),
        Doc(101, generate_text(0, 200) + " and more"),
        Doc(
            102, f"{generate_text(102, 100)} {BENCHMARK_ITEM} {generate_text(103, 70)}"
        ),
        Doc(104, f"{generate_text(104, 199)} password={PASSWORD}"),
    ]
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus_folder(spark, tmp_path, clean_docs + dirty_docs)
    )
    expected = [*clean_docs, Doc(104, f"{generate_text(104, 199)} password=[SECRET]")]
    assert collect_sorted_rows(result_df) == [
        (*doc, len(doc.text), 1) for doc in expected
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, odd_docs, no_docs, name, stage
):
    folder = write_corpus_folder(spark, tmp_path, [])
    docs_df = odd_docs.withColumn("n_chars", F.lit(None).cast("bigint"))
    result_df = stage(spark, docs_df, folder)
    assert result_df.columns == docs_df.columns
    assert {row.row for row in result_df.collect()} == {"extra"}
    assert stage(spark, no_docs, folder).isEmpty()
