"""Shared document fixtures for the corpus tests."""

import pytest
from pyspark.sql import functions as F

from stockwatt.llm.vocabulary import load_vocabulary
from tests.llm.corpus import make_documents_df, make_edge_case_docs, generate_text

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = """
    row doc group size count score kept copy copies bucket node digest result leaks secrets spans
    held_out n_words n_tokens base_failed lang_pred quartiles reach repeat turn _salt _block a.b
""".split()


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture
def odd_docs(spark, as_if_large):
    """Edge-case documents with colliding extra columns; automatic broadcast joins are disabled."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return make_documents_df(spark, make_edge_case_docs()).withColumns(extra_columns)


@pytest.fixture
def repeated_row(spark, configure):
    """4,000 identical rows and one near-duplicate, in a session with a low skew join threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    is_near_duplicate = F.col("id") == 0
    return spark.range(4001, numPartitions=8).select(
        is_near_duplicate.cast("bigint").alias("doc_id"),
        F.when(is_near_duplicate, f"{generate_text(1, 150)}!")
        .otherwise(generate_text(1, 200))
        .alias("text"),
        F.lit("web").alias("source"),
    )


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])
