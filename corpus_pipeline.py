"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the output of the previous one. Results are materialized as Parquet between
stages, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.llm.decontamination import drop_contaminated
from stockwatt.llm.documents import read_corpus_table
from stockwatt.llm.mixing import mix_sources
from stockwatt.llm.near_duplicates import drop_near_duplicates
from stockwatt.llm.quality import drop_low_quality
from stockwatt.llm.queries import SOURCE_WEIGHTS
from stockwatt.llm.secret_scan import load_guess_estimator, redact_secrets
from stockwatt.session import materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``; no documents are dropped."""
    redacted = redact_secrets(docs, load_guess_estimator())
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 1, 2 and 3 in turn, adding a ``copy`` column."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("source_mix", mix_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
