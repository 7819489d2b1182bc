"""Schemas and shared helpers for document tables.

A document table has an integer ``doc_id`` and a ``text``; some operators also need ``lang`` and
``source``. All are nullable, ids need not be unique, and extra columns may have any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Matches the key's type after it is stored, so joins avoid a cast and an extra shuffle.
KEY_TYPE = "struct<id: bigint, content: bigint>"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``corpus_dir`` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        f"{corpus_dir}/{name}.parquet"
    )


def sanitize_text(text_col: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def document_key() -> Column:
    """Build a join key from the id and text hash that is deterministic across task retries.

    Unlike the id alone, the key is null-safe in joins and distinguishes texts that share an id.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def collect_sets_by_document(df: DataFrame) -> DataFrame:
    """Group by the ``doc`` key and collect the distinct non-null values of every other column."""
    value_cols = df.drop("doc").columns
    # Grouping by the key's fields forces a separate shuffle for a downstream join, which adaptive
    # query execution needs to split the skewed partition of a heavily duplicated row.
    return (
        df.groupBy("doc.id", "doc.content")
        .agg(*(F.collect_set(name).alias(name) for name in value_cols))
        .select(F.struct("id", "content").cast(KEY_TYPE).alias("doc"), *value_cols)
    )


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)
