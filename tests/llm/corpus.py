"""Helpers for building synthetic test documents."""

import re
from collections.abc import Iterable
from random import Random
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.llm.queries import read_sql_statement

SYLLABLES = (
    "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ré sü ta to".split()
)
SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": "string", "source": "string"}
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_words(seed: int, word_count: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def make_edge_case_docs() -> list[Doc]:
    """Build docs with nulls in each column, empty and long texts, and duplicate texts, rows and IDs."""
    return [
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\n\v\f\r"),
        Doc(4, "Word"),
        Doc(5, "word\n", None),
        Doc(6, "12 34 \0 ?!"),
        Doc(7, "É😀 x\x1c\x85\xa0y ▁z 倉庫\r\nÉ😀", source=None),
        Doc(8, generate_text(8, 40_000), "fr", "books"),
        Doc(9, "x" * 70_000),
        *[Doc(10, generate_text(10, 120))] * 3,
        Doc(11, generate_text(10, 120), "fr"),
        Doc(12, generate_text(12, 90)),
        Doc(12, generate_text(13, 90), None, None),
        Doc(None, generate_text(12, 90)),
        Doc(None, generate_text(14, 60)),
        Doc(None, None, None, None),
        Doc(-(2**63), generate_text(15, 30), source=""),
    ]


def make_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], SCHEMA)
    return spark.createDataFrame(table).coalesce(3)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(
        spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)]
    )


def largest_partition_share(df: DataFrame) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def read_sample_table(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def run_reference_sql(name: str, folder: str, **tables: pa.Table) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB against the documents in ``folder``."""
    connection = duckdb.connect()
    for view_name, table in {
        "documents": read_sample_table(folder, "documents"),
        **tables,
    }.items():
        connection.register(view_name, table)
    return connection.sql(read_sql_statement(name)).to_arrow_table()
