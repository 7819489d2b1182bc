"""CSV export of input tables, for exchange between teams and systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.operators.joins import union_all
from stockwatt.sources.schemas import BUSINESS_KEYS, MASTER_TABLES
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, snapshot


def csv_table(name: str) -> Table:
    """Return the table definition for an input table's CSV export."""
    return Table(name, format="csv")


def export_csv(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Write input tables as CSV with a header, replacing any previous export."""
    store.replace_all({csv_table(name): df for name, df in tables.items()})


def publish_reference_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the warehouse, product and quarterly total master tables as lossless CSV.

    Returns every cell read back from the files as a string, for auditing.
    """
    store = Store(spark, output)
    export_csv(store, snapshot(spark, source, MASTER_TABLES))
    store.commit()
    return union_all(
        _unpivot_cells(name, store.read(csv_table(name))) for name in MASTER_TABLES
    )


def _unpivot_cells(name: str, df: DataFrame) -> DataFrame:
    as_strings = df.select(
        F.lit(name).alias("table_name"),
        F.concat_ws("|", *BUSINESS_KEYS[name]).alias("record_key"),
        *(F.col(column).cast("string") for column in df.columns),
    )
    return as_strings.unpivot(
        ["table_name", "record_key"], df.columns, "column_name", "cell_text"
    )
