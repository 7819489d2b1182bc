"""Load the star schema: the daily inventory fact table and its four dimensions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.periods import date_key
from stockwatt.loading.dimensions import (
    DIM_DATE,
    DIM_TARGETS,
    build_date_dimension,
    build_targets_dimension,
)
from stockwatt.loading.exports import csv_table, export_csv
from stockwatt.loading.rules import validate_master_table, validate_reports
from stockwatt.operators.joins import union_all
from stockwatt.operators.latest import global_aggregate
from stockwatt.operators.verification import (
    find_duplicate_keys,
    require_equal_totals,
    require_none,
)
from stockwatt.session import (
    ensure_min_parallelism,
    run_concurrently,
    materialize_as_table,
)
from stockwatt.sources.csv_files import MALFORMED_RECORD
from stockwatt.sources.csv_layouts import DAILY, read_csv_table
from stockwatt.sources.schemas import INPUT_SCHEMAS, MASTER_TABLES, STAR_INPUTS
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, SourceError, snapshot

DIM_WAREHOUSE = Table("dim_warehouse")
DIM_PRODUCT = Table("dim_product")
FACT = Table("fact_daily_inventory", "stock_date")
FAMILY_TARGETS = Table("family_targets")

# Target table for each input's valid rows. Family totals are kept alongside their quarterly rollup.
ACCEPTED_TABLES = {
    "warehouses": DIM_WAREHOUSE,
    "products": DIM_PRODUCT,
    "quarterly_deployments": FAMILY_TARGETS,
    "daily_inventory": FACT,
}
REJECTED_TABLES = {name: Table(f"rejected_{name}") for name in STAR_INPUTS}


class StarTables(dict[str, DataFrame]):
    """Input tables that were validated during a load and need no further validation."""


def load_star_schema(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the four input tables to CSV and load the star schema from those files.

    Returns the loaded and rejected row counts for each of the five tables. To load existing CSV
    files, use ``load_csv_delivery``.
    """
    store = Store(spark, output)
    tables = snapshot(spark, source, STAR_INPUTS)
    export_csv(
        store,
        {
            **tables,
            "daily_inventory": ensure_min_parallelism(tables["daily_inventory"]),
        },
    )
    inputs = {name: store.read(csv_table(name)) for name in STAR_INPUTS}
    return _load_and_verify(store, inputs, expected=tables[DAILY])


def load_csv_delivery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load the star schema from a directory containing ``<table>.csv`` for each of its four inputs.

    Columns are matched by header name. Daily files are read line by line so that large files can be
    split across tasks, unless ``quoted_line_breaks`` is set to allow multiline fields.
    """
    if isinstance(source, Mapping):
        raise SourceError("A delivery is a folder of CSV files, not a set of tables.")
    inputs = {
        name: read_csv_table(
            spark,
            name,
            INPUT_SCHEMAS[name],
            f"{source}/{name}.csv",
            quoted_line_breaks=quoted_line_breaks or name != DAILY,
        )
        for name in STAR_INPUTS
    }
    parsed = materialize_as_table(inputs[DAILY])
    return _load_and_verify(
        Store(spark, output), {**inputs, DAILY: parsed}, expected=parsed
    )


def write_validated_rows(
    store: Store, table_name: str, validated: DataFrame, *, in_place: bool = False
) -> None:
    """Write an input's valid rows to the star schema and quarantine those with a ``reason``."""
    store.load(
        ACCEPTED_TABLES[table_name],
        REJECTED_TABLES[table_name],
        validated,
        evidence=[MALFORMED_RECORD],
        in_place=in_place,
    )


def write_star_schema(store: Store, inputs: Mapping[str, DataFrame]) -> None:
    """Validate and write the master tables, then the fact table, then the derived dimensions."""
    _write_master_tables_and_fact(store, inputs)
    write_derived_dimensions(store, read_loaded_rows(store, DAILY))


def write_derived_dimensions(store: Store, reports: DataFrame) -> None:
    """Write the date dimension from ``reports`` and the targets dimension from the stored totals."""
    dates = build_date_dimension(reports.dropna(subset="stock_date"))
    store.replace_all(
        {
            DIM_DATE: dates,
            DIM_TARGETS: build_targets_dimension(store.read(FAMILY_TARGETS)),
        }
    )


def read_star_tables(store: Store) -> StarTables:
    """Read a loaded star schema as a ``source`` for jobs that require only valid rows."""
    return StarTables(
        (name, store.read(ACCEPTED_TABLES[name]).drop("date_key"))
        for name in STAR_INPUTS
    )


def read_loaded_rows(store: Store, table_name: str) -> DataFrame:
    """Read an input table's accepted and rejected rows; rejected rows have a ``reason``."""
    accepted = store.read(ACCEPTED_TABLES[table_name])
    return accepted.unionByName(
        store.read(REJECTED_TABLES[table_name]), allowMissingColumns=True
    )


def quarantine_fact_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine the reports that fail star schema validation so that sites can correct them.

    Stores the full rows and returns their keys with the first rejection ``reason``. Duplicates,
    negative values and quarter labels that do not match the date are not constraint violations.
    """
    inputs = snapshot(spark, source, STAR_INPUTS)
    master_tables = {
        name: validate_master_table(name, inputs[name]) for name in MASTER_TABLES
    }
    rejected = validate_reports(inputs["daily_inventory"], master_tables).dropna(
        subset="reason"
    )
    stored = Store(spark, output).publish(REJECTED_TABLES["daily_inventory"], rejected)
    return stored.select(
        "report_id", "stock_date", "warehouse_id", "product_id", "reason"
    )


def _write_master_tables_and_fact(
    store: Store, inputs: Mapping[str, DataFrame]
) -> None:
    def load_master_table(name: str) -> None:
        write_validated_rows(store, name, validate_master_table(name, inputs[name]))

    run_concurrently(
        store.spark, [partial(load_master_table, name) for name in MASTER_TABLES]
    )
    master_tables = {name: read_loaded_rows(store, name) for name in MASTER_TABLES}
    reports = validate_reports(inputs[DAILY], master_tables)
    write_validated_rows(store, DAILY, reports.select("*", date_key("stock_date")))


def _load_and_verify(
    store: Store, inputs: Mapping[str, DataFrame], expected: DataFrame
) -> DataFrame:
    """Publish all tables in a single commit once the written fact table passes verification.

    Report IDs must be unique, and row counts and units shipped per quarter and site must match the
    ``expected`` reports. These checks and the date dimension build read different columns and run
    concurrently.
    """
    _write_master_tables_and_fact(store, inputs)
    stored = read_loaded_rows(store, DAILY)
    actual_and_expected = (
        df.withColumn("reports", F.lit(1)) for df in (stored, expected)
    )
    keys = ["quarter_label", "warehouse_id"]
    metrics = ["reports", "units_shipped"]
    duplicates = find_duplicate_keys(store.read(FACT), ["report_id"])
    steps = (
        partial(require_equal_totals, *actual_and_expected, keys, metrics),
        partial(require_none, duplicates, "Fact rows share an id"),
        partial(write_derived_dimensions, store, stored),
    )
    run_concurrently(store.spark, steps)
    store.commit()
    return _count_loaded_rows(store)


def _count_loaded_rows(store: Store) -> DataFrame:
    quarantine_tables = {
        DIM_WAREHOUSE: REJECTED_TABLES["warehouses"],
        DIM_PRODUCT: REJECTED_TABLES["products"],
        DIM_TARGETS: REJECTED_TABLES["quarterly_deployments"],
        DIM_DATE: None,
        FACT: REJECTED_TABLES["daily_inventory"],
    }

    def count_rows(table: Table, quarantine: Table | None) -> DataFrame:
        rejected_count = (
            global_aggregate(store.read(quarantine), F.count("*"))
            if quarantine
            else F.lit(0)
        )
        counts = store.read(table).select(
            F.lit(table.name).alias("table_name"), F.count("*").alias("loaded_rows")
        )
        return counts.withColumn("rejected_rows", rejected_count)

    return union_all(
        count_rows(table, quarantine) for table, quarantine in quarantine_tables.items()
    )
