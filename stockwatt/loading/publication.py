"""Publish the star schema under five stable table names for BI tools and other external consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import total
from stockwatt.functions.periods import ALL_TIME, date_key, quarter_label
from stockwatt.loading.dimensions import (
    DIM_DATE,
    DIM_TARGETS,
    build_date_dimension,
    build_targets_dimension,
)
from stockwatt.loading.rules import validate_master_table, validate_reports
from stockwatt.loading.star_schema import DIM_PRODUCT, DIM_WAREHOUSE, FACT
from stockwatt.operators.joins import union_all
from stockwatt.operators.totals import count_table_rows
from stockwatt.session import new_work_folder, materialize_as_table
from stockwatt.sources.fixed_names import publish_by_name
from stockwatt.sources.schemas import MASTER_TABLES, STAR_INPUTS
from stockwatt.sources.tables import Source, snapshot


def publish_stable_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish valid star schema rows to ``<output>/<table>`` as plain Parquet.

    Paths are stable across publications, so consumers never need reconfiguring. The fact table is
    partitioned by day. Returns each table's ``ALL``-time row count, read back from its published
    path. For the fact table, the result also includes units shipped and a breakdown by quarter.
    """
    output_path = output or new_work_folder(spark)
    inputs = snapshot(spark, source, STAR_INPUTS)
    master_tables = {
        name: materialize_as_table(validate_master_table(name, inputs[name]))
        for name in MASTER_TABLES
    }
    reports = validate_reports(inputs["daily_inventory"], master_tables)
    star_tables = {
        DIM_WAREHOUSE: _filter_valid_rows(master_tables["warehouses"]),
        DIM_PRODUCT: _filter_valid_rows(master_tables["products"]),
        DIM_DATE: build_date_dimension(inputs["daily_inventory"]),
        DIM_TARGETS: build_targets_dimension(
            _filter_valid_rows(master_tables["quarterly_deployments"])
        ),
        FACT: _filter_valid_rows(reports).select("*", date_key("stock_date")),
    }
    publish_by_name(spark, output_path, star_tables)

    published = {
        table.name: spark.read.parquet(f"{output_path}/{table.name}")
        for table in star_tables
    }
    fact = published.pop(FACT.name)
    metrics = (
        F.count("*").alias("row_count"),
        total("units_shipped").alias("units_shipped"),
    )
    table_name = F.lit(FACT.name).alias("table_name")
    all_time = F.lit(ALL_TIME).alias("period")
    counts = [
        fact.groupBy(table_name, quarter_label("stock_date").alias("period")).agg(
            *metrics
        ),
        fact.select(table_name, all_time, *metrics),
        count_table_rows(published, "table_name").select(
            "*", all_time, F.lit(None).alias("units_shipped")
        ),
    ]
    # Materialize the counts now, because the next publication overwrites these paths.
    return materialize_as_table(union_all(counts))


def _filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnull("reason")).drop("reason")
