"""Reports on uniqueness, not-null, length and foreign key violations in the input tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import percent, total
from stockwatt.functions.text import field_width
from stockwatt.operators.joins import join_lookup, union_all
from stockwatt.operators.quarters import get_company_targets
from stockwatt.sources.schemas import BUSINESS_KEYS, STAR_INPUTS, MAX_COLUMN_LENGTHS
from stockwatt.sources.tables import Source, read_table, snapshot

# Assigned at ingestion, so they differ even between otherwise identical duplicates.
INGESTION_COLUMNS = ("report_id", "reported_at", "cost_id")


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate business keys, and those with conflicting rows, per table."""
    return union_all(
        read_table(spark, source, table_name)
        .drop(*INGESTION_COLUMNS)
        .transform(_count_key_duplicates, key)
        .select(F.lit(table_name).alias("table_name"), "*")
        for table_name, key in BUSINESS_KEYS.items()
    )


def required_value_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and blank values in each column of the star schema's input tables."""

    def missing_value_metrics(table: DataFrame, column: str) -> dict[str, Column]:
        is_string = dict(table.dtypes)[column] == "string"
        return {
            "row_count": F.count("*"),
            "null_rows": F.count("*") - F.count(column),
            "blank_rows": (
                F.count_if(F.trim(column) == "")
                if is_string
                else F.lit(0).cast("bigint")
            ),
        }

    tables = snapshot(spark, source, STAR_INPUTS)
    counts = union_all(
        _aggregate_per_column(
            table_name,
            table,
            {column: missing_value_metrics(table, column) for column in table.columns},
        )
        for table_name, table in tables.items()
    )
    return counts.withColumn("null_pct", percent("null_rows", "row_count"))


def width_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count values per column that exceed the star schema's length limits, as a pre-load check."""

    def width_metrics(
        table: DataFrame, column: str, allowed_width: int
    ) -> dict[str, Column]:
        actual_width = field_width(table.schema[column])
        return {
            "allowed_width": F.lit(allowed_width),
            "too_wide_rows": F.count_if(actual_width > allowed_width),
            "greatest_width": F.max(actual_width),
        }

    tables = snapshot(spark, source, STAR_INPUTS)
    return union_all(
        _aggregate_per_column(
            table_name,
            table,
            {
                column: width_metrics(table, column, allowed_width)
                for column, allowed_width in MAX_COLUMN_LENGTHS[table_name].items()
            },
        )
        for table_name, table in tables.items()
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys in inventory reports that have no match in their dimension table.

    ``likely_value`` suggests a correction when the trimmed, uppercased value matches a known key.
    """
    dimensions = {
        "warehouse_id": read_table(spark, source, "warehouses"),
        "product_id": read_table(spark, source, "products"),
        "quarter_label": get_company_targets(
            read_table(spark, source, "quarterly_deployments")
        ),
    }
    dimension_keys = union_all(
        dimension.select(
            F.lit(column).alias("column_name"), F.col(column).alias("value")
        )
        for column, dimension in dimensions.items()
    )
    foreign_keys = (
        read_table(spark, source, "daily_inventory")
        .unpivot("stock_date", list(dimensions), "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("report_count"),
            F.min("stock_date").alias("first_date"),
            F.max("stock_date").alias("last_date"),
        )
    )
    normalized_orphans = (
        foreign_keys.join(dimension_keys, dimension_keys.columns, "left_anti")
        .withColumnRenamed("value", "orphan_value")
        .withColumn(
            "value",
            F.translate(F.trim("orphan_value"), ascii_lowercase, ascii_uppercase),
        )
    )
    corrections = dimension_keys.withColumn("likely_value", F.col("value"))
    return join_lookup(
        normalized_orphans, corrections, dimension_keys.columns, "left"
    ).drop("value")


def _count_key_duplicates(table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Count duplicate and conflicting keys in one shuffle, comparing rows by a 64-bit hash."""
    # xxhash64 skips nulls, so include null indicators to distinguish their positions.
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns))
    key_stats = table.groupBy(*key).agg(
        F.count("*").alias("rows"),
        (F.min(row_hash) != F.max(row_hash)).alias("disagree"),
    )
    return key_stats.agg(
        total("rows").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        (total("rows") - F.count("*")).alias("surplus_rows"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if("disagree").alias("conflicting_keys"),
    )


def _aggregate_per_column(
    table_name: str, table: DataFrame, column_metrics: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute the same named aggregates for many columns in one pass; return one row per column."""
    metric_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(aggregate.alias(metric) for metric, aggregate in aggregates.items()),
        )
        for column, aggregates in column_metrics.items()
    )
    aggregated = table.agg(F.array(*metric_structs).alias("rows"))
    return aggregated.select(F.lit(table_name).alias("table_name"), F.inline("rows"))
