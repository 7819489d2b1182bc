"""Star schema validation rules. Each validator adds a ``reason`` column that is null for valid rows.

Files enforce no constraints, so nulls, lengths, unique keys and foreign keys are checked on load.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatt.functions.periods import QUARTER_NAMES
from stockwatt.functions.text import field_width
from stockwatt.operators.joins import join_lookup, join_lookups
from stockwatt.operators.latest import global_aggregate
from stockwatt.operators.quarters import get_company_targets
from stockwatt.operators.verification import find_duplicate_keys
from stockwatt.sources.csv_files import MALFORMED_RECORD
from stockwatt.sources.schemas import (
    BUSINESS_KEYS,
    OPTIONAL_COLUMNS,
    MAX_COLUMN_LENGTHS,
)


def has_missing_required_value(table_name: str, df: DataFrame) -> Column:
    """Return a condition that is true when a required column of ``table_name`` is null."""
    optional_columns = (*OPTIONAL_COLUMNS.get(table_name, ()), MALFORMED_RECORD)
    return reduce(
        or_,
        (F.isnull(column) for column in df.columns if column not in optional_columns),
    )


def validate_master_table(
    table_name: str, df: DataFrame, *, unique: bool = True
) -> DataFrame:
    """Validate a master table of sites, products or quarterly totals.

    If ``unique`` is set, all rows that share a business key are rejected, because there is no way
    to tell which one is correct.
    """
    if not unique:
        return df.withColumn("reason", _row_rejection_reason(table_name, df))
    keys = BUSINESS_KEYS[table_name]
    duplicates = find_duplicate_keys(df, keys).select(
        *keys, F.lit("repeated_key").alias("reason")
    )
    reason = F.coalesce(_row_rejection_reason(table_name, df), "reason")
    return join_lookup(df, duplicates, keys, "left").select(
        *df.columns, reason.alias("reason")
    )


def validate_reports(
    reports: DataFrame, master_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate each daily report against the results of ``validate_master_table``.

    Any ``reason`` already assigned during parsing is preserved.
    """
    valid_totals = master_tables["quarterly_deployments"].filter(F.isnull("reason"))
    # There are only four labels per year, so use a constant array to avoid another join.
    quarter_labels = global_aggregate(
        get_company_targets(valid_totals), F.collect_list("quarter_label")
    )
    is_valid = F.count("reason") == 0
    lookups = {
        "warehouse_id": master_tables["warehouses"]
        .groupBy("warehouse_id")
        .agg(is_valid.alias("site_ok")),
        "product_id": master_tables["products"]
        .groupBy("product_id")
        .agg(is_valid.alias("product_ok")),
    }
    row_error = F.when(_is_malformed(reports), "malformed").when(
        has_missing_required_value("daily_inventory", reports), "null_value"
    )
    foreign_key_error = (
        F.when(
            ~F.array_contains(quarter_labels, F.col("quarter_label")), "unknown_quarter"
        )
        .when(F.isnull("site_ok"), "unknown_warehouse")
        .when(F.isnull("product_ok"), "unknown_product")
        .when(~F.col("site_ok"), "rejected_warehouse")
        .when(~F.col("product_ok"), "rejected_product")
    )
    reason = F.coalesce(
        "reason" if "reason" in reports.columns else row_error, foreign_key_error
    )
    columns = reports.drop("reason").columns
    return join_lookups(reports, lookups, "left").select(
        *columns, reason.alias("reason")
    )


def _is_malformed(df: DataFrame) -> Column:
    return (
        F.isnotnull(MALFORMED_RECORD)
        if MALFORMED_RECORD in df.columns
        else F.lit(False)
    )


def _row_rejection_reason(table_name: str, df: DataFrame) -> Column:
    """Return the first row-level validation error of a master table row, or null if it has none."""
    length_violations = (
        field_width(df.schema[column]) > limit
        for column, limit in MAX_COLUMN_LENGTHS[table_name].items()
    )
    reason = (
        F.when(_is_malformed(df), "malformed")
        .when(has_missing_required_value(table_name, df), "null_value")
        .when(reduce(or_, length_violations), "too_wide")
    )
    if "quarter_name" in df.columns:
        return reason.when(~F.col("quarter_name").isin(*QUARTER_NAMES), "not_a_quarter")
    return reason
