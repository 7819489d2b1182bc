"""Load the CSV lines uploaded by sites. Malformed lines never fail a load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.functions.text import (
    parse_boolean,
    parse_date,
    parse_integer,
    parse_percentage,
)
from stockwatt.operators.joins import prefilter_by_batch_keys
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, read_table

UPLOADED_DAYS = Table("uploaded_daily_inventory", "stock_date")
MALFORMED_LINES = Table("malformed_upload_lines")

HEADER_PREFIX = "date"
MAX_CODE_LENGTH = 10
ERROR_COLUMNS = ("line_id", "file_name", "line_no", "line_text", "reason", "field_no")


def _parse_code(text: Column) -> Column:
    return F.when(F.length(text).between(1, MAX_CODE_LENGTH), text)


# Fields in CSV column order, each mapped to its parser and the rejection reason if parsing fails.
FIELD_PARSERS = {
    "stock_date": (parse_date, "bad_date"),
    "quarter_label": (_parse_code, "too_long"),
    "warehouse_id": (_parse_code, "too_long"),
    "product_id": (_parse_code, "too_long"),
    "units_received": (parse_integer, "bad_integer"),
    "units_produced": (parse_integer, "bad_integer"),
    "units_shipped": (parse_integer, "bad_integer"),
    "closing_stock": (parse_integer, "bad_integer"),
    "reorder_flag": (parse_boolean, "bad_boolean"),
    "capacity_utilization_pct": (parse_percentage, "bad_decimal"),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, recording its first error in ``reason`` and ``field_no``.

    Fields are never quoted, so every comma is a delimiter. Headers and blank lines are dropped.
    """
    typed_columns = (
        parse(F.trim(F.get("fields", index))).alias(name)
        for index, (name, (parse, _)) in enumerate(FIELD_PARSERS.items())
    )
    # The inline generator ensures each field is parsed once. With a plain projection, Spark would
    # copy the parsing expressions into every downstream filter on the result.
    parsed = (
        lines.filter(F.trim("line_text") != "")
        .filter(F.trim(F.substring_index("line_text", ",", 1)) != HEADER_PREFIX)
        .withColumn("fields", F.split("line_text", ",", len(FIELD_PARSERS) + 1))
        .select("*", F.inline(F.array(F.struct(*typed_columns))))
    )
    first_invalid_field = F.coalesce(
        *(
            F.when(F.isnull(name), field_no)
            for field_no, name in enumerate(FIELD_PARSERS, start=1)
        )
    )
    has_valid_field_count = F.size("fields") == len(FIELD_PARSERS)
    error_codes = F.lit([error_code for _, error_code in FIELD_PARSERS.values()])
    reason = (
        F.when(~has_valid_field_count, "field_count")
        .when(F.trim(F.try_element_at("fields", "field_no")) == "", "empty")
        .otherwise(F.try_element_at(error_codes, "field_no"))
    )
    return (
        parsed.withColumn(
            "field_no", F.when(has_valid_field_count, first_invalid_field)
        )
        .withColumn("reason", reason)
        .drop("fields")
    )


def load_inventory_uploads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load valid upload lines, partitioned by quarter, and quarantine the rest in a single pass.

    Lines already processed into ``output`` by an earlier run are skipped by line ID. A resent file
    has new line IDs and is loaded again. Returns all loaded rows.
    """
    store = Store(spark, output)
    lines = read_table(spark, source, "inventory_uploads")
    loaded_ids, rejected_ids = (
        store.read_or_empty(table, lines.schema).select("line_id")
        for table in (UPLOADED_DAYS, MALFORMED_LINES)
    )
    processed_ids = prefilter_by_batch_keys(
        loaded_ids.union(rejected_ids), lines, ["line_id"]
    )
    parsed = parse_lines(lines.join(processed_ids, "line_id", "left_anti")).withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )
    diagnostic_columns = ("line_no", "line_text", "field_no")
    store.load(
        UPLOADED_DAYS, MALFORMED_LINES, parsed, evidence=diagnostic_columns, append=True
    )
    store.commit()
    return store.read(UPLOADED_DAYS)


def quarantine_upload_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish and return the malformed upload lines, each with its position and first error."""
    parsed = parse_lines(read_table(spark, source, "inventory_uploads"))
    malformed = parsed.dropna(subset="reason").select(*ERROR_COLUMNS)
    return Store(spark, output).publish(MALFORMED_LINES, malformed)
