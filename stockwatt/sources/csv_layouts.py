"""Read folders of CSV files as the ``source`` of any batch job.

``<table>.csv`` is a file or a folder of files. Each file's header must list exactly the table's
columns, in any order, or the file is rejected. Unless the caller sets ``quoted_line_breaks``, daily
reports are read with ``multiLine`` disabled so that a large file can be split across tasks.
"""

import csv
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwatt.functions.arithmetic import divide_truncated
from stockwatt.functions.periods import MICROS_PER_DAY
from stockwatt.operators.joins import union_all
from stockwatt.sources.csv_files import MALFORMED_RECORD, read_csv, read_csv_permissive
from stockwatt.sources.folders import DataFile, Folder
from stockwatt.sources.schemas import INPUT_SCHEMAS, MEASURES_SCHEMA
from stockwatt.sources.tables import SourceError

DEFAULT_FAMILY_ID = 1
DAILY = "daily_inventory"
# A row ID holds the file split's rank in the high bits and the in-task row index in the low bits.
SPLIT_BITS, ROW_BITS = 29, 33

# File schemas for the compact layout, where they differ from the full table schemas.
COMPACT_SCHEMAS = {
    "products": """
        product_id string, product_name string, product_type string, capacity_kwh decimal(10,2),
        unit_weight_tons decimal(10,3)
    """,
    "plan_shares": "product_id string, plan_share decimal(5,4)",
    "quarterly_deployments": "quarter_name string, cal_year int, total_gwh decimal(10,2)",
    DAILY: f"""
        stock_date date, quarter_label string, warehouse_id string, product_id string,
        {MEASURES_SCHEMA}
    """,
}
# Short header aliases that source files use for some columns.
HEADER_ALIASES = {
    "warehouses": {
        "warehouse_id": "id",
        "warehouse_name": "name",
        "state_name": "state",
        "primary_product": "Product",
    },
    "products": {
        "product_id": "id",
        "product_name": "name",
        "product_type": "type",
        "capacity_kwh": "capacity_kWh",
    },
    "quarterly_deployments": {
        "quarter_name": "quarter",
        "cal_year": "year",
        "total_gwh": "GWh",
    },
    DAILY: {"stock_date": "date", "quarter_label": "quarter"},
}


def csv_tables(
    spark: SparkSession, folder: str, *, quoted_line_breaks: bool = False
) -> dict[str, DataFrame]:
    """Read ``<table>.csv`` for each input table present in the folder."""
    return _read_existing_tables(spark, folder, INPUT_SCHEMAS, quoted_line_breaks)


def compact_csv_tables(
    spark: SparkSession, folder: str, *, quoted_line_breaks: bool = False
) -> dict[str, DataFrame]:
    """Read the compact CSV layout, which has a single product family and no report IDs.

    Products and quarterly totals get the default ``family_id``. Plan shares come from
    ``plan_shares.csv``; if it is missing, jobs that need them fail. Daily rows have the ten upload
    fields. For duplicate reports of a day, the later line takes precedence, with files ordered by
    name in natural sort order.
    """
    tables = _read_existing_tables(
        spark, folder, {**INPUT_SCHEMAS, **COMPACT_SCHEMAS}, quoted_line_breaks
    )
    family_id = F.lit(DEFAULT_FAMILY_ID).cast("bigint").alias("family_id")
    plan_shares = tables.pop("plan_shares", None)

    def with_plan_share(products: DataFrame) -> DataFrame:
        if plan_shares is not None:
            return products.join(plan_shares, "product_id", "left")
        missing_file_error = F.raise_error(
            f"The job needs plan_shares.csv in {folder}."
        )
        return products.withColumn(
            "plan_share", missing_file_error.cast("decimal(5,4)")
        )

    transforms = {
        "products": lambda df: with_plan_share(df.select("*", family_id)),
        "quarterly_deployments": lambda df: df.select(family_id, "*"),
        DAILY: with_arrival,
    }
    for name in tables.keys() & transforms.keys():
        tables[name] = transforms[name](tables[name])
    return tables


def with_arrival(days: DataFrame) -> DataFrame:
    """Set ``reported_at`` to midnight UTC at the end of each row's ``stock_date``."""
    next_midnight = F.timestamp_micros((F.unix_date("stock_date") + 1) * MICROS_PER_DAY)
    return days.withColumn("reported_at", next_midnight)


def read_csv_table(
    spark: SparkSession,
    name: str,
    schema: str,
    location: str,
    *,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read a table's file or folder, matching columns by header and keeping malformed records."""
    paths_by_schema = _group_files_by_schema(
        name, schema, Folder(spark, str(location)).data_files()
    )
    df = union_all(
        read_csv_permissive(
            spark, paths, file_schema, quoted_line_breaks=quoted_line_breaks
        )
        for file_schema, paths in paths_by_schema.items()
    )
    return df.select(*StructType.fromDDL(schema).names, MALFORMED_RECORD)


def _group_files_by_schema(
    name: str, schema: str, files: Sequence[DataFile]
) -> dict[str, list[str]]:
    """Group a table's file paths by ``schema``, reordered to match each file's header."""
    fields = StructType.fromDDL(schema)
    alias_to_column = {
        alias: column for column, alias in HEADER_ALIASES.get(name, {}).items()
    }
    paths_by_schema = defaultdict(list)
    for file in files:
        header = [label.strip() for label in next(csv.reader([file.first_line]))]
        columns = [alias_to_column.get(label, label) for label in header]
        if sorted(columns) != sorted(fields.names):
            raise SourceError(
                f"{file.path} has the header {header}, but needs {fields.names}."
            )
        paths_by_schema[
            StructType([fields[column] for column in columns]).toDDL()
        ].append(file.path)
    return paths_by_schema or {schema: []}


def _read_existing_tables(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, str],
    quoted_line_breaks: bool,
) -> dict[str, DataFrame]:
    existing_names = Folder(spark, str(folder)).names()
    # Default to an empty day_weights table, which weights all days equally.
    tables = {"day_weights": spark.createDataFrame([], schemas["day_weights"])}
    for name, schema in schemas.items():
        if f"{name}.csv" in existing_names:
            files = Folder(spark, f"{folder}/{name}.csv").data_files()
            multi_line = str(quoted_line_breaks or name != DAILY)
            dfs = [
                read_csv(spark, paths, file_schema, multiLine=multi_line)
                for file_schema, paths in _group_files_by_schema(
                    name, schema, files
                ).items()
            ]
            columns = StructType.fromDDL(schema).names
            if name == DAILY and "report_id" not in columns:
                dfs, columns = [_with_report_id(df, files) for df in dfs], [
                    "report_id",
                    *columns,
                ]
            tables[name] = union_all(dfs).select(*columns)
    return tables


def _with_report_id(df: DataFrame, files: Sequence[DataFile]) -> DataFrame:
    """Add a ``report_id`` that increases in file and line order, regardless of partitioning."""
    # Rank splits by start offset, measured in units much smaller than any split.
    unit_bytes = sum(file.size for file in files) // 2**SPLIT_BITS + 1
    offsets = accumulate((file.size // unit_bytes + 1 for file in files), initial=0)
    offsets_json = json.dumps(
        {file.scan_name: offset for file, offset in zip(files, offsets)}
    )
    file_offset = F.from_json(F.lit(offsets_json), "map<string, bigint>")[
        F.col("_metadata.file_name")
    ]
    split_rank = file_offset + divide_truncated(
        "_metadata.file_block_start", unit_bytes
    )
    task_row_index = F.monotonically_increasing_id() % 2**ROW_BITS
    return df.withColumn(
        "report_id", F.shiftleft(split_rank, ROW_BITS) + task_row_index
    )
