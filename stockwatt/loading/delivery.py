"""Load a delivery of ten-field daily CSVs and three master tables, mapping columns by header."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.functions.periods import date_key
from stockwatt.loading.dimensions import DIM_TARGETS
from stockwatt.loading.exports import csv_table, export_csv
from stockwatt.loading.rules import validate_master_table, validate_reports
from stockwatt.loading.star_schema import (
    DIM_PRODUCT,
    DIM_WAREHOUSE,
    FACT,
    FAMILY_TARGETS,
    REJECTED_TABLES,
    write_validated_rows,
    read_loaded_rows,
    write_derived_dimensions,
)
from stockwatt.loading.uploads import FIELD_PARSERS, parse_lines
from stockwatt.operators.joins import (
    join_large_lookup,
    join_lookups,
    with_group_aggregates,
)
from stockwatt.operators.ordered import preceding_frame, with_running_sums
from stockwatt.operators.totals import sum_by_keys
from stockwatt.session import run_concurrently, materialize_as_table
from stockwatt.sources.csv_layouts import (
    COMPACT_SCHEMAS,
    DAILY,
    DEFAULT_FAMILY_ID,
    HEADER_ALIASES,
    read_csv_table,
    with_arrival,
)
from stockwatt.sources.folders import Folder
from stockwatt.sources.schemas import (
    BUSINESS_KEYS,
    INPUT_SCHEMAS,
    MASTER_TABLES,
    PAIR_DAY_KEYS,
)
from stockwatt.sources.store import Store
from stockwatt.sources.tables import Source, SourceError, read_table

MASTER_TABLE_SCHEMAS = {
    name: COMPACT_SCHEMAS.get(name, INPUT_SCHEMAS[name]) for name in MASTER_TABLES
}
DAILY_HEADER = [HEADER_ALIASES[DAILY].get(field, field) for field in FIELD_PARSERS]
LINE_ORDER = ("file_rank", "line_no", "line_id")


def load_delivery_by_header(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the uploaded daily files and the three master tables, mapping columns by header name.

    The master tables are staged as CSV with delivery headers, and the daily files are ordered by
    their first upload. To load existing files, use ``load_delivery_files``.
    """
    staging_store = Store(spark)
    master_tables = {
        name: read_table(spark, source, name, *StructType.fromDDL(schema).names)
        for name, schema in MASTER_TABLE_SCHEMAS.items()
    }
    renamed_tables = {
        name: df.withColumnsRenamed(HEADER_ALIASES[name])
        for name, df in master_tables.items()
    }
    export_csv(staging_store, renamed_tables)
    master_files = {
        name: staging_store.locations(csv_table(name))[0] for name in master_tables
    }
    return _load_star_schema(
        Store(spark, output),
        master_files,
        read_table(spark, source, "inventory_uploads"),
    )


def load_compact_delivery(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a delivery from a folder in the compact CSV layout, ordering daily files by name."""
    if isinstance(source, Mapping):
        raise SourceError("A delivery is a folder of CSV files, not a set of tables.")
    master_files = {name: f"{source}/{name}.csv" for name in MASTER_TABLES}
    daily_files = [
        file.path for file in Folder(spark, f"{source}/{DAILY}.csv").data_files()
    ]
    return load_delivery_files(spark, master_files, daily_files, output)


def load_delivery_files(
    spark: SparkSession,
    master_files: Mapping[str, str],
    daily_files: Sequence[str],
    output: str | None,
) -> DataFrame:
    """Overwrite the star schema in ``output`` from the CSV ``master_files`` and ``daily_files``.

    ``master_files`` maps table names to paths. A daily file is quarantined in full unless its
    header has exactly the ten fields, in any order. Lines that fail to parse or reference unknown
    master data are quarantined individually. Returns the loaded rows with their warehouse name,
    unit capacity and quarterly total. ``id`` starts at 1 and follows file and line order, and
    ``is_current`` flags the latest row for each warehouse, product and day.
    """
    return _load_star_schema(
        Store(spark, output), master_files, _read_upload_lines(spark, daily_files)
    )


def _load_star_schema(
    store: Store, master_files: Mapping[str, str], lines: DataFrame
) -> DataFrame:
    run_concurrently(
        store.spark,
        [
            partial(_load_master_table, store, name, master_files[name])
            for name in MASTER_TABLES
        ],
    )
    master_tables = {name: read_loaded_rows(store, name) for name in MASTER_TABLES}
    validated = materialize_as_table(
        validate_reports(_parse_daily_lines(lines), master_tables)
    )
    accepted = validated.filter(F.isnull("reason")).drop("line_text", "field_no")
    numbered = with_arrival(
        with_running_sums(accepted, [], LINE_ORDER, report_id=F.lit(1))
    )
    all_rows = numbered.unionByName(
        validated.dropna(subset="reason"), allowMissingColumns=True
    )
    with_date_key = all_rows.select("*", date_key("stock_date")).drop(
        "file_rank", "line_id"
    )
    store.load(
        FACT, REJECTED_TABLES[DAILY], with_date_key, evidence=["line_text", "field_no"]
    )
    write_derived_dimensions(store, validated)
    store.commit()

    fact = with_group_aggregates(
        store.read(FACT), PAIR_DAY_KEYS, "report_id", last_id=F.max("report_id")
    )
    dimensions = {
        "warehouse_id": store.read(DIM_WAREHOUSE).select(
            "warehouse_id", "warehouse_name"
        ),
        "product_id": store.read(DIM_PRODUCT).select("product_id", "capacity_kwh"),
        "quarter_label": store.read(DIM_TARGETS).select("quarter_label", "total_gwh"),
    }
    is_current = (F.col("report_id") == F.col("last_id")).alias("is_current")
    projected = fact.select(
        F.col("report_id").alias("id"), "file_name", *FIELD_PARSERS, is_current
    )
    return join_lookups(projected, dimensions).select(
        "id",
        "file_name",
        *FIELD_PARSERS,
        "warehouse_name",
        "capacity_kwh",
        "total_gwh",
        "is_current",
    )


def _load_master_table(store: Store, name: str, path: str) -> None:
    """Load a master table under the default product family, summing totals for the same quarter."""
    df = read_csv_table(store.spark, name, MASTER_TABLE_SCHEMAS[name], path)
    is_totals = name == "quarterly_deployments"
    validated = validate_master_table(name, df, unique=not is_totals)
    if name != "warehouses":
        validated = validated.withColumn(
            "family_id", F.lit(DEFAULT_FAMILY_ID).cast("bigint")
        )
    write_validated_rows(store, name, validated)
    if is_totals:
        totals = sum_by_keys(
            store.read(FAMILY_TARGETS), BUSINESS_KEYS[name], ["total_gwh"]
        )
        store.replace(FAMILY_TARGETS, totals)


def _parse_daily_lines(lines: DataFrame) -> DataFrame:
    """Parse lines using their file's header order, rejecting all lines under an invalid header."""
    first_line = F.min(F.struct("line_no", "line_id", "line_text"))
    header = F.transform(
        F.split("first.line_text", ",", len(FIELD_PARSERS) + 1),
        lambda text: F.trim(text),
    )
    positions = F.transform(
        F.lit(DAILY_HEADER), lambda field: F.array_position(header, field)
    )
    files = (
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("file_rank"), first_line.alias("first"))
        .withColumn(
            "places",
            F.when(F.array_sort(header) == F.lit(sorted(DAILY_HEADER)), positions),
        )
    )
    reordered_fields = F.transform(
        "places", lambda position: F.element_at("parts", position.cast("int"))
    )
    reordered_line = F.when(
        F.size("parts") == len(FIELD_PARSERS), F.array_join(reordered_fields, ",")
    )
    joined = join_large_lookup(
        lines, materialize_as_table(files.drop("first")), "file_name"
    )
    normalized = (
        joined.filter(F.isnotnull("places"))
        .withColumn("as_sent", F.col("line_text"))
        .withColumn("parts", F.split("line_text", ",", len(FIELD_PARSERS) + 1))
        .withColumn("line_text", reordered_line.otherwise(F.col("line_text")))
    )
    parsed = parse_lines(normalized).withColumn("line_text", F.col("as_sent"))
    rejected = joined.filter(F.isnull("places")).withColumn(
        "reason", F.lit("bad_header")
    )
    return parsed.unionByName(rejected, allowMissingColumns=True).drop(
        "places", "parts", "as_sent"
    )


def _read_upload_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read files as upload lines, setting ``line_id`` to the file's position in the input order.

    Lines are numbered within each file split, then offset by the line count of preceding splits.
    """
    paths = list(dict.fromkeys(Folder(spark, str(file)).scan_path() for file in files))
    file_ranks = spark.createDataFrame(
        list(enumerate(paths)), "line_id bigint, file_name string"
    )
    raw_lines = materialize_as_table(
        spark.read.text(list(set(map(str, files)))).select(
            F.col("_metadata.file_path").alias("file_name"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line_text"),
        )
    )
    split_keys = ["file_name", "file_block_start"]
    preceding_splits = preceding_frame(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offset = (
        null_to_zero(F.sum("lines").over(preceding_splits)) + 1 - F.col("first_row")
    )
    offsets = raw_lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("row").alias("first_row")
    )
    offsets = offsets.select(*split_keys, offset.alias("shift")).join(
        file_ranks, "file_name"
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    with_offsets = join_large_lookup(
        raw_lines, materialize_as_table(offsets), split_keys
    )
    return with_offsets.select("line_id", "file_name", line_no, "line_text")
