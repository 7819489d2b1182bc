"""Test helpers for building small input tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from stockwatt.catalog import get_sql_statements
from stockwatt.sources.schemas import INPUT_SCHEMAS


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def site(warehouse_id: str, **values) -> dict:
    return {
        "warehouse_id": warehouse_id,
        "warehouse_name": f"Site {warehouse_id}",
        "state_name": "North",
        "country": "Arland",
        "primary_product": "Block",
        "capacity_gwh": Decimal(10),
        "status": "active",
        "opened_year": 2020,
        **values,
    }


def product(product_id: str, **values) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "product_type": "utility",
        "capacity_kwh": Decimal(1000),
        "unit_weight_tons": Decimal(2),
        "family_id": 1,
        "plan_share": Decimal(1),
        **values,
    }


def deployment(quarter_label: str, total_gwh: str, family_id: int = 1) -> dict:
    quarter_name, year = quarter_label.split()
    return {
        "family_id": family_id,
        "quarter_name": quarter_name,
        "cal_year": int(year),
        "total_gwh": Decimal(total_gwh),
    }


def supply_run(
    run_id: int, warehouse_id: str, product_id: str, weight=1, from_year=2020
) -> dict:
    return {
        "run_id": run_id,
        "warehouse_id": warehouse_id,
        "product_id": product_id,
        "site_weight": weight,
        "from_year": from_year,
    }


def report(report_id: int, stock_date: date | str, **values) -> dict:
    parsed_date = day(str(stock_date))
    return {
        "report_id": report_id,
        "stock_date": parsed_date,
        "quarter_label": f"Q{(parsed_date.month + 2) // 3} {parsed_date.year}",
        "warehouse_id": "W1",
        "product_id": "P1",
        "units_received": 0,
        "units_produced": 0,
        "units_shipped": 0,
        "closing_stock": 0,
        "reorder_flag": False,
        "capacity_utilization_pct": Decimal(0),
        "reported_at": utc_timestamp(str(parsed_date)) + timedelta(days=1),
        **values,
    }


def movement(
    movement_id: int, moved_at: str, event_type: str, units: int, **values
) -> dict:
    return {
        "movement_id": movement_id,
        "warehouse_id": "W1",
        "product_id": "P1",
        "movement_type": event_type,
        "units": units,
        "order_id": 1,
        "moved_at": utc_timestamp(moved_at),
        "logged_at": utc_timestamp(moved_at),
        **values,
    }


def order_line(
    order_line_id: int, order_time: str, due_date: str, units: int, **values
) -> dict:
    return {
        "order_line_id": order_line_id,
        "order_id": 1,
        "warehouse_id": "W1",
        "product_id": "P1",
        "ordered_units": units,
        "promised_date": day(due_date),
        "ordered_at": utc_timestamp(order_time),
        **values,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_source(spark: SparkSession, **tables: Iterable[dict]) -> dict[str, DataFrame]:
    """Build an in-memory source that maps each table name to a DataFrame of its rows."""
    return {
        name: spark.createDataFrame(make_arrow_table(name, rows))
        for name, rows in tables.items()
    }


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append the given rows to each table in ``folder`` as one new Parquet file."""
    for name, rows in tables.items():
        table_path = folder / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_path / f"{len(list(table_path.iterdir()))}.parquet",
        )
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        if table_path.stem in INPUT_SCHEMAS:
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def assert_matches_sql(result_df: DataFrame, job_name: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of the job's SQL statement."""
    expected = run_sql(get_sql_statements()[job_name], folder)
    fields = from_arrow_schema(expected.schema).fields
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in fields
    ]
    assert_same_rows(result_df, expected)


def assert_same_rows(found: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that rows match, ignoring order and allowing a small tolerance for doubles only."""
    actual_rows = collect_sorted_rows(found)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_parquet_rows(folder: Path | str) -> int:
    """Count the rows in all Parquet part files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Collect the ``read`` and ``shuffled`` row counts of the block's tasks from a Spark event log.

    ``most_fetched`` is the maximum number of shuffle records read by a single task, and
    ``most_memory`` is the highest peak execution memory of any task, in bytes.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = context.applicationAttemptId()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block", attempt_id, log_uri, conf, context.hadoopConfiguration()
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for file in Path(log_dir).glob("*/events_*"):
            for event in map(json.loads, file.read_bytes().splitlines()):
                if metrics := event.get("Task Metrics"):
                    totals["read"] += metrics["Input Metrics"]["Records Read"]
                    totals["shuffled"] += metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    shuffle_records_read = metrics["Shuffle Read Metrics"][
                        "Total Records Read"
                    ]
                    totals["most_fetched"] = max(
                        totals["most_fetched"], shuffle_records_read
                    )
                    peak_memory = metrics["Peak Execution Memory"]
                    totals["most_memory"] = max(totals["most_memory"], peak_memory)


def write_csv_file(name: str, text: str, folder: Path) -> None:
    """Write a CSV file to ``folder`` without newline translation."""
    (folder / f"{name}.csv").write_bytes(text.encode())
