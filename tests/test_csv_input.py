"""Tests for CSV ingestion: header mapping, file order and parallel reads. All files are synthetic."""

import gzip

import pytest

from stockwatt import loading, plans, reports
from stockwatt.loading.delivery import DAILY_HEADER, load_delivery_files
from stockwatt.loading.star_schema import REJECTED_TABLES, read_star_tables
from stockwatt.operators.latest import deduplicate_reports
from stockwatt.sources.csv_layouts import compact_csv_tables
from stockwatt.sources.store import Store
from stockwatt.sources.tables import SourceError
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    write_csv_file,
    product,
    collect_sorted_rows,
    site,
    write_tables,
)

HEADER = ",".join(DAILY_HEADER)
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}
MASTER_CSVS = {
    "warehouses": "name,id,state,country,Product,capacity_gwh,status,opened_year\n"
    '"Hall,\nEast",W1,North,Arland,Block,10,active,2020\n',
    "products": "id,name,type,capacity_kWh,unit_weight_tons\nP1,Block,utility,3900,35\n",
    "quarterly_deployments": "GWh,quarter,year\n1.5,Q1,2025\n2,Q1,2025\n9,FY,2025\n",
}


def line(shipped, warehouse_id="W1", date="2025-01-01") -> str:
    return f"{date},Q1 2025,{warehouse_id},P1,1,100,{shipped},4,false,5.5"


def backwards(text: str) -> str:
    return ",".join(reversed(text.split(",")))


@pytest.fixture
def daily(tmp_path):
    (tmp_path / "daily_inventory.csv").mkdir()
    return tmp_path / "daily_inventory.csv"


def test_headers_are_mapped_per_file_and_later_files_take_precedence(
    spark, configure, tmp_path, daily
):
    configure(SMALL_SPLITS)
    write_csv_file("day 1", f"\ufeff{HEADER}\r\n{line(-2)}\r\n", daily)
    (daily / "day 2.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{line(-1)}".encode())
    )
    write_csv_file(
        "day 10", "\n".join(map(backwards, [HEADER, *map(line, range(500))])), daily
    )
    inventory_df = compact_csv_tables(spark, tmp_path)["daily_inventory"]
    assert inventory_df.rdd.getNumPartitions() > 10
    assert [
        units
        for _, units in collect_sorted_rows(
            inventory_df.select("report_id", "units_shipped")
        )
    ] == list(range(-2, 500))
    assert (
        deduplicate_reports(inventory_df, "units_shipped").first().units_shipped == 499
    )


def test_quoted_line_breaks_are_preserved_when_enabled(spark, tmp_path, daily):
    write_csv_file("1", HEADER + "\n" + line(7, '"W\n1"'), daily)
    inventory_df = compact_csv_tables(spark, tmp_path, quoted_line_breaks=True)[
        "daily_inventory"
    ]
    assert inventory_df.first().warehouse_id == "W\n1"


def test_unknown_header_and_missing_plan_shares_raise_errors(spark, tmp_path, daily):
    for name, text in MASTER_CSVS.items():
        write_csv_file(name, text, tmp_path)
    write_csv_file("1", f"{HEADER}\n{line(7)}", daily)
    source = compact_csv_tables(spark, tmp_path)
    assert reports.top_shipment_days(spark, source).count() == 1
    with pytest.raises(Exception, match="needs plan_shares.csv"):
        plans.product_unit_targets(spark, source).collect()
    write_csv_file("2", HEADER.replace("units_shipped", "sold"), daily)
    with pytest.raises(SourceError, match="sold"):
        compact_csv_tables(spark, tmp_path)


def test_delivery_loads_files_in_given_order_and_rejects_invalid_records(
    spark, configure, tmp_path, daily
):
    configure(SMALL_SPLITS)
    files = {
        "z é%": map(
            backwards, [HEADER, *map(line, range(200)), line("many"), line(0, "W404")]
        ),
        "bad": [HEADER.upper(), line(7)],
        "a": [f" {HEADER} ", "", line(200), "cut,off", line(201, date="2025-01-02")],
    }
    for name, text in {
        **MASTER_CSVS,
        **{n: "\n".join(lines) for n, lines in files.items()},
    }.items():
        write_csv_file(name, text, daily)
    master_paths = {name: daily / f"{name}.csv" for name in MASTER_CSVS}
    loaded_df = load_delivery_files(
        spark, master_paths, [daily / f"{n}.csv" for n in files], tmp_path / "out"
    )
    result_df = loaded_df.select(
        "id", "units_shipped", "is_current", "warehouse_name", "total_gwh"
    )
    assert collect_sorted_rows(result_df) == [
        (units + 1, units, units >= 200, "Hall,\nEast", 3.5) for units in range(202)
    ]
    store = Store(spark, tmp_path / "out")
    rejected_df = store.read(REJECTED_TABLES["daily_inventory"]).select(
        "line_no", "reason", "line_text"
    )
    assert collect_sorted_rows(rejected_df) == [
        (1, "bad_header", HEADER.upper()),
        (2, "bad_header", line(7)),
        (4, "field_count", "cut,off"),
        (202, "bad_integer", backwards(line("many"))),
        (203, "unknown_warehouse", backwards(line(0, "W404"))),
    ]
    assert (
        reports.top_shipment_days(spark, read_star_tables(store)).first().units_shipped
        == 201
    )


def test_compact_delivery_skips_malformed_record(spark, tmp_path, daily):
    for name, text in MASTER_CSVS.items():
        write_csv_file(name, text, tmp_path)
    write_csv_file("10", f"{HEADER}\n{line(5)}\n{line('many')}", daily)
    write_csv_file("9", f"{HEADER}\n{line(999)}", daily)
    loaded_df = loading.load_compact_delivery(spark, tmp_path).select(
        "id", "units_shipped"
    )
    assert collect_sorted_rows(loaded_df) == [(1, 999), (2, 5)]


def test_load_is_independent_of_upload_column_order(spark, as_if_large, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    results = []
    headers = [
        {"line_id": -n, "file_name": f"{n}.csv", "line_no": 0, "line_text": HEADER}
        for n in (0, 1)
    ]
    for name, reorder_columns in {"plain": str, "backwards": backwards}.items():
        lines = [*headers, *tables["inventory_uploads"]]
        uploads = [
            {**row, "line_text": reorder_columns(row["line_text"])} for row in lines
        ]
        master_tables = {"warehouses": [site("W1")], "products": [product("P1")]}
        folder = write_tables(
            tmp_path / name, **{**tables, **master_tables, "inventory_uploads": uploads}
        )
        loaded_df = loading.load_delivery_by_header(spark, folder)
        assert_matches_sql(loaded_df, "load_delivery_by_header", folder)
        results.append(collect_sorted_rows(loaded_df))
    assert results[0] == results[1] != []
