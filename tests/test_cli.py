"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockwatt.catalog import get_jobs
from stockwatt.cli import INPUT_CONF_KEY, OUTPUT_CONF_KEY, main
from stockwatt.sources.store import Store, Table
from tests.support import write_csv_file


def test_list_shows_every_job_with_its_parameters(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(name in listing for name in get_jobs())
    assert "top_shipment_days [count=10]" in listing


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in get_jobs() if f"| `{name}`" not in readme] == []


def test_locate_prints_paths_of_published_report(
    spark, sample_folder, tmp_path, capsys
):
    io_args = ["--input", sample_folder, "--output", str(tmp_path)]
    main(["run", "top_shipment_days", *io_args, "--set", "count=3", "--show", "0"])
    main(["locate", str(tmp_path)])
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 3


def test_expose_makes_latest_run_readable_as_plain_parquet(
    spark, sample_folder, tmp_path
):
    io_args = [
        "--input",
        sample_folder,
        "--output",
        str(tmp_path / "out"),
        "--show",
        "0",
    ]
    for count in (5, 3):
        main(["run", "top_shipment_days", *io_args, "--set", f"count={count}"])
        main(["expose", str(tmp_path / "out"), str(tmp_path / "bi")])
        assert len(pq.read_table(tmp_path / "bi" / "top_shipment_days")) == count


def test_input_and_output_paths_can_be_set_via_spark_conf(spark, tmp_path):
    write_csv_file(
        "quarterly_deployments", "family_id,quarter,year,GWh\n1,Q1,2025,3.9\n", tmp_path
    )
    conf_args = [
        f"--conf={INPUT_CONF_KEY}={tmp_path}",
        f"--conf={OUTPUT_CONF_KEY}={tmp_path}/out",
    ]
    try:
        main(["run", "build_quarterly_targets", "--layout", "csv", *conf_args])
    finally:
        spark.conf.unset(INPUT_CONF_KEY)
        spark.conf.unset(OUTPUT_CONF_KEY)
    targets_df = Store(spark, tmp_path / "out").read(Table("dim_quarterly_targets"))
    assert targets_df.first().utility_units == 900


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "no_such_job"], "there is no job"),
        (["run", "top_shipment_days"], "give --input"),
        (["run", "top_shipment_days", "--set", "size=3"], "no parameter 'size'"),
        (["run", "top_shipment_days", "--set", "count"], "expected NAME=VALUE"),
        (
            ["run", "surplus_trend", "--input", "nowhere", "--layout=csv"],
            "needs daily_inventory",
        ),
        (["run", "rehearse_stopped_load", "--set", "stop_in=soon"], "of type date"),
        (
            ["run", "load_csv_delivery", "--set", "quoted_line_breaks=no"],
            "of type bool",
        ),
        (["compact", "nowhere"], "nothing has been published"),
        (["run", "stock_age_profile", "--set", "usd_per_kwh=much"], "of type Decimal"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
