"""Publish all standard reports in one step."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwatt.operators.totals import count_table_rows, with_monthly_reports
from stockwatt.reports import standard
from stockwatt.sources.schemas import STAR_INPUTS
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, snapshot


def run_analytical_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    quarter: str = standard.SCORECARD_QUARTER,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the nine standard reports from a consistent snapshot in a single commit.

    Each report is written to its own folder in ``output`` and replaces the previous version.
    ``quarter`` applies only to the scorecard. Returns the row count read back from each report.
    """
    report_builders = {
        "quarterly_shipments_vs_target": standard.quarterly_shipments_vs_target,
        "monthly_shipment_trend": standard.monthly_shipment_trend,
        "capacity_utilization_summary": standard.capacity_utilization_summary,
        "reorder_frequency": standard.reorder_frequency,
        "production_shipment_gap": standard.production_shipment_gap,
        "weekday_weekend_pattern": standard.weekday_weekend_pattern,
        "top_shipment_days": standard.top_shipment_days,
        "quarterly_growth_by_product": standard.quarterly_growth_by_product,
        "inventory_health_scorecard": partial(
            standard.inventory_health_scorecard, quarter=quarter
        ),
    }
    inputs = with_monthly_reports(snapshot(spark, source, STAR_INPUTS))
    report_dfs = {
        Table(name, format=file_format): build(spark, inputs)
        for name, build in report_builders.items()
    }
    store = Store(spark, output)
    store.replace_all(report_dfs)
    store.commit()
    return count_table_rows(
        {table.name: store.read(table) for table in report_dfs}, "report_name"
    )
