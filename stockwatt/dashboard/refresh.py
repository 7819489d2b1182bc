"""Refresh the extracts used by the dashboard visuals."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.dashboard import pages, sites, trends
from stockwatt.loading.star_schema import (
    StarTables,
    read_star_tables,
    write_star_schema,
)
from stockwatt.operators.joins import union_all
from stockwatt.operators.totals import count_table_rows, with_monthly_reports
from stockwatt.reports import standard
from stockwatt.session import run_concurrently
from stockwatt.sources.schemas import STAR_INPUTS
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import Source, snapshot
from stockwatt.stock import valuation

# Maps each page to its extracts and the jobs that compute them.
PAGES = {
    "daily_operations": {
        "site_status": pages.daily_operations_page,
        "health_scorecard": partial(
            standard.inventory_health_scorecard, quarter="latest"
        ),
        "monthly_flows": trends.monthly_energy_series,
        "busiest_days": standard.top_shipment_days,
        "site_list": sites.site_completeness,
    },
    "quarterly_review": {
        "company_vs_target": standard.quarterly_shipments_vs_target,
        "family_vs_target": pages.quarterly_review_page,
        "site_growth": trends.prior_quarter_comparison,
        "site_share": sites.site_energy_share,
        "production_surplus": trends.surplus_trend,
        "period_order": trends.period_sort_keys,
    },
    "capacity_risk": {
        "site_risk": pages.capacity_risk_page,
        "stock_value": valuation.inventory_value_latest,
        "alert_share": sites.alert_share_by_site,
        "alert_rate": trends.alert_rate_by_quarter,
    },
}


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Rebuild all dashboard extracts and publish them in one atomic commit.

    The single commit keeps pages consistent with each other. If ``source`` is not already a star
    schema, one is loaded from it first and published with the extracts. Extracts that do not need
    daily grain share a monthly summary of the fact table. Returns row counts by page and extract,
    read back from the published tables.
    """
    store = Store(spark, output)
    if not isinstance(source, StarTables):
        write_star_schema(store, snapshot(spark, source, STAR_INPUTS))
        source = read_star_tables(store)
    source = with_monthly_reports(source)

    def refresh_extract(
        name: str, job: Callable[[SparkSession, Source], DataFrame]
    ) -> None:
        store.replace(Table(name, format=file_format), job(spark, source))

    extracts = [extract for jobs in PAGES.values() for extract in jobs.items()]
    run_concurrently(
        spark, [partial(refresh_extract, *extract) for extract in extracts]
    )
    store.commit()
    return union_all(
        count_table_rows(
            {name: store.read(Table(name)) for name in jobs}, "extract"
        ).select(F.lit(page).alias("page"), "*")
        for page, jobs in PAGES.items()
    )
