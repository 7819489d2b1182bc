"""Star schema loading, and maintenance of stored tables as data arrives or is corrected."""

from stockwatt.loading.delivery import load_compact_delivery, load_delivery_by_header
from stockwatt.loading.dimensions import (
    append_calendar_dates,
    build_calendar_dimension,
    build_quarterly_targets,
)
from stockwatt.loading.exports import publish_reference_files
from stockwatt.loading.publication import publish_stable_tables
from stockwatt.loading.quarters import replace_quarter, resume_fact_load
from stockwatt.loading.rebuild import rebuild_from_totals_end_to_end
from stockwatt.loading.rehearsals import (
    rehearse_repeated_append,
    rehearse_republication,
    rehearse_stopped_load,
)
from stockwatt.loading.star_schema import (
    load_csv_delivery,
    load_star_schema,
    quarantine_fact_rows,
)
from stockwatt.loading.summary import refresh_monthly_summary
from stockwatt.loading.uploads import load_inventory_uploads, quarantine_upload_lines

__all__ = [
    "append_calendar_dates",
    "build_calendar_dimension",
    "build_quarterly_targets",
    "load_compact_delivery",
    "load_csv_delivery",
    "load_delivery_by_header",
    "load_inventory_uploads",
    "load_star_schema",
    "publish_reference_files",
    "publish_stable_tables",
    "quarantine_fact_rows",
    "quarantine_upload_lines",
    "rebuild_from_totals_end_to_end",
    "refresh_monthly_summary",
    "rehearse_repeated_append",
    "rehearse_republication",
    "rehearse_stopped_load",
    "replace_quarter",
    "resume_fact_load",
]
