"""Store maintenance to run between jobs: compaction and table export to fixed paths."""

from stockwatt.loading.corrections import compact_corrections
from stockwatt.loading.summary import SUMMARY
from stockwatt.sources.fixed_names import publish_by_name
from stockwatt.sources.journal import Journal
from stockwatt.sources.store import Store
from stockwatt.streaming.alerts import ALERT_LOG
from stockwatt.streaming.movements import DAILY_FLOWS, TRAILING_DEMAND
from stockwatt.streaming.orders import ORDER_STATUS
from stockwatt.streaming.reports import STOCK_BOARD, TARGET_PROGRESS

JOURNALS = {
    journal.table: journal
    for journal in (
        ALERT_LOG,
        DAILY_FLOWS,
        ORDER_STATUS,
        STOCK_BOARD,
        SUMMARY,
        TARGET_PROGRESS,
        TRAILING_DEMAND,
    )
}


def compact(store: Store) -> None:
    """Merge all appended changes into their tables in one commit, without changing query results.

    Only partitions that were written more than once are rewritten. Afterwards the data files
    contain only the current rows.
    """
    compact_corrections(store)
    for table in store.tables():
        JOURNALS.get(table, Journal(table, lambda df: df)).compact(store)
    store.commit()


def compact_and_export(store: Store, location: str) -> None:
    """Compact the store and copy each of its tables to ``<location>/<table>``."""
    if str(location).rstrip("/") == store.root:
        raise ValueError(
            "The fixed names need a location apart from the store's own folder."
        )
    compact(store)
    publish_by_name(
        store.spark, location, {table: store.read(table) for table in store.tables()}
    )
