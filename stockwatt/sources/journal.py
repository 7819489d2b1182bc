"""Merge-on-read tables whose upsert cost scales with the changes rather than the table size."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockwatt.sources.store import Store, Table


@dataclass(frozen=True)
class Journal:
    """A changelog table with a merge function, ``fold``, that reduces it to one row per key.

    ``fold`` may sum increments or select the latest version. It must be associative: the result
    has to be the same whether changes are merged all at once or some were already merged.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]

    def upsert(self, store: Store, changes_df: DataFrame) -> None:
        """Append one row per changed key without reading existing data."""
        store.append(self.table, self.fold(changes_df))

    def read(self, store: Store) -> DataFrame:
        """Return the current rows, merging only the periods that were written more than once."""
        unmerged = self._changed_periods(store)
        compacted_df = store.read(
            self.table, set(store.periods(self.table)).difference(unmerged)
        )
        return compacted_df.unionByName(self.fold(store.read(self.table, unmerged)))

    def compact(self, store: Store) -> None:
        """Rewrite periods with unmerged changes so that later reads avoid the merge cost."""
        if unmerged := self._changed_periods(store):
            store.replace_periods(
                self.table, self.fold(store.read(self.table, unmerged)), unmerged
            )

    def _changed_periods(self, store: Store) -> Collection[str]:
        periods = store.periods(self.table)
        return [
            period
            for period in periods
            if len(store.locations(self.table, [period])) > 1
        ]
