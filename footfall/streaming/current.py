"""Maintain the current hits table and the marketing mart from a stream of silver rows.

A superseded row can become current again, so these jobs retain their full input history. It is
kept in a table rather than the state store because batches look up rows by both view key and
page-view id.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from footfall.plans.marts.incremental import CurrentHitsTable, IncrementalMart
from footfall.schemas import SILVER
from footfall.sources.locations import Location
from footfall.sources.tables import TableLayout, CommitMetadata, Table
from footfall.sources.warehouse import Warehouse
from footfall.streaming.job import StreamJob

_HISTORY_LAYOUT = TableLayout(SILVER, "event_time", sort_by=("event_time",))


class LatestHits(StreamJob):
    """Maintains one row per page-view id, applying upserts and deletes after each batch."""

    def __init__(self, location: Location, columns: Collection[str] = SILVER.names):
        self.seen = Table(location / "seen", _HISTORY_LAYOUT)
        self.hits = CurrentHitsTable(location / "current_hits", columns)
        self.columns = list(columns)
        super().__init__(location, self.hits.table)

    def apply(self, batch_df: DataFrame, marks: CommitMetadata) -> None:
        appended_df = self.seen.append_once(batch_df, marks, rebalance=False)
        self.hits.update(self.seen.read, appended_df, marks, self.seen.read_earlier)

    def read(self) -> DataFrame:
        return self.hits.read().select(self.columns)


class LiveMart(StreamJob):
    """Incrementally updates the daily marketing mart to match a full rebuild after each batch."""

    def __init__(self, location: Location):
        self.seen = Table(location / "seen", _HISTORY_LAYOUT)
        self.mart = IncrementalMart(Warehouse(location.spark, location))
        super().__init__(location, self.mart.table)

    def apply(self, batch_df: DataFrame, marks: CommitMetadata) -> None:
        appended_df = self.seen.append_once(batch_df, marks, rebalance=False)
        self.mart.update(self.seen.read, appended_df, marks, self.seen.read_earlier)

    def read(self) -> DataFrame:
        return self.output.read()
