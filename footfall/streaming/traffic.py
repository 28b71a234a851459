"""Windowed streaming metrics: the percentage of invalid rows, and views and visitors per site."""

from datetime import UTC

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.numbers import safe_percent
from footfall.functions.times import HOUR, MINUTE, shift_time, slot_start
from footfall.operators.rules import is_rejected
from footfall.plans.loading.audit import AUDIT_WINDOW
from footfall.plans.loading.loader import Alert, LoadOptions
from footfall.schemas import VIEW_KEY
from footfall.sources.changelog import CounterTable, KeyedTable
from footfall.sources.locations import Location
from footfall.sources.tables import TableLayout, CommitMetadata
from footfall.streaming.job import StreamJob, is_first_seen_in_batch, with_batch_time


class QualityAlerts(StreamJob):
    """Alert on each 5-minute ingestion window where invalid bronze rows exceed the threshold."""

    def __init__(self, location: Location, options: LoadOptions | None = None):
        self.options = options or LoadOptions()
        schema = StructType.fromDDL(
            "_source_system string, window_start timestamp, row_count bigint,"
            " rejected_rows bigint, invalid_percent double, alert boolean"
        )
        self.windows = KeyedTable(
            location / "windows", TableLayout(schema), schema.names[:2]
        )
        super().__init__(location, self.windows.table)

    def changes(self, df: DataFrame) -> DataFrame:
        rejected_count = F.count_if(is_rejected(self.options.rules))
        invalid_percent = safe_percent(rejected_count, F.count("*"))
        return (
            df.groupBy(
                "_source_system", F.window("_ingestion_time", f"{AUDIT_WINDOW} seconds")
            )
            .agg(
                F.count("*").alias("row_count"),
                rejected_count.alias("rejected_rows"),
                invalid_percent.alias("invalid_percent"),
                (invalid_percent > self.options.max_invalid_percent).alias("alert"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def apply(self, changes: DataFrame, metadata: CommitMetadata) -> None:
        """Send alerts before committing the upsert, giving at-least-once alert delivery."""
        changes = self._settle(changes)
        for row in changes.filter("alert").toLocalIterator():
            window_start = row.window_start.astimezone(UTC)
            detail = f"{row.invalid_percent}% invalid in the window from {window_start}"
            self.options.on_alert(Alert("quality_gate", row["_source_system"], detail))
        self.windows.merge(changes, marks=metadata)

    def read(self) -> DataFrame:
        return self.windows.read()


class LiveTraffic(StreamJob):
    """Maintain exact view and visitor counts per site in sliding windows, ignoring duplicates.

    The state holds one entry per view and one per visitor and window. A micro-batch increments the
    counts only for entries that no earlier batch contained.
    """

    inputs = (*VIEW_KEY, "url_domain")

    def __init__(
        self, location: Location, window: int = HOUR, slide: int = 15 * MINUTE
    ):
        if window % slide:
            raise ValueError("the window must last a whole number of slides")
        self.window, self.slide = window, slide
        schema = StructType.fromDDL(
            "url_domain string, window_start timestamp, views bigint, visitors bigint"
        )
        self.counts = CounterTable(
            location / "windows", TableLayout(schema), schema.names[:2]
        )
        super().__init__(location, self.counts.table)

    def changes(self, df: DataFrame) -> DataFrame:
        view_entry = F.struct(F.col("event_time").alias("time"), "url")
        null_url = F.lit(None).cast("string").alias("url")
        visitor_entries = [
            F.struct(start.alias("time"), null_url)
            for start in self._starts("event_time")
        ]
        entries = df.select(
            "url_domain", "user_id", F.inline(F.array(view_entry, *visitor_entries))
        )
        return (
            with_batch_time(entries)
            .groupBy(entries.columns)
            .agg(is_first_seen_in_batch().alias("is_new"))
        )

    def apply(self, changes: DataFrame, metadata: CommitMetadata) -> None:
        is_view = F.col("url").isNotNull()
        window_starts = F.when(is_view, F.array(self._starts("time"))).otherwise(
            F.array("time")
        )
        increments = (
            changes.filter("is_new")
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(self.counts.key)
            .agg(
                F.count_if(is_view).alias("views"),
                F.count_if(~is_view).alias("visitors"),
            )
        )
        self.counts.add(self._settle(increments), metadata)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _starts(self, timestamp_col: str) -> list[Column]:
        """Return the start of every sliding window that contains the timestamp."""
        latest_start = slot_start(timestamp_col, self.slide)
        return [
            shift_time(latest_start, seconds=-offset)
            for offset in range(0, self.window, self.slide)
        ]
