"""Streaming ingestion that polls a landing folder.

Spark's file source would enforce one schema for all files, skip some names and never reprocess a
path. Instead, each trigger lists the folder directly, then validates, reads and commits every file
exactly as the batch job does. Per-file progress is stored in the tables.
"""

from pyspark.sql.streaming import StreamingQuery

from footfall.plans.loading.ingest import IngestJob
from footfall.plans.loading.loader import LoadOptions
from footfall.sources.landing import LandingFolder
from footfall.sources.warehouse import Warehouse
from footfall.streaming.job import start_query

POLL_INTERVAL = "25 seconds"


def start_ingest(
    landing: LandingFolder,
    warehouse: Warehouse,
    options: LoadOptions | None = None,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Load, audit, quality-check and archive each incoming file, whatever its name or column types.

    The checkpoint is stored in the warehouse, and a restart first resumes any interrupted load.
    With ``every=None`` the stream stops once all pending files are processed. A rejected file is
    reported once and retried when it changes or the stream restarts.
    """
    watcher = LandingWatcher(landing, warehouse, options)
    trigger_df = (
        landing.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = trigger_df.writeStream.foreachBatch(lambda *_: watcher.poll())
    return start_query(writer, warehouse.location / "watch_checkpoint", every)


class LandingWatcher:
    """Ingests pending files in name order, one batch per file."""

    def __init__(
        self, landing: LandingFolder, warehouse: Warehouse, options: LoadOptions | None
    ):
        self.landing = landing
        self.warehouse = warehouse
        self.options = options
        self._refused: set[tuple] = set()

    def poll(self) -> None:
        """Load all pending files, skipping previously rejected files that have not changed."""
        IngestJob(self.landing, self.warehouse, self.options).resume()
        pending_files = [
            (name, self.landing.state_of(name)) for name in self.landing.waiting()
        ]
        self._refused.intersection_update(pending_files)
        for name, state in pending_files:
            if (name, state) not in self._refused and not self.route_batch(name):
                self._refused.add((name, state))

    def route_batch(self, file_name: str) -> bool:
        """Run one file through all layers, the audit and the quality gate; False if rejected."""
        return (
            IngestJob(self.landing, self.warehouse, self.options).load_file(file_name)
            is not None
        )
