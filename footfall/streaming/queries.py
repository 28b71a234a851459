"""Queries that run each streaming job over a snapshot until all input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import measures
from footfall.sources.landing import LandingFolder
from footfall.sources.scratch import new_scratch_folder
from footfall.sources.snapshot import Snapshot
from footfall.streaming.current import LatestHits, LiveMart
from footfall.streaming.ingest import start_ingest
from footfall.streaming.job import StreamJob
from footfall.streaming.journeys import AbandonedCarts, LiveVisits
from footfall.streaming.replay import replay
from footfall.streaming.traffic import LiveTraffic, QualityAlerts

LATEST_HIT_COLUMNS = (
    "watch_id",
    "user_id",
    "event_time",
    "url",
    "is_not_bounce",
    "param_price",
    "_processed_time",
)


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending landing files into an empty warehouse and aggregate by layer and day."""
    snapshot = Snapshot(spark, data_dir)
    landing = LandingFolder(spark, new_scratch_folder(spark, "landing"))
    landing.deliver(snapshot.landing_hits, snapshot.numbered_files())
    warehouse = snapshot.restore_warehouse()
    start_ingest(landing, warehouse, every=None).awaitTermination()
    return (
        warehouse.all_hits()
        .groupBy("layer", "event_date")
        .agg(
            measures.total_views().alias("row_count"),
            measures.unique_users().alias("visitors"),
            measures.total_revenue().alias("price_sum"),
        )
    )


def stream_latest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all silver rows and return the latest version of each hit."""
    return _replay_silver(
        data_dir, LatestHits(new_scratch_folder(spark, "hits"), LATEST_HIT_COLUMNS)
    )


def stream_marketing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all silver rows and return the marketing mart."""
    return _replay_silver(data_dir, LiveMart(new_scratch_folder(spark, "mart")))


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze rows and return the invalid percentage and alert flag per 5-minute window."""
    job = QualityAlerts(new_scratch_folder(spark, "alerts"))
    return replay(Snapshot(spark, data_dir).bronze, "_ingestion_time", job)


def stream_live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and visitors per site in one-hour windows that slide every 15 minutes."""
    return _replay_silver(data_dir, LiveTraffic(new_scratch_folder(spark, "traffic")))


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all silver rows and return the resulting visits."""
    return _replay_silver(data_dir, LiveVisits(new_scratch_folder(spark, "visits")))


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all silver rows and return each cart with its status: bought, abandoned or open."""
    return _replay_silver(data_dir, AbandonedCarts(new_scratch_folder(spark, "carts")))


def _replay_silver(data_dir: str, job: StreamJob) -> DataFrame:
    return replay(Snapshot(job.location.spark, data_dir).silver, "_processed_time", job)
