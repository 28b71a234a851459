"""Staging views and mart jobs that run against a snapshot."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_in_parallel
from footfall.functions.times import timestamp_literal
from footfall.operators.dedup import current_hits
from footfall.plans.marts import revisions
from footfall.plans.marts.incremental import IncrementalMart
from footfall.session import SMALL_SPLITS_CONF, default_settings
from footfall.sources.landing import LandingFolder
from footfall.sources.scratch import new_scratch_folder
from footfall.sources.snapshot import Snapshot

LAST_REFRESH = datetime(2024, 3, 11, tzinfo=UTC)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build the mart as of ``last_refresh``, merge the rows loaded since and return the changes."""
    snapshot = Snapshot(spark, data_dir)
    is_new = F.col("_processed_time") >= timestamp_literal(last_refresh)
    mart = IncrementalMart(snapshot.restore_warehouse())
    mart.update(lambda _: snapshot.silver.filter(~is_new), new_rows=None)
    return mart.update(lambda _: snapshot.silver, snapshot.silver.filter(is_new))


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily views and revenue as reported the next morning with their final values."""
    return revisions.restatements(Snapshot(spark, data_dir).silver)


def dedup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily rows and revenue that deduplication replaces, supersedes and keeps."""
    return revisions.dedup_impact(Snapshot(spark, data_dir).silver)
