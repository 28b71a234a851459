"""Entry points for running the maintenance jobs on a scratch copy of a snapshot."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import map_in_parallel
from footfall.functions import measures
from footfall.functions.times import timestamp_literal, month_key
from footfall.operators.conform import conform, add_load_metadata
from footfall.operators.groups import union_all
from footfall.operators.rules import filter_valid_rows
from footfall.plans.maintenance import removals, repairs, rewrites
from footfall.schemas import REVENUE
from footfall.sources.literals import create_literal_df
from footfall.sources.snapshot import Snapshot
from footfall.sources.warehouse import EXPIRING_LAYERS, LOAD_TIME_COLUMNS, Warehouse

RETENTION_CHECK_TIME = datetime(2027, 2, 28, 12, tzinfo=UTC)
# Validation rules for the fields that a tracking outage leaves blank.
OUTAGE_RULES = ("region", "resolution")


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver to the latest row per view and return the table."""
    silver = Snapshot(spark, data_dir).restore_warehouse("silver").silver
    rewrites.compact(silver)
    return silver.read()


def expire_old_rows(
    spark: SparkSession, data_dir: str, now: datetime = RETENTION_CHECK_TIME
) -> DataFrame:
    """Apply three-year retention to silver and quarantine and summarize by layer and month."""
    warehouse = Snapshot(spark, data_dir).restore_warehouse(*EXPIRING_LAYERS)

    def expire_layer(layer: str) -> list[tuple[str, int, int]]:
        counts = rewrites.expire_rows(
            warehouse.layers[layer], LOAD_TIME_COLUMNS[layer], timestamp_literal(now)
        )
        return [(layer, month, row_count) for month, row_count in counts.items()]

    expired_counts = [
        row
        for rows in map_in_parallel(spark, expire_layer, EXPIRING_LAYERS)
        for row in rows
    ]
    expired = create_literal_df(
        spark, expired_counts, "layer string, event_month int, expired_rows bigint"
    )
    retained = warehouse.all_hits().withColumn("event_month", month_key("event_date"))
    return (
        union_all(expired, retained.select("layer", "event_month", "loaded_at"))
        .groupBy("layer", "event_month")
        .agg(
            F.sum("expired_rows").alias("expired_rows"),
            F.count("loaded_at").alias("kept_rows"),
            F.min("loaded_at").alias("oldest_kept"),
        )
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, waived: Collection[str] = OUTAGE_RULES
) -> DataFrame:
    """Move quarantined hits that pass the non-waived rules to silver and return daily counts."""
    warehouse = Snapshot(spark, data_dir).restore_warehouse("silver", "quarantine")
    return repairs.replay(warehouse.quarantine, warehouse.silver, waived)


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid bronze views missing from silver and return the added views."""
    snapshot = Snapshot(spark, data_dir)
    return repairs.backfill(
        snapshot.restore_warehouse("silver").silver, snapshot.bronze
    )


def roll_back_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back runs that failed the quality gate in all tables and report the impact per run."""
    snapshot = Snapshot(spark, data_dir)
    return removals.roll_back_failed_runs(
        snapshot.restore_warehouse(*LOAD_TIME_COLUMNS), snapshot.load_runs
    )


def _summarize_layers_by_day(warehouse: Warehouse) -> DataFrame:
    """Union the mart rows with the same measures aggregated by layer and day."""
    daily_totals = warehouse.all_hits().groupBy("layer", "event_date")
    daily_totals = daily_totals.agg(
        measures.total_views().alias("total_views"),
        measures.unique_users().alias("unique_users"),
        measures.total_revenue().alias("total_revenue"),
    )
    return union_all(
        daily_totals, warehouse.marketing_mart.read().withColumn("layer", F.lit("mart"))
    )
