"""Entry points for running the load jobs on a scratch copy of a snapshot."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_in_parallel
from footfall.functions.times import timestamp_literal, month_key
from footfall.operators.conform import conform, add_load_metadata
from footfall.operators.rules import quarantine_rows, filter_valid_rows
from footfall.sources.landing import LandingFolder
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import new_scratch_folder
from footfall.sources.snapshot import Snapshot
from footfall.sources.warehouse import Warehouse

LOAD_TIME = datetime(2024, 5, 14, tzinfo=UTC)


def load_bronze(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Bulk-load all landing rows into bronze and return the table."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.restore_warehouse().bronze.append(
        _prepare_bronze_hits(snapshot, now)
    )


def route_to_quarantine(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Quarantine rejected landing rows unchanged and return them without load metadata."""
    snapshot = Snapshot(spark, data_dir)
    rejected = quarantine_rows(_prepare_bronze_hits(snapshot, now))
    quarantined = snapshot.restore_warehouse().quarantine.append(rejected)
    return quarantined.drop("_ingestion_time", "_source_system")


def _prepare_bronze_hits(snapshot: Snapshot, now: datetime) -> DataFrame:
    return add_load_metadata(conform(snapshot.landing_hits), timestamp_literal(now))


def _count_rows_per_file(warehouse: Warehouse) -> DataFrame:
    """Count rows per file and layer, matching rows to audit records by load timestamp."""
    layers = list(warehouse.layers)
    loads = warehouse.all_hits().groupBy("loaded_at")
    loads = loads.agg(
        *[F.count_if(F.col("layer") == layer).alias(layer) for layer in layers]
    )
    runs = warehouse.audit_log.read().withColumnRenamed("processed_at", "loaded_at")
    return (
        runs.join(loads, "loaded_at")
        .groupBy("file_name")
        .agg(
            *[F.sum(layer).alias(f"{layer}_rows") for layer in layers],
            F.count("*").alias("audit_rows"),
        )
    )
