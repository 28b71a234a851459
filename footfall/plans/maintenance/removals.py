"""Warehouse-wide deletes for visitor erasure and rollback of failed loads.

Only the affected month partitions are rewritten, in one commit per layer, and the mart is refreshed
last. An interrupted job therefore loses no unrelated rows and can be completed by rerunning it.
``Table.unused_folders`` lists the replaced files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.concurrency import map_in_parallel
from footfall.functions.numbers import safe_percent
from footfall.operators.groups import look_up, union_all
from footfall.operators.intervals import interval_join
from footfall.plans.loading.audit import MAX_INVALID_PERCENT, gate_status, raw_counts
from footfall.plans.marts.incremental import IncrementalMart
from footfall.schemas import VIEW_KEY
from footfall.sources.scratch import materialize
from footfall.sources.tables import TableLayout, Table
from footfall.sources.warehouse import LOAD_TIME_COLUMNS, Warehouse

_ROLLED_BACK_RUNS_SCHEMA = (
    StructType()
    .add("run_id", "string")
    .add("start", "timestamp")
    .add("audited_at", "timestamp")
    .add("bronze_rows", "long")
    .add("quarantine_rows", "long")
)
_IN_PROGRESS = "under_way"


def erase_visitors(warehouse: Warehouse, visitors: DataFrame) -> None:
    """Delete all rows for the given ``user_id`` values from every layer and the mart.

    Null and 0 do not identify a visitor and are ignored. Archived landing files and live tables
    are not modified; rebuild the live tables afterwards.
    """
    user_ids = materialize(visitors.select("user_id").filter("user_id <> 0").distinct())
    map_in_parallel(
        warehouse.spark,
        lambda table: _delete_by_keys(table, user_ids),
        warehouse.layers.values(),
    )
    IncrementalMart(warehouse).refresh()


def roll_back_failed_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    max_invalid_percent: float = MAX_INVALID_PERCENT,
) -> DataFrame:
    """Delete rows loaded by runs that fail the quality gate and report the impact per run.

    A row belongs to a run if its load timestamp is between ``started_at`` and ``audited_at``,
    inclusive. Deleting rows would change the gate results, so they are checkpointed first and
    reused when resuming after an interruption. A view is lost if none of its rows remain, and
    reverted if only older versions remain.
    """
    rollback_log = Table(
        warehouse.location / "rolled_back_runs", TableLayout(_ROLLED_BACK_RUNS_SCHEMA)
    )
    if not rollback_log.mark(_IN_PROGRESS):
        log_folders = rollback_log.write(
            _find_failed_runs(warehouse, runs, max_invalid_percent)
        )
        rollback_log.commit(
            log_folders, marks={_IN_PROGRESS: [log_folders, warehouse.silver.folders()]}
        )
    log_folders, old_silver_folders = rollback_log.mark(_IN_PROGRESS)
    failed_runs = rollback_log.read_folders(log_folders)

    def roll_back_layer(layer: str) -> None:
        table = warehouse.layers[layer]
        timestamp_col = LOAD_TIME_COLUMNS[layer]
        _delete_by_keys(
            table,
            _match_timestamps_to_runs(table.read(), timestamp_col, failed_runs).select(
                timestamp_col
            ),
        )

    map_in_parallel(warehouse.spark, roll_back_layer, warehouse.layers)
    IncrementalMart(warehouse).refresh()
    rollback_log.commit(marks={_IN_PROGRESS: None})
    return _summarize_rollback_impact(
        failed_runs,
        warehouse.silver.read_folders(old_silver_folders),
        warehouse.silver.read(),
    )


def _delete_by_keys(table: Table, keys: DataFrame) -> None:
    """Delete rows matching the materialized ``keys``, which Spark broadcasts if small enough."""
    if months := table.parts_of(table.read().join(keys, keys.columns, "left_semi")):
        table.rewrite(lambda df: df.join(keys, keys.columns, "left_anti"), months)


def _find_failed_runs(
    warehouse: Warehouse, runs: DataFrame, max_invalid_percent: float
) -> DataFrame:
    run_intervals = runs.selectExpr("run_id", "started_at AS start", "audited_at")
    invalid_percent = safe_percent(F.col("quarantine_rows"), F.col("bronze_rows"))
    return (
        raw_counts(run_intervals, warehouse.bronze.read(), warehouse.quarantine.read())
        .groupBy(run_intervals.columns)
        .agg(
            F.sum("b_rows").alias("bronze_rows"),
            F.sum("d_rows").alias("quarantine_rows"),
        )
        .filter(gate_status(invalid_percent, max_invalid_percent) == "fail")
    )


def _match_timestamps_to_runs(
    df: DataFrame, timestamp_col: str, runs: DataFrame
) -> DataFrame:
    """Match each distinct load timestamp to every run whose interval contains it."""
    matched = interval_join(
        df.select(timestamp_col).distinct(), timestamp_col, runs, "start", "audited_at"
    )
    return materialize(matched.select(timestamp_col, "run_id"))


def _summarize_rollback_impact(
    failed_runs: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    timestamp_col = LOAD_TIME_COLUMNS["silver"]
    views = materialize(
        look_up(
            before,
            _match_timestamps_to_runs(before, timestamp_col, failed_runs),
            [timestamp_col],
        )
        .groupBy("run_id", *VIEW_KEY)
        .agg(F.count("*").alias("silver_rows"), F.max(timestamp_col).alias("removed"))
    )
    remaining = after.join(views, list(VIEW_KEY), "left_semi").groupBy(*VIEW_KEY)
    views = views.join(
        remaining.agg(F.max(timestamp_col).alias("left")), list(VIEW_KEY), "left"
    )
    counts = [
        F.expr(f"coalesce(sum({layer}_rows), 0) AS {layer}_rows")
        for layer in LOAD_TIME_COLUMNS
    ]
    return (
        union_all(failed_runs, views)
        .groupBy("run_id")
        .agg(
            *counts,
            (F.count("removed") - F.count("left")).alias("lost_views"),
            F.count_if(F.col("left") < F.col("removed")).alias("reverted_views"),
        )
    )
