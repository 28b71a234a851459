"""Completeness, duplication and timeliness checks for loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import (
    DAY,
    HOUR,
    event_day,
    month_key,
    seconds_between,
    slot_start,
)
from footfall.operators.dedup import deduplicate_views
from footfall.operators.groups import combine_counts, look_up, union_all
from footfall.operators.intervals import interval_join
from footfall.operators.ordered import running_aggregate
from footfall.operators.rules import RULES, Rule, is_rejected, filter_valid_rows
from footfall.sources.scratch import materialize


def compute_layer_shares(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return row counts per layer, plus silver and quarantine as percentages of bronze."""
    counts = combine_counts(
        bronze_rows=bronze, silver_rows=silver, quarantine_rows=quarantine
    )
    return counts.withColumns(
        {
            f"{layer}_percent": F.try_divide(f"{layer}_rows", "bronze_rows") * 100
            for layer in ("silver", "quarantine")
        }
    )


def compute_freshness(hits: DataFrame, stale_after: int = DAY) -> DataFrame:
    """Return the last load time and longest gap between loads per ``layer`` and source system.

    A source is stale if it lags the latest load of any layer by over ``stale_after`` seconds.
    """
    group_cols = ["layer", "_source_system"]
    loads = materialize(hits.groupBy(*group_cols, "loaded_at").count())
    previous_load_time = F.lag("loaded_at").over(
        Window.partitionBy(group_cols).orderBy("loaded_at")
    )
    latest_load_time = loads.agg(F.max("loaded_at")).scalar()
    return (
        loads.withColumn("pause", seconds_between(previous_load_time, "loaded_at"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("loads"),
            F.sum("count").alias("row_count"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.max("pause").alias("longest_pause"),
        )
        .withColumn(
            "seconds_behind", seconds_between("last_loaded_at", latest_load_time)
        )
        .withColumn("is_stale", F.col("seconds_behind") > stale_after)
    )


def reconcile(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compare silver and quarantine row counts with those expected from bronze, per load hour."""
    bronze = bronze.withColumn("load_hour", slot_start("_ingestion_time", HOUR))
    silver = silver.withColumn("load_hour", slot_start("_processed_time", HOUR))
    quarantine = quarantine.withColumn("load_hour", slot_start("_ingestion_time", HOUR))
    datasets = {
        "bronze_rows": bronze,
        "expected_silver": deduplicate_views(
            filter_valid_rows(bronze, rules), "load_hour"
        ),
        "stored_silver": deduplicate_views(silver, "load_hour"),
        "expected_quarantine": bronze.filter(is_rejected(rules)),
        "stored_quarantine": quarantine,
    }
    tagged_dfs = [
        df.select("load_hour", F.lit(1).alias(name)) for name, df in datasets.items()
    ]
    counts_match = F.expr(
        "expected_silver = stored_silver AND expected_quarantine = stored_quarantine"
    )
    status = (
        F.when(F.col("bronze_rows") == 0, "no_bronze")
        .when(counts_match, "ok")
        .otherwise("mismatch")
    )
    counts = (
        union_all(*tagged_dfs)
        .groupBy("load_hour")
        .agg(*[F.count(n).alias(n) for n in datasets])
    )
    return counts.withColumn("status", status)


def find_duplicate_load_runs(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Return loads that exactly duplicate an earlier load, with the run that wrote each one."""
    duplicates = find_duplicate_loads(
        bronze.withColumnRenamed("_ingestion_time", "loaded_at")
    )
    matched_runs = interval_join(
        duplicates, "loaded_at", runs, "started_at", "audited_at"
    )
    return (
        union_all(duplicates, matched_runs)
        .groupBy("loaded_at", "first_loaded_at", "row_count")
        .agg(F.min("run_id").alias("run_id"))
    )


def find_duplicate_loads(df: DataFrame, row_hash: Column | None = None) -> DataFrame:
    """Return each ``loaded_at`` that duplicates an earlier load, with the earliest matching load.

    Candidates are found by a per-load checksum, the sum of the row hashes. Only their rows are
    shuffled for a full comparison with the earliest load that has the same checksum. Non-matching
    candidates are then compared with each other, so hash collisions affect only performance.
    """
    data_cols = [name for name in df.columns if name != "loaded_at"]
    row_hash = F.xxhash64(*data_cols) if row_hash is None else row_hash
    loads = df.groupBy("loaded_at").agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("hash_sum"),
    )
    window = Window.partitionBy("row_count", "hash_sum")
    duplicate_dfs = []
    while not duplicate_dfs or not loads.isEmpty():
        candidates = loads.withColumns(
            {
                "first_loaded_at": F.min("loaded_at").over(window),
                "alike": F.count("*").over(window),
            }
        ).filter("alike > 1")
        compared = materialize(
            _compare_with_first_load(df, materialize(candidates), data_cols)
        )
        duplicate_dfs.append(compared.filter("is_equal"))
        loads = compared.filter("NOT is_equal").drop("is_equal")
    return union_all(*duplicate_dfs).select("loaded_at", "first_loaded_at", "row_count")


def _compare_with_first_load(
    df: DataFrame, candidates: DataFrame, data_cols: list[str]
) -> DataFrame:
    """Flag candidates in which each row occurs as often as in the equally sized first load."""
    load_cols = ["loaded_at", "first_loaded_at", "row_count", "hash_sum"]
    is_first = F.col("loaded_at") == F.col("first_loaded_at")
    row_window = Window.partitionBy("first_loaded_at", "row")
    return (
        look_up(df, candidates, ["loaded_at"])
        .groupBy(*load_cols, F.struct(data_cols).alias("row"))
        .count()
        .withColumn(
            "count_in_first", F.max(F.when(is_first, F.col("count"))).over(row_window)
        )
        .filter(~is_first)
        .groupBy(load_cols)
        .agg(F.bool_and(F.expr("count <=> count_in_first")).alias("is_equal"))
    )


def summarize_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Summarize ingestion delay and the number of event days and months affected, per load day.

    The quantiles are exact. They are computed from a cumulative count over the distinct delays, so
    no task has to sort a whole day.
    """
    counts = bronze.filter(F.unix_seconds("event_time") >= DAY).groupBy(
        event_day("_ingestion_time").alias("load_day"),
        event_day("event_time").alias("day"),
        seconds_between("event_time", "_ingestion_time").alias("delay"),
    )
    misdated_count = F.count_if(F.col("event_date") != event_day("event_time"))
    counts = materialize(
        counts.agg(F.count("*").alias("rows"), misdated_count.alias("misdated"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    def delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rows") * 100 >= F.col("row_count") * percent, F.col("delay"))
        )

    daily_stats = counts.groupBy("load_day").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.col("delay") < 0).alias("future_rows"),
        count_rows_where(F.col("delay") > DAY).alias("late_rows"),
        F.size(F.collect_set("day")).cast("bigint").alias("days_touched"),
        F.size(F.collect_set(month_key("day"))).cast("bigint").alias("months_touched"),
        F.sum("misdated").alias("misdated_rows"),
    )
    delays = counts.select("load_day", "delay", "rows")
    cumulative_counts = running_aggregate(
        delays, ["load_day"], "delay", HOUR, F.sum, ["rows"]
    )
    return (
        look_up(cumulative_counts, daily_stats, ["load_day"])
        .groupBy(daily_stats.columns)
        .agg(
            delay_percentile(50).alias("median_delay"),
            delay_percentile(99).alias("p99_delay"),
        )
        .select(
            *daily_stats.columns[:4],
            "median_delay",
            "p99_delay",
            *daily_stats.columns[4:],
        )
    )
