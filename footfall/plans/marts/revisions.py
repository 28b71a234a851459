"""Impact of deduplication and late-arriving data on daily metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import total_revenue
from footfall.functions.times import DAY, HOUR
from footfall.operators.dedup import (
    VERSION_ORDER,
    WATCH_ID_ORDER,
    current_hits,
    get_latest_per_key,
    replace_versions,
)
from footfall.operators.groups import union_all
from footfall.schemas import REVENUE, VIEW_KEY

# Each day is first reported at 06:00 UTC the following day.
REPORT_DELAY = DAY + 6 * HOUR
# Reports are numbered by epoch day; this sentinel sorts after all of them.
_FINAL_REPORT = 2**31 - 1


def dedup_impact(silver: DataFrame) -> DataFrame:
    """Compute the daily rows and revenue removed by each of the two deduplication steps."""
    stages = [silver, replace_versions(silver), current_hits(silver)]
    tagged_stages = [
        hits.withColumn("stage", F.lit(index)) for index, hits in enumerate(stages)
    ]
    stage_filters = [F.col("stage") == index for index in range(len(stages))]
    row_counts = [F.count_if(c) for c in stage_filters]
    revenue = [total_revenue(c) for c in stage_filters]
    return (
        union_all(*tagged_stages)
        .groupBy("event_date")
        .agg(
            row_counts[0].alias("stored_rows"),
            (row_counts[0] - row_counts[1]).alias("replaced_rows"),
            (row_counts[1] - row_counts[2]).alias("superseded_rows"),
            row_counts[2].alias("current_rows"),
            (revenue[0] - revenue[1]).cast(REVENUE).alias("replaced_revenue"),
            (revenue[1] - revenue[2]).cast(REVENUE).alias("superseded_revenue"),
            revenue[2].alias("current_revenue"),
        )
    )


def restatements(silver: DataFrame, report_delay: int = REPORT_DELAY) -> DataFrame:
    """Compare daily views and revenue as first reported with their final values.

    Instead of deduplicating silver once per report, assign each row the range of reports in which
    it is the latest version of its view. All reports are then computed in one pass over the ranges.
    """
    is_first = F.col("report") == F.unix_date("event_date")
    is_final = F.col("report") == _FINAL_REPORT
    reported_hits = _current_hits_by_report(_add_version_ranges(silver, report_delay))
    return (
        union_all(reported_hits, silver.select("event_date"))
        .groupBy("event_date")
        .agg(
            F.count_if(is_first).alias("first_views"),
            total_revenue(is_first).alias("first_revenue"),
            F.count_if(is_final).alias("final_views"),
            total_revenue(is_final).alias("final_revenue"),
        )
    )


def _add_version_ranges(silver: DataFrame, report_delay: int) -> DataFrame:
    """Add the report range, ``since`` to ``until``, in which a row is its view's latest version."""
    first_visible_report = F.ceil(
        (F.col("_processed_time").cast("double") - report_delay) / DAY
    )
    versions = silver.withColumn("since", first_visible_report)
    next_version_start = F.lead("since").over(
        Window.partitionBy(*VIEW_KEY).orderBy("since")
    )
    return get_latest_per_key(versions, [*VIEW_KEY, "since"], VERSION_ORDER).withColumn(
        "until", F.coalesce(next_version_start - 1, F.lit(_FINAL_REPORT))
    )


def _current_hits_by_report(versions: DataFrame) -> DataFrame:
    """Return each page-view ID's current hit in the final report and in those for its event dates.

    Only the top-ranked row per ID and validity range can be current, so the number of candidates
    per ID is bounded by the number of distinct date ranges.
    """
    candidates = get_latest_per_key(
        versions, ["watch_id", "since", "until"], WATCH_ID_ORDER
    )
    rank_window = Window.partitionBy("watch_id").orderBy(*map(F.desc, WATCH_ID_ORDER))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = candidates.withColumns(
        {
            "merit": -F.row_number().over(rank_window),
            "days": F.collect_set(F.unix_date("event_date")).over(unbounded_window),
        }
    )

    def is_in_range(report: Column) -> Column:
        return report.between(F.col("since"), F.col("until"))

    reports = F.explode(F.filter(F.array_append("days", _FINAL_REPORT), is_in_range))
    return get_latest_per_key(
        ranked.withColumn("report", reports), ["watch_id", "report"], ["merit"]
    )
