"""Sessionization of views into visits, split by more than 30 minutes of inactivity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import has_order_amount, unique_users
from footfall.functions.text import page_of
from footfall.functions.times import MINUTE, seconds_between, time_slot
from footfall.operators.dedup import replace_versions
from footfall.operators.ordered import BLOCK_COLUMN, assign_overlapping_blocks

VISIT_GAP = 30 * MINUTE
_GAPS_PER_BLOCK = 6
_PATH_COLUMNS = ("first_page", "second_page", "third_page")


def visit_slot(gap: int = VISIT_GAP) -> Column:
    """Return a time slot ``gap`` seconds wide, so a visitor's views in it belong to one visit."""
    return time_slot("event_time", gap).alias("slot")


def assign_visit_numbers(partial_visits: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Add ``visit_number`` to partial visits, each spanning ``started_at`` to ``ended_at``.

    Partial visits may overlap. With one per visit slot, the time range of the data bounds their
    number per visitor.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    last_seen = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = ~_is_within_gap(gap, last_seen, F.col("started_at"))
    flagged = partial_visits.withColumn("visit_number", is_new_visit.cast("int"))
    return flagged.withColumn("visit_number", F.sum("visit_number").over(user_window))


def build_visits(views: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Sessionize distinct views into one row per visit, with times, length and entry/exit URLs."""
    view = F.struct("event_time", "url")
    partial_visits = views.groupBy("user_id", visit_slot(gap)).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("views"),
        F.min(view)["url"].alias("entry_url"),
        F.max(view)["url"].alias("exit_url"),
    )
    return (
        assign_visit_numbers(partial_visits, gap)
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            seconds_between(F.min("started_at"), F.max("ended_at")).alias(
                "duration_seconds"
            ),
            F.sum("views").alias("views"),
            F.min_by("entry_url", "slot").alias("entry_url"),
            F.max_by("exit_url", "slot").alias("exit_url"),
        )
    )


def campaign_visits(silver: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Aggregate visit length and conversions by the campaign of each visit's first view.

    The mart attributes each hit to its own UTM tags, which many visits lose after the first page.
    Here the whole visit, including any purchase, is attributed to its entry campaign.
    """
    partial_visits = (
        replace_versions(silver)
        .groupBy("user_id", visit_slot(gap))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("views"),
            F.min(F.struct("event_time", "url", "utm_source", "utm_campaign")).alias(
                "entry"
            ),
            F.bool_or(has_order_amount()).alias("paid"),
        )
    )
    return (
        assign_visit_numbers(partial_visits, gap)
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("entry").alias("entry"),
            F.sum("views").alias("views"),
            seconds_between(F.min("started_at"), F.max("ended_at")).alias("seconds"),
            F.bool_or("paid").alias("paid"),
        )
        .groupBy("entry.utm_source", "entry.utm_campaign")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("views") == 1).alias("single_view_visits"),
            F.count_if("paid").alias("paying_visits"),
            F.avg("views").alias("mean_views"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )


def page_performance(views: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Compute views, visitors, entries, exits and the mean time until the next view, per page."""
    time = F.col("event_time")
    is_entry = ~_is_within_gap(gap, F.col("previous"), time)
    is_exit = ~_is_within_gap(gap, time, F.col("next"))
    block_window = Window.partitionBy("user_id", BLOCK_COLUMN).orderBy(time, "url")
    with_seconds = views.withColumn("second", F.unix_seconds(time))
    return (
        assign_overlapping_blocks(
            with_seconds, "second", _GAPS_PER_BLOCK * gap, back=gap, ahead=gap
        )
        .withColumns(
            {
                "previous": F.lag(time).over(block_window),
                "next": F.lead(time).over(block_window),
            }
        )
        .filter("NOT is_copy")
        .groupBy(page_of("url").alias("page"))
        .agg(
            F.count("*").alias("views"),
            unique_users().alias("visitors"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_entry & is_exit).alias("single_view_visits"),
            F.avg(F.when(~is_exit, seconds_between(time, "next"))).alias(
                "mean_seconds"
            ),
        )
    )


def top_paths(views: DataFrame, top_n: int = 100, gap: int = VISIT_GAP) -> DataFrame:
    """Return the ``top_n`` most frequent three-page paths within visits, ignoring page reloads."""
    top_counts = (
        page_paths(views, gap)
        .groupBy(*_PATH_COLUMNS)
        .agg(F.count("*").alias("occurrences"), unique_users().alias("visitors"))
        .orderBy(F.desc("occurrences"), *_PATH_COLUMNS)
        .limit(top_n)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("occurrences"), *top_counts.columns))
    )
    return (
        top_counts.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("position", "path"))
        .selectExpr(
            "position + 1 AS place", *[f"path.{name}" for name in top_counts.columns]
        )
    )


def page_paths(views: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return every sequence of three consecutive pages within a visit, ignoring page reloads.

    A step's two predecessors are in its own slot unless it is one of the slot's first two steps.
    Only those, and each slot's last two steps that may precede them, go through a per-visitor window.
    """
    slot_window = Window.partitionBy("user_id", "slot").orderBy("event_time", "url")
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    page = F.col("third_page")
    is_interior = (
        F.lag(page, 2).over(slot_window).isNotNull()
        & F.lead(page, 2).over(slot_window).isNotNull()
    )
    steps = (
        views.select("*", visit_slot(gap), page_of("url").alias("third_page"))
        .withColumns(
            {
                "second_page": F.lag(page).over(slot_window),
                "slot_ends_at": F.max("event_time").over(full_slot_window),
            }
        )
        .filter(~page.eqNullSafe(F.col("second_page")))
        .withColumns(
            {
                "first_page": F.lag(page, 2).over(slot_window),
                "inner_slot": F.when(is_interior, F.col("slot")),
            }
        )
    )

    boundary_window = Window.partitionBy("user_id", "inner_slot").orderBy(
        "event_time", "url"
    )
    continues_visit = F.col("second_page").isNotNull() | _is_within_gap(
        gap, F.lag("slot_ends_at").over(boundary_window), F.col("event_time")
    )
    has_full_path = F.col("continues") & F.lag("continues").over(boundary_window)
    first_page = F.coalesce(
        "first_page", F.when(has_full_path, F.lag(page, 2).over(boundary_window))
    )
    return (
        steps.withColumns(
            {
                "continues": continues_visit,
                "second_page": F.coalesce(
                    "second_page", F.lag(page).over(boundary_window)
                ),
            }
        )
        .filter("NOT continues OR third_page <> second_page")
        .select("user_id", first_page.alias("first_page"), "second_page", page)
        .filter("first_page IS NOT NULL")
    )


def _is_within_gap(gap: int, earlier: Column, later: Column) -> Column:
    """Return whether ``later`` is at most ``gap`` seconds after ``earlier``; false on nulls."""
    return F.coalesce(seconds_between(earlier, later) <= gap, F.lit(False))
