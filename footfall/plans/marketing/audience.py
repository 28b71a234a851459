"""Audience segmentation, acquisition and retention reports.

Window functions here run over one row per day or week for each visitor or site, so window
partition size is bounded by the date range regardless of hit volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.text import normalize_domain
from footfall.functions.times import week_start
from footfall.operators.dedup import deduplicate_views
from footfall.operators.groups import unpivot_values, top_n_per_group
from footfall.schemas import REVENUE
from footfall.sources.scratch import materialize

DIMENSIONS = (
    "region_id",
    "os",
    "user_agent",
    "is_mobile",
    "mobile_phone_model",
    "trafic_source_id",
)
BASELINE_WEEKS = 4
MIN_BASELINE = 5


def aggregate_by_segment(hits: DataFrame) -> DataFrame:
    """Aggregate visitors, views, bounces and revenue by dimension and segment in one pass.

    A visitor's device rarely changes, so hits are pre-aggregated by visitor and segment combination
    before the dimensions are unpivoted.
    """
    resolution_cols = ("resolution_width", "resolution_height")
    segments = {name: F.col(name).cast("string") for name in DIMENSIONS}
    segments["resolution"] = F.concat_ws("x", *resolution_cols)
    visitor_totals = hits.groupBy("user_id", *DIMENSIONS, *resolution_cols).agg(
        measures.total_views().alias("views"),
        measures.count_bounces().alias("bounces"),
        measures.total_revenue().alias("revenue"),
    )
    totals = materialize(
        visitor_totals.select("*", unpivot_values(segments, "dimension", "segment"))
        .groupBy("dimension", "segment")
        .agg(
            measures.unique_users().alias("visitors"),
            F.sum("views").alias("views"),
            F.sum("bounces").alias("bounces"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
    )
    total_views = (
        totals.filter(F.col("dimension") == DIMENSIONS[0]).agg(F.sum("views")).scalar()
    )
    return totals.withColumn("view_share", F.col("views") / total_views)


def top_referrers(silver: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each site's top external referrer domains by visitor count."""
    referrals = silver.withColumns(
        {
            "site": normalize_domain("url_domain"),
            "referrer": normalize_domain("referer_domain"),
        }
    ).filter(
        "referer_domain <> url_domain AND '' NOT IN (site, referrer) AND site <> referrer"
    )
    counts = (
        deduplicate_views(referrals, "site", "referrer")
        .groupBy("site", "referrer")
        .agg(measures.unique_users().alias("visitors"), F.count("*").alias("views"))
    )
    order_by = [F.desc("visitors"), F.desc("views"), "referrer"]
    ranked = top_n_per_group(counts, ["site"], order_by, top_n)
    return ranked.select("site", "place", "referrer", "visitors", "views")


def rolling_visitors(
    silver: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling distinct visitor counts and new visitor counts per site and day.

    Each active day contributes +1 on that day and -1 on the visitor's next active day or at the end
    of the window, whichever comes first. A running sum of these deltas per site gives the counts
    without exploding each active day into every day of the window.
    """
    day = F.col("event_date")
    visitor_window = Window.partitionBy("url_domain", "user_id").orderBy(day)
    active_days = silver.select("url_domain", "user_id", day).distinct()
    active_days = active_days.withColumns(
        {
            "next_day": F.lead(day).over(visitor_window),
            "is_new": F.lag(day).over(visitor_window).isNull(),
        }
    )
    boundaries = {"start": day} | {
        str(n): F.least(day + n, F.col("next_day")) for n in window_days
    }
    is_start = F.col("moment") == "start"
    end_counts = {
        f"visitors_{n}d": F.count_if(F.col("moment") == str(n)) for n in window_days
    }
    deltas = (
        active_days.select(
            "url_domain", "is_new", unpivot_values(boundaries, "moment", "event_date")
        )
        .groupBy("url_domain", day)
        .agg(
            *[
                (F.count_if(is_start) - end_count).alias(name)
                for name, end_count in end_counts.items()
            ],
            F.count_if(is_start & F.col("is_new")).alias("new_visitors"),
            F.bool_or(is_start).alias("has_hits"),
        )
    )
    site_window = Window.partitionBy("url_domain").orderBy(day)
    totals = deltas.withColumns(
        {name: F.sum(name).over(site_window) for name in end_counts}
    )
    return totals.filter("has_hits").drop("has_hits")


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by acquisition week and source."""
    visitor_weeks = silver.groupBy(
        "user_id", week_start("event_date").alias("week")
    ).agg(F.min(F.struct("event_date", "event_time", "utm_source")).alias("first_hit"))
    cohort_week = week_start(F.col("first_hit.event_date"))
    activity = (
        visitor_weeks.withColumn(
            "first_hit", F.min("first_hit").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            cohort_week.alias("cohort_week"),
            F.col("first_hit.utm_source").alias("first_source"),
            (F.datediff("week", cohort_week) / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_visitors"))
    )
    cohort_window = Window.partitionBy("cohort_week", "first_source").orderBy(
        "weeks_since"
    )
    return activity.withColumn(
        "cohort_size", F.first("active_visitors").over(cohort_window)
    ).withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))


def traffic_anomalies(silver: DataFrame) -> DataFrame:
    """Compare each source's daily visitors with the same-weekday median of the prior four weeks.

    Each source is zero-filled for every day on which any source has traffic, so that drops to zero
    are detected.
    """
    daily = materialize(
        silver.groupBy("utm_source", "event_date").agg(
            measures.unique_users().alias("visitors")
        )
    )
    calendar = daily.agg(F.collect_set("event_date")).scalar()
    sources = daily.select("utm_source").distinct().withColumn("calendar", calendar)
    zero_counts = sources.select(
        "utm_source",
        F.explode("calendar").alias("event_date"),
        F.lit(0).alias("visitors"),
    )
    zero_filled = daily.unionByName(zero_counts).groupBy("utm_source", "event_date")
    baseline_window = (
        Window.partitionBy("utm_source", F.dayofweek("event_date"))
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    prior_counts = F.sort_array(F.collect_list("visitors").over(baseline_window))
    median = (
        prior_counts[(BASELINE_WEEKS - 1) // 2] + prior_counts[BASELINE_WEEKS // 2]
    ) / 2
    return (
        zero_filled.agg(F.sum("visitors").alias("visitors"))
        .withColumn("baseline", F.when(F.size(prior_counts) == BASELINE_WEEKS, median))
        .withColumn("status", _classify_anomaly(F.col("visitors"), F.col("baseline")))
    )


def _classify_anomaly(visitors: Column, baseline: Column) -> Column:
    return (
        F.when(baseline.isNull() | (baseline < MIN_BASELINE), "unknown")
        .when(visitors > 2 * baseline, "spike")
        .when(visitors < baseline / 2, "drop")
        .otherwise("normal")
    )
