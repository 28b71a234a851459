"""Campaign, ad and keyword performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.text import normalize_text, terms_of
from footfall.functions.times import week_start
from footfall.operators.groups import (
    look_up,
    unpivot_values,
    top_n_per_group,
    with_group_totals,
)
from footfall.schemas import REVENUE
from footfall.sources.scratch import materialize

CAMPAIGN_KEY = ("utm_source", "utm_campaign")


def rank_weekly_campaigns(hits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top campaigns by revenue, with revenue share and prior-week revenue."""
    weekly = (
        hits.filter("utm_campaign <> ''")
        .groupBy(week_start("event_date").alias("week_start"), *CAMPAIGN_KEY)
        .agg(
            measures.total_revenue().alias("revenue"),
            measures.total_views().alias("views"),
        )
    )
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(
        F.unix_date("week_start")
    )
    previous_revenue = F.coalesce(
        F.max("revenue").over(campaign_window.rangeBetween(-7, -7)), F.lit(0)
    )
    weekly = materialize(
        weekly.withColumn("previous_revenue", previous_revenue.cast(REVENUE))
    )
    totals = weekly.groupBy("week_start").agg(
        F.sum("revenue").cast("double").alias("week_revenue")
    )
    order_by = [F.desc("revenue"), F.desc("views"), *CAMPAIGN_KEY]
    return (
        top_n_per_group(weekly, ["week_start"], order_by, top_n)
        .join(totals, "week_start")
        .select(
            "week_start",
            "place",
            *CAMPAIGN_KEY,
            "revenue",
            "views",
            F.try_divide(F.col("revenue").cast("double"), "week_revenue").alias(
                "revenue_share"
            ),
            "previous_revenue",
        )
    )


def goal_conversions(hits: DataFrame) -> DataFrame:
    """Compute the visitor conversion rate for each campaign and goal.

    Every hit is also counted under a null goal, which gives total visitors in the same pass.
    """
    goals = F.array_union("goals_reached", F.array(F.lit(None).cast("bigint")))
    counts = materialize(
        hits.withColumn("goal_id", F.explode(goals))
        .groupBy(*CAMPAIGN_KEY, "goal_id")
        .agg(
            F.count("*").alias("goal_hits"),
            measures.unique_users().alias("converted_visitors"),
        )
    )
    campaign_totals = counts.filter("goal_id IS NULL").select(
        *CAMPAIGN_KEY, F.col("converted_visitors").alias("all_visitors")
    )
    return look_up(
        counts.filter("goal_id IS NOT NULL"), campaign_totals, CAMPAIGN_KEY
    ).withColumn("conversion_rate", F.col("converted_visitors") / F.col("all_visitors"))


def ad_content_test(hits: DataFrame) -> DataFrame:
    """Run a two-proportion z-test of each ad's bounce rate against its campaign's other ads."""
    variants = materialize(
        hits.filter(measures.is_ad_entry())
        .groupBy(*CAMPAIGN_KEY, "utm_content")
        .agg(F.count("*").alias("entries"), measures.count_bounces().alias("bounces"))
    )
    entries = F.col("entries")
    bounces = F.col("bounces")
    other_entries = F.col("all_entries") - entries
    other_bounces = F.col("all_bounces") - bounces
    pooled_rate = F.col("all_bounces") / F.col("all_entries")
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / entries + 1 / other_entries)
    )
    is_testable = (other_entries > 0) & (pooled_rate > 0) & (pooled_rate < 1)
    z_score = F.when(
        is_testable, (bounces / entries - other_bounces / other_entries) / std_error
    )
    totals = {"all_entries": F.sum(entries), "all_bounces": F.sum(bounces)}
    return with_group_totals(variants, CAMPAIGN_KEY, **totals).select(
        *variants.columns,
        other_entries.alias("other_entries"),
        other_bounces.alias("other_bounces"),
        z_score.alias("z_score"),
    )


def robot_share(bronze: DataFrame) -> DataFrame:
    """Compute the robot share of each campaign's raw traffic after deduplicating resent rows."""
    hits = (
        bronze.withColumns({tag: normalize_text(tag) for tag in CAMPAIGN_KEY})
        .groupBy(*CAMPAIGN_KEY, "watch_id", "user_id", "event_time")
        .agg(F.bool_or(F.col("is_robot") > 0).alias("is_robot"))
    )
    robot_user_id = F.when(
        F.col("is_robot") & (F.col("user_id") != 0), F.col("user_id")
    )
    return hits.groupBy(*CAMPAIGN_KEY).agg(
        F.count("*").alias("hits"),
        F.count_if("is_robot").alias("robot_hits"),
        F.count_distinct(robot_user_id).alias("robot_visitors"),
        (F.count_if("is_robot") / F.count("*")).alias("robot_share"),
    )


def explode_entry_phrases(hits: DataFrame) -> DataFrame:
    """Return one row per entry hit and non-empty ``phrase``, with ``origin`` 'search' or 'paid'."""
    phrases = {"search": F.col("search_phrase"), "paid": F.col("utm_term")}
    entries = hits.filter(measures.is_entry())
    return entries.select("*", unpivot_values(phrases, "origin", "phrase")).filter(
        "phrase <> ''"
    )


def search_terms(hits: DataFrame) -> DataFrame:
    """Count entry hits, visitors and bounces for each term in search phrases and paid keywords."""
    return (
        explode_entry_phrases(hits)
        .withColumn("term", F.explode(terms_of("phrase")))
        .groupBy("origin", "term")
        .agg(
            F.count("*").alias("hits"),
            measures.unique_users().alias("visitors"),
            measures.count_bounces().alias("bounces"),
        )
    )
