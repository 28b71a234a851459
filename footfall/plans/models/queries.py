"""Model queries that train on the earlier part of a snapshot and predict on the rest."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.measures import has_order_amount, is_search_entry
from footfall.functions.times import timestamp_literal
from footfall.operators.dedup import current_hits, filter_current_hits
from footfall.plans.models import forecast, recommendations, scoring, segments, topics
from footfall.sources.scratch import materialize
from footfall.sources.snapshot import Snapshot


def robot_classifier(
    spark: SparkSession,
    data_dir: str,
    trained_at: datetime = datetime(2024, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Return the robot score and actual flag for each bronze row ingested since ``trained_at``."""
    is_training = F.col("_ingestion_time") < timestamp_literal(trained_at)
    return scoring.score_robots(Snapshot(spark, data_dir).bronze, is_training)


def bounce_prediction(
    spark: SparkSession, data_dir: str, today: date = date(2024, 2, 26)
) -> DataFrame:
    """Return the bounce probability and actual outcome for each entry hit from ``today`` on."""
    hits = current_hits(Snapshot(spark, data_dir).silver)
    return scoring.score_bounces(hits, F.col("event_date") < today)


def purchase_propensity(
    spark: SparkSession, data_dir: str, today: date = date(2024, 2, 19)
) -> DataFrame:
    """Return each known visitor's four-week purchase probability and the actual outcome."""
    silver = Snapshot(spark, data_dir).silver
    day = F.col("event_date")
    purchases = silver.filter(
        has_order_amount() & (day >= today) & (day < today + scoring.PURCHASE_HORIZON)
    )
    buyers = purchases.select("user_id", F.lit(True).alias("bought")).distinct()
    scores = scoring.score_purchase_propensity(silver, today).join(
        buyers, "user_id", "left"
    )
    return scores.select("user_id", "bought", "score").fillna(False)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's activity metrics and assign the visitor to one of five segments."""
    return segments.segment_visitors(
        segments.visitor_activity(Snapshot(spark, data_dir).silver)
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, today: date = date(2024, 3, 4)
) -> DataFrame:
    """Return forecast and actual daily views per site for the two weeks from ``today``."""
    daily_views = materialize(
        forecast.count_daily_views(Snapshot(spark, data_dir).silver)
    )
    joined = forecast.forecast_daily_views(daily_views, today).join(
        daily_views, ["url_domain", "event_date"], "left"
    )
    return joined.selectExpr(
        "url_domain",
        "event_date",
        "coalesce(views, 0) AS actual_views",
        "forecast_views",
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, today: date = date(2024, 2, 19)
) -> DataFrame:
    """Recommend five unseen products to each visitor who viewed a product before ``today``."""
    history = Snapshot(spark, data_dir).silver.filter(F.col("event_date") < today)
    return recommendations.recommend_products(
        recommendations.get_viewed_products(history)
    )


def search_phrase_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search phrase and paid keyword with its assigned topic and traffic."""
    silver = Snapshot(spark, data_dir).silver
    return topics.assign_phrase_topics(filter_current_hits(silver, is_search_entry()))
