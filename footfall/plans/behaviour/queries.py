"""Entry points that run the visitor behaviour reports on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.dedup import deduplicate_views
from footfall.plans.behaviour import sequences, visits
from footfall.sources.snapshot import Snapshot


def build_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit, with its duration and its entry and exit URLs."""
    return visits.build_visits(deduplicate_views(Snapshot(spark, data_dir).silver))


def campaign_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visit length and the number of visits with a purchase, per entry campaign."""
    return visits.campaign_visits(Snapshot(spark, data_dir).silver)


def page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, visitors, entries, exits and time on page for each page."""
    return visits.page_performance(deduplicate_views(Snapshot(spark, data_dir).silver))


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent three-page paths within visits."""
    return visits.top_paths(deduplicate_views(Snapshot(spark, data_dir).silver))


def goal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors per site who go from cart to checkout to purchase within a day."""
    return sequences.goal_funnel(Snapshot(spark, data_dir).silver)


def burst_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors whose page-view rate suggests automated traffic."""
    return sequences.burst_visitors(deduplicate_views(Snapshot(spark, data_dir).silver))
