"""Entry points for running the graph reports on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.graphs import markov, pages, visitors
from footfall.sources.snapshot import Snapshot


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each page in the click graph."""
    return pages.page_rank(Snapshot(spark, data_dir).silver)


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from a home page to each page."""
    return pages.click_depth(Snapshot(spark, data_dir).silver)


def linked_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor ids that share order ids or page-view ids."""
    return visitors.linked_visitors(Snapshot(spark, data_dir).silver)


def referral_chain_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view with the root view of its referral chain."""
    return visitors.find_referral_origins(Snapshot(spark, data_dir).silver)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's removal effect on conversion probability."""
    return markov.compute_removal_effects(
        markov.count_transitions(Snapshot(spark, data_dir).silver)
    )
