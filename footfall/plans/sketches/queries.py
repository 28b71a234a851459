"""Entry points for running approximate queries on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.conform import conform
from footfall.plans.marketing.orders import orders
from footfall.plans.sketches import audiences, distributions
from footfall.plans.sketches.resends import LoadedIdFilter
from footfall.sources.scratch import new_scratch_folder
from footfall.sources.snapshot import Snapshot
from footfall.sources.tables import Table


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per source and day, then estimate daily, weekly and monthly visitors."""
    sketch_table = Table(
        new_scratch_folder(spark, "daily_visitors"), audiences.DAILY_VISITORS_LAYOUT
    )
    sketch_table.append(
        audiences.build_daily_sketches(Snapshot(spark, data_dir).silver)
    )
    return audiences.estimate_visitors_by_period(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of traffic sources."""
    return audiences.estimate_audience_overlap(Snapshot(spark, data_dir).silver)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of order amounts per month."""
    return distributions.estimate_order_value_quantiles(
        orders(Snapshot(spark, data_dir).silver)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent visitors, URLs and referers in raw traffic."""
    bronze = Snapshot(spark, data_dir).bronze
    return distributions.find_heavy_hitters(bronze, ["user_id", "url", "referer"])


def approx_resent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of loaded page-view ids and check pending landing files against it."""
    snapshot = Snapshot(spark, data_dir)
    id_filter = LoadedIdFilter(new_scratch_folder(spark, "loaded_ids"))
    id_filter.rebuild(snapshot.silver)
    return id_filter.screen(conform(snapshot.landing_hits, "file_name"))
