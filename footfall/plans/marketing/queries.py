"""Campaign, audience and order reports that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.measures import is_ad_entry, has_order_amount, is_search_entry
from footfall.operators.dedup import current_hits, filter_current_hits
from footfall.plans.marketing import attribution, audience, campaigns, orders
from footfall.sources.snapshot import Snapshot


def top_campaigns_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by revenue for each week."""
    return campaigns.rank_weekly_campaigns(
        current_hits(Snapshot(spark, data_dir).silver)
    )


def goal_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate per campaign and goal."""
    return campaigns.goal_conversions(current_hits(Snapshot(spark, data_dir).silver))


def ad_content_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad variant's bounce rate with the other variants in its campaign."""
    silver = Snapshot(spark, data_dir).silver
    return campaigns.ad_content_test(filter_current_hits(silver, is_ad_entry()))


def campaign_robot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of robots in each campaign's raw traffic."""
    return campaigns.robot_share(Snapshot(spark, data_dir).bronze)


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitors and bounces for each term in search phrases and paid keywords."""
    silver = Snapshot(spark, data_dir).silver
    return campaigns.search_terms(filter_current_hits(silver, is_search_entry()))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and revenue by region, OS, browser, device, screen and traffic source."""
    return audience.aggregate_by_segment(current_hits(Snapshot(spark, data_dir).silver))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top twenty external referrer domains by visitor count."""
    return audience.top_referrers(Snapshot(spark, data_dir).silver)


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active visitors and new visitors per site."""
    return audience.rolling_visitors(Snapshot(spark, data_dir).silver)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of new visitors by first-touch source."""
    return audience.cohort_retention(Snapshot(spark, data_dir).silver)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a source's visitor count spikes or drops sharply."""
    return audience.traffic_anomalies(Snapshot(spark, data_dir).silver)


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, including how much the mart overstates its revenue."""
    return orders.build_order_ledger(
        filter_current_hits(Snapshot(spark, data_dir).silver, has_order_amount())
    )


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from first visit to first order by first-touch source."""
    return orders.compute_conversion_lag(Snapshot(spark, data_dir).silver)


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return orders.compute_rfm_scores(orders.orders(Snapshot(spark, data_dir).silver))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last tagged touch in a 30-day lookback window."""
    silver = Snapshot(spark, data_dir).silver
    return attribution.attribute_last_touch(
        orders.orders(silver), attribution.touches(silver)
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit orders and revenue to campaigns evenly across tagged touches in a 30-day lookback."""
    silver = Snapshot(spark, data_dir).silver
    return attribution.attribute_linear(
        orders.orders(silver), attribution.touches(silver)
    )


def campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad spend with last-touch revenue per campaign and day."""
    attributed_orders = last_touch_attribution(spark, data_dir)
    return attribution.return_on_spend(
        attributed_orders, Snapshot(spark, data_dir).ad_spend
    )
