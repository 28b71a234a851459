"""Shared definitions of reporting metrics such as bounces, orders and visitors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.numbers import round_even
from footfall.schemas import INTERNAL_CLICK, NO_ORDER_IDS, REVENUE


def is_bounce() -> Column:
    """Return whether the hit is a bounce."""
    return F.col("is_not_bounce") == 0


def is_entry() -> Column:
    """Return whether the hit is an entry from outside the site rather than an internal click."""
    return F.col("trafic_source_id") != INTERNAL_CLICK


def is_tagged_entry() -> Column:
    """Return whether the hit is an entry attributable to a UTM source."""
    return is_entry() & (F.col("utm_source") != "")


def is_ad_entry() -> Column:
    """Return whether the hit is an entry tagged with both a campaign and an ad."""
    return is_entry() & (F.col("utm_campaign") != "") & (F.col("utm_content") != "")


def is_search_entry() -> Column:
    """Return whether the hit is an entry with a search phrase or a paid keyword."""
    return is_entry() & ((F.col("search_phrase") != "") | (F.col("utm_term") != ""))


def has_order_id() -> Column:
    """Return whether the hit has a non-placeholder order id."""
    return ~F.col("param_order_id").isin(*NO_ORDER_IDS)


def has_order_amount() -> Column:
    """Return whether the hit has a positive order amount."""
    return F.col("param_price") > 0


def reaches(goal_id: int) -> Column:
    """Return whether the hit reached the given goal; never null."""
    return F.coalesce(F.array_contains("goals_reached", goal_id), F.lit(False))


def unique_users() -> Column:
    """Return the exact count of distinct visitors."""
    return F.count_distinct("user_id")


def total_views() -> Column:
    """Count all hits."""
    return F.count("*")


def count_bounces() -> Column:
    """Count the hits that bounced."""
    return F.count_if(is_bounce())


def total_revenue(condition: Column | None = None) -> Column:
    """Sum order amounts over hits, or return 0 if none. An order on two hits counts twice."""
    price = (
        F.col("param_price")
        if condition is None
        else F.when(condition, F.col("param_price"))
    )
    return F.coalesce(F.sum(price), F.lit(0)).cast(REVENUE)


def total_orders(exclude_placeholders: bool = False) -> Column:
    """Count distinct order ids, including the two "no order" placeholders by default."""
    order_id = F.col("param_order_id")
    return F.count_distinct(
        F.when(has_order_id(), order_id) if exclude_placeholders else order_id
    )


def bounce_rate() -> Column:
    """Return the percentage of hits that bounced, rounded to two decimal places."""
    return round_even(count_bounces() / total_views() * 100)
