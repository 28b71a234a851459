"""Daily view forecasts per site, using a recent level and multiplicative weekday seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.dedup import deduplicate_views

# Exponential decay half-lives: four weeks for the level and one year for weekday seasonality.
LEVEL_HALF_LIFE_DAYS = 28
PATTERN_HALF_LIFE_DAYS = 364
# Prior weight, in views, for shrinking a site's weekday seasonality towards that of all sites.
POOLED_VIEWS = 50_000


def count_daily_views(silver: DataFrame) -> DataFrame:
    """Count distinct ``views`` per site and day."""
    grouped = deduplicate_views(silver, "url_domain", "event_date").groupBy(
        "url_domain", "event_date"
    )
    return grouped.agg(F.count("*").alias("views"))


def forecast_daily_views(
    daily_views: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Compute daily ``forecast_views`` from ``start_date`` for each site with earlier views.

    The level is a weighted mean over whole weeks to avoid weekday bias, and days without views
    count as 0. All history is used except weeks in which no site had any traffic.
    """
    days_ago = F.datediff(F.lit(start_date), "event_date")
    history = daily_views.filter(days_ago > 0).select(
        "url_domain",
        F.pmod(-days_ago, F.lit(7)).alias("weekday"),
        F.floor((days_ago - 1) / 7).alias("weeks_ago"),
        "views",
    )
    level_weight, seasonal_weight = (
        F.pow(0.5 ** (7 / half_life), "weeks_ago")
        for half_life in (LEVEL_HALF_LIFE_DAYS, PATTERN_HALF_LIFE_DAYS)
    )
    decayed_views = F.col("views") * seasonal_weight
    by_weekday = F.array(
        [F.sum(decayed_views * (F.col("weekday") == n).cast("int")) for n in range(7)]
    )
    pooled_by_weekday, total_weight = history.agg(
        by_weekday, F.sum_distinct(level_weight)
    ).first()
    smoothed = [(views or 0) + 1 for views in pooled_by_weekday]
    pooled_shares = F.lit([views / sum(smoothed) for views in smoothed])

    site_stats = history.groupBy("url_domain").agg(
        (F.sum(F.col("views") * level_weight) / (total_weight or 1)).alias(
            "weekly_level"
        ),
        by_weekday.alias("by_weekday"),
        F.sum(decayed_views).alias("views"),
    )
    weekday = F.col("days_ahead") % 7
    weekday_share = (
        F.col("by_weekday")[weekday] + POOLED_VIEWS * pooled_shares[weekday]
    ) / (F.col("views") + POOLED_VIEWS)
    return site_stats.withColumn(
        "days_ahead", F.explode(F.lit(list(range(horizon_days))))
    ).select(
        "url_domain",
        F.date_add(F.lit(start_date), "days_ahead").alias("event_date"),
        (F.col("weekly_level") * weekday_share).alias("forecast_views"),
    )
