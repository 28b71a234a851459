"""Time-windowed analyses: the purchase funnel and page-view burst detection.

Both aggregate to one row per visitor and second, then process blocks of time, so the rows a task
handles for one visitor are bounded by the number of seconds in a block.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import reaches
from footfall.functions.times import DAY, HOUR, MINUTE
from footfall.operators.ordered import BLOCK_COLUMN, assign_overlapping_blocks
from footfall.schemas import CART_GOAL, CHECKOUT_GOAL, PURCHASE_GOAL

_FUNNEL_STEPS = {
    "carted": CART_GOAL,
    "checked_out": CHECKOUT_GOAL,
    "purchased": PURCHASE_GOAL,
}


def goal_funnel(silver: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Count visitors per site who go from cart to checkout to purchase within ``window_seconds``.

    Of the attempts that have reached a step, the most recently started has the most time left, so
    each step needs only the running maximum of the previous step's start times.
    """
    visitor_keys = ["url_domain", "user_id"]
    second = F.col("second")
    has_goal = F.arrays_overlap("goals_reached", F.lit(list(_FUNNEL_STEPS.values())))
    # Hits without a funnel goal only affect the visitor count, so collapse them to one row per visitor.
    goals_per_second = silver.groupBy(
        *visitor_keys,
        F.when(has_goal, F.unix_seconds("event_time")).otherwise(0).alias("second")
    ).agg(
        *[F.bool_or(reaches(goal)).alias(step) for step, goal in _FUNNEL_STEPS.items()]
    )

    attempts = assign_overlapping_blocks(
        goals_per_second, "second", DAY, window_seconds
    )
    running_window = Window.partitionBy(*visitor_keys, BLOCK_COLUMN).orderBy(second)
    start_time = second
    for step in _FUNNEL_STEPS:
        reached_in_window = F.col(step) & (second - start_time <= window_seconds)
        attempts = attempts.withColumn(step, F.when(reached_in_window, start_time))
        start_time = F.max(step).over(running_window)
    return (
        attempts.groupBy(visitor_keys)
        .agg(*[F.max(step).alias(step) for step in _FUNNEL_STEPS])
        .groupBy("url_domain")
        .agg(
            F.count("*").alias("visitors"),
            *[F.count(step).alias(step) for step in _FUNNEL_STEPS]
        )
    )


def burst_visitors(
    views: DataFrame, window_seconds: int = MINUTE, min_views: int = 10
) -> DataFrame:
    """Find visitors with at least ``min_views`` views in any sliding window of ``window_seconds``."""
    view_counts = views.groupBy(
        "user_id", F.unix_seconds("event_time").alias("second")
    ).count()
    sliding_window = (
        Window.partitionBy("user_id", BLOCK_COLUMN)
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    burst_size, count = F.col("burst"), F.col("count")
    return (
        assign_overlapping_blocks(view_counts, "second", HOUR, window_seconds - 1)
        .withColumn("burst", F.sum(count).over(sliding_window))
        .filter("NOT is_copy")
        .groupBy("user_id")
        .agg(
            F.max(burst_size).alias("peak_views"),
            F.timestamp_seconds(F.min(F.struct(-burst_size, "second"))["second"]).alias(
                "peak_at"
            ),
            F.sum(F.when(burst_size >= min_views, count)).alias("fast_views"),
            F.sum(count).alias("total_views"),
        )
        .filter(F.col("peak_views") >= min_views)
    )
