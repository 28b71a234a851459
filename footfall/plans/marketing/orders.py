"""Order deduplication, conversion lag and RFM scoring of buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.times import DAY, HOUR, seconds_between
from footfall.operators.dedup import get_latest_per_key
from footfall.operators.groups import value_counts
from footfall.operators.ordered import running_aggregate
from footfall.schemas import REVENUE
from footfall.sources.scratch import materialize

NUM_RFM_GRADES = 5
# Scored values have two decimal places, so each block holds at most 100,000 distinct values.
_VALUE_BLOCK_WIDTH = 1_000


def paid_hits(hits: DataFrame) -> DataFrame:
    """Filter to hits that have both an order ID and an order amount."""
    return hits.filter(measures.has_order_amount() & measures.has_order_id())


def orders(silver: DataFrame) -> DataFrame:
    """Return each order's time, buyer and amount from the latest version of its first paid hit."""
    order_hits = paid_hits(silver).withColumn("earliness", -F.unix_micros("event_time"))
    sort_cols = ["earliness", "_processed_time", "user_id", "param_price"]
    return get_latest_per_key(order_hits, ["param_order_id"], sort_cols).selectExpr(
        "param_order_id", "event_time AS ordered_at", "user_id", "param_price AS amount"
    )


def build_order_ledger(hits: DataFrame) -> DataFrame:
    """Return one row per order, including how much the mart overstates its revenue."""
    first_hit = F.struct(
        F.col("event_time").alias("ordered_at"),
        "watch_id",
        "user_id",
        "utm_source",
        "utm_campaign",
        F.col("param_price").alias("amount"),
    )
    return (
        paid_hits(hits)
        .groupBy("param_order_id")
        .agg(
            F.min(first_hit).alias("first"),
            F.count("*").alias("paid_hits"),
            measures.total_revenue().alias("booked_revenue"),
        )
        .select("param_order_id", "first.*", "paid_hits", "booked_revenue")
        .drop("watch_id")
        .withColumn(
            "overstated", (F.col("booked_revenue") - F.col("amount")).cast(REVENUE)
        )
    )


def compute_conversion_lag(silver: DataFrame) -> DataFrame:
    """Compute buyer counts and time to first purchase per first-touch source.

    This shows how long to wait before evaluating a campaign's conversions.
    """
    first_order_time = F.min(
        F.when(
            measures.has_order_amount() & measures.has_order_id(), F.col("event_time")
        )
    )
    visitors = silver.groupBy("user_id").agg(
        F.min(F.struct("event_time", "utm_source"))["utm_source"].alias("first_source"),
        seconds_between(F.min("event_time"), first_order_time).alias("delay"),
    )
    lag_limits = {"within_hour": HOUR, "within_day": DAY, "within_week": 7 * DAY}
    return visitors.groupBy("first_source").agg(
        F.count("*").alias("visitors"),
        F.count("delay").alias("buyers"),
        *[
            F.count_if(F.col("delay") <= limit).alias(name)
            for name, limit in lag_limits.items()
        ],
        (F.avg("delay") / DAY).alias("mean_days"),
    )


def compute_rfm_scores(all_orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and monetary value.

    To avoid a global sort of buyers, the quintile upper bounds are derived from a cumulative count
    over the distinct values. Each buyer is then compared with those thresholds.
    """
    buyers = materialize(
        all_orders.groupBy("user_id").agg(
            F.max("ordered_at").alias("last_order_at"),
            F.count("*").alias("order_count"),
            F.sum("amount").cast(REVENUE).alias("spent"),
        )
    )
    metrics = {
        "recency_score": F.unix_seconds("last_order_at").cast(REVENUE),
        "frequency_score": F.col("order_count").cast(REVENUE),
        "spending_score": F.col("spent"),
    }
    buyer_count = buyers.count()
    cumulative_counts = running_aggregate(
        value_counts(buyers, metrics),
        ["column_name"],
        "value",
        _VALUE_BLOCK_WIDTH,
        F.sum,
        ["count"],
    )
    upper_bounds = [
        F.min(
            F.when(
                F.col("count") * NUM_RFM_GRADES >= grade * buyer_count, F.col("value")
            )
        )
        for grade in range(1, NUM_RFM_GRADES)
    ]
    bounds_by_metric = dict(
        cumulative_counts.groupBy("column_name").agg(F.array(upper_bounds)).collect()
    )
    return buyers.withColumns(
        {
            name: sum(
                (
                    (value > bound).cast("int")
                    for bound in bounds_by_metric.get(name, [])
                ),
                F.lit(1),
            )
            for name, value in metrics.items()
        }
    )
