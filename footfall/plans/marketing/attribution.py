"""Last-touch and linear attribution of orders to preceding tagged entries (touches).

Both models use running aggregates over each buyer's timeline. Joining every order to every touch
would be quadratic for a shared cookie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import is_tagged_entry
from footfall.functions.text import normalize_text
from footfall.functions.times import DAY, HOUR, event_day
from footfall.operators.groups import unpivot_values, union_all
from footfall.operators.ordered import as_of_join, running_aggregate
from footfall.plans.marketing.campaigns import CAMPAIGN_KEY
from footfall.schemas import REVENUE
from footfall.sources.scratch import materialize

LOOKBACK = 30 * DAY
_BLOCK_SECONDS = 6 * HOUR
# Credit is added and later subtracted in a running sum. Decimals cancel exactly; doubles would not.
_CREDIT_TYPES = {
    "credited_orders": "decimal(38,24)",
    "credited_revenue": "decimal(38,16)",
}


def touches(silver: DataFrame) -> DataFrame:
    """Return each visitor's distinct tagged entries."""
    return (
        silver.filter(is_tagged_entry())
        .select("user_id", "event_time", *CAMPAIGN_KEY)
        .distinct()
    )


def attribute_last_touch(
    orders: DataFrame, all_touches: DataFrame, lookback: int = LOOKBACK
) -> DataFrame:
    """Join each order to the buyer's latest touch in the preceding ``lookback`` seconds, if any."""
    candidates = all_touches.withColumnRenamed("event_time", "touched_at")
    time_cols = ("ordered_at", "touched_at")
    matched = as_of_join(
        orders, candidates, ["user_id"], time_cols, (0, lookback), _BLOCK_SECONDS
    )
    return matched.select(*orders.columns, "match.*")


def return_on_spend(attributed_orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute return on ad spend per day and campaign from ``attribute_last_touch`` output.

    An order counts on the day of its touch, when the spend was incurred. Unattributed orders count
    on their order date, under empty UTM tags. Spend tags are normalized the same way as hit tags.
    """
    day = event_day(F.coalesce("touched_at", "ordered_at")).alias("event_date")
    spend_lines = spend.select(
        "event_date", *[normalize_text(t).alias(t) for t in CAMPAIGN_KEY], "cost"
    )
    cost, revenue = (
        F.coalesce(F.sum(name), F.lit(0)).cast(REVENUE) for name in ("cost", "amount")
    )
    return (
        union_all(spend_lines, attributed_orders.select(day, *CAMPAIGN_KEY, "amount"))
        .fillna("", list(CAMPAIGN_KEY))
        .groupBy("event_date", *CAMPAIGN_KEY)
        .agg(
            cost.alias("cost"),
            F.count("amount").alias("order_count"),
            revenue.alias("revenue"),
            F.when(cost > 0, revenue.cast("double") / cost).alias("return_on_spend"),
        )
    )


def attribute_linear(
    orders: DataFrame, all_touches: DataFrame, lookback: int = LOOKBACK
) -> DataFrame:
    """Attribute orders and revenue to campaigns, splitting each order equally across its touches.

    An order's per-touch credit is added at the start of its lookback window and subtracted just
    after the end, so the running sum at a touch is that touch's total credit. Orders without
    touches are attributed to the campaign with empty UTM tags.
    """
    timeline = all_touches.withColumn("second", F.unix_seconds("event_time")).drop(
        "event_time"
    )
    ordered_at = F.unix_seconds("ordered_at")
    windows = orders.withColumns({"opens": ordered_at - lookback, "closes": ordered_at})
    touch_counts = materialize(_with_touch_count(windows, timeline))

    credit_exprs = {
        "credited_orders": F.lit(1.0),
        "credited_revenue": F.col("amount").cast("double"),
    }
    deltas = _explode_window_boundaries(
        touch_counts.filter("touches > 0"), F.col("opens"), F.col("closes") + 1
    )
    for name, value in credit_exprs.items():
        share = F.col("sign") * value / F.col("touches")
        deltas = deltas.withColumn(name, share.cast(_CREDIT_TYPES[name]))
    events = union_all(timeline, deltas.select("user_id", "second", *credit_exprs))
    running_credit = running_aggregate(
        events, ["user_id"], "second", _BLOCK_SECONDS, F.sum, list(credit_exprs)
    )

    unattributed = touch_counts.filter("touches = 0").withColumns(
        credit_exprs | dict.fromkeys(CAMPAIGN_KEY, F.lit(""))
    )
    return (
        union_all(
            running_credit.filter("utm_source IS NOT NULL AND credited_orders > 0"),
            unattributed,
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(*[F.sum(name).alias(name) for name in credit_exprs])
    )


def _with_touch_count(windows: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add each window's touch count: the running count at its end minus that before its start."""
    boundaries = _explode_window_boundaries(
        windows, F.col("closes"), F.col("opens") - 1
    )
    events = union_all(
        boundaries, timeline.select("user_id", "second", F.lit(1).alias("touches"))
    )
    return (
        running_aggregate(
            events, ["user_id"], "second", _BLOCK_SECONDS, F.sum, ["touches"]
        )
        .filter("sign IS NOT NULL")
        .groupBy(windows.columns)
        .agg(
            F.coalesce(F.sum(F.col("sign") * F.col("touches")), F.lit(0)).alias(
                "touches"
            )
        )
    )


def _explode_window_boundaries(
    df: DataFrame, add_at: Column, subtract_at: Column
) -> DataFrame:
    """Emit each row twice, with (``sign``, ``second``) of (1, add_at) and (-1, subtract_at)."""
    return df.select(
        "*", unpivot_values({1: add_at, -1: subtract_at}, "sign", "second")
    )
