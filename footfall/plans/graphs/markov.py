"""Markov chain attribution of conversions to traffic sources.

All removal effects are derived from the expected number of visits to each state, so the chain is
solved once instead of once per removed source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import has_order_amount, is_tagged_entry
from footfall.functions.times import shift_time
from footfall.operators.groups import look_up, union_all
from footfall.operators.ordered import rank_by_count, with_neighbours
from footfall.operators.walks import TILE_SIZE, sum_walk_weights
from footfall.sources.scratch import materialize, materialize_steps

START = "start"
BUY = "buy"
LOST = "lost"
SOURCE_PREFIX = "source:"
# Differences below this fraction of the conversion probability are treated as rounding error.
_EPSILON = 1e-12


def count_transitions(silver: DataFrame) -> DataFrame:
    """Count state transitions across all visitor journeys.

    A journey begins at ``START``, passes through the visitor's tagged entries up to their first
    purchase, and ends at ``BUY`` or ``LOST``.
    """
    event_time = F.col("event_time")
    visitors = materialize(
        silver.groupBy("user_id").agg(
            F.min(F.when(has_order_amount(), event_time)).alias("bought_at"),
            shift_time(F.max(event_time), seconds=1).alias("ends_at"),
        )
    )
    touches = (
        silver.filter(is_tagged_entry())
        .select(
            "user_id",
            event_time,
            F.concat(F.lit(SOURCE_PREFIX), "utm_source").alias("target"),
        )
        .distinct()
        .join(visitors.dropna(subset="bought_at"), "user_id", "left")
        .filter("bought_at IS NULL OR event_time <= bought_at")
    )
    outcome = F.when(F.col("bought_at").isNull(), LOST).otherwise(BUY)
    end_states = visitors.withColumns(
        {"event_time": F.col("ends_at"), "target": outcome}
    )
    steps = with_neighbours(
        union_all(touches, end_states), "user_id", "event_time", "target", "target"
    )
    return steps.groupBy(
        F.coalesce("previous", F.lit(START)).alias("source"), "target"
    ).count()


def compute_removal_effects(
    transitions: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute conversion probability with and without each source from transition counts."""
    visits = materialize_steps(
        transitions.sparkSession,
        lambda: _compute_expected_visits(transitions, tile_size),
    )
    conversion = F.col("conversion")
    # Removing a source subtracts the probability of reaching it and then converting.
    remaining = conversion - F.col("from_start") / F.col("from_itself") * F.col(
        "to_buy"
    )
    conversion_without = F.when(remaining > _EPSILON * conversion, remaining).otherwise(
        0.0
    )
    return (
        visits.filter(F.col("state") != START)
        .withColumn(
            "conversion",
            visits.filter(F.col("state") == START).select("to_buy").scalar(),
        )
        .select(
            F.substr("state", F.lit(len(SOURCE_PREFIX) + 1)).alias("utm_source"),
            conversion,
            conversion_without.alias("conversion_without"),
            (1 - F.try_divide(conversion_without, conversion)).alias("removal_effect"),
        )
    )


def _compute_expected_visits(transitions: DataFrame, tile_size: int) -> DataFrame:
    """Compute expected visits and conversion probability for each ``state``.

    ``from_start`` and ``from_itself`` hold the expected visits, and ``to_buy`` the probability.
    Self-loops are dropped because they never affect absorption probabilities.
    """
    transitions = materialize(transitions.filter("source <> target"))
    totals = transitions.groupBy(F.col("source").alias("state")).agg(
        F.sum("count").alias("total")
    )
    states = union_all(
        totals, transitions.sparkSession.range(1).select(F.lit(BUY).alias("state"))
    )
    # START is node 0 and BUY is node 1. Other states are numbered by descending traffic.
    state = F.col("state")
    traffic = (
        F.when(state == START, 2**52)
        .when(state == BUY, 2**51)
        .otherwise(F.col("total"))
    )
    states = states.withColumns({"chain": F.lit(True), "traffic": traffic})
    states = rank_by_count(states, "chain", "traffic", "state")
    states = materialize(states.selectExpr("state", "rank - 1 AS node", "total"))
    edges = look_up(transitions, states.toDF("source", "tail", "total"), ["source"])
    edges = look_up(
        edges, states.selectExpr("state AS target", "node AS head"), ["target"]
    )
    edges = edges.selectExpr(
        "tail AS source", "head AS target", "count / total AS weight"
    )

    walks = materialize(sum_walk_weights(edges, states.count(), tile_size))
    contributions = union_all(
        states.selectExpr(
            "state", "node", "0D AS from_start", "1D AS from_itself", "0D AS to_buy"
        ),
        walks.filter("source = 0").selectExpr("target AS node", "weight AS from_start"),
        walks.filter("source = target").selectExpr(
            "target AS node", "weight AS from_itself"
        ),
        walks.filter("target = 1").selectExpr(
            "source AS node", "least(weight, 1D) AS to_buy"
        ),
    )
    sums = [F.sum(name).alias(name) for name in ("from_start", "from_itself", "to_buy")]
    return (
        contributions.groupBy("node")
        .agg(F.max(state).alias("state"), *sums)
        .filter(state != BUY)
    )
