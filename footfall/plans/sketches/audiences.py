"""Approximate distinct visitor counts using sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.times import week_start
from footfall.operators.groups import unpivot_values
from footfall.sources.scratch import materialize
from footfall.sources.tables import TableLayout

# HyperLogLog with 2^14 registers: at most 16 KB, standard error 0.8%.
HLL_LOG_SIZE = 14
# Theta sketches of 2^15 hashes: exact up to that many visitors, standard error 0.55% beyond.
THETA_LOG_SIZE = 15
_SOURCES_PER_TILE = 16

DAILY_VISITORS_LAYOUT = TableLayout(
    StructType()
    .add("utm_source", "string")
    .add("event_date", "date")
    .add("sketch", "binary"),
    split_by="event_date",
    sort_by=("event_date", "utm_source"),
)


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of visitors per source and day.

    Sketches for the same day are mergeable, so later loads can simply append theirs to a table.
    """
    sketch = F.hll_sketch_agg("user_id", HLL_LOG_SIZE)
    return silver.groupBy("utm_source", "event_date").agg(sketch.alias("sketch"))


def estimate_visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per source by day, week and month, using only daily sketches."""
    day = F.col("event_date")
    periods = {"day": day, "week": week_start(day), "month": F.trunc(day, "month")}
    return (
        sketches.select("*", unpivot_values(periods, "grain", "period_start"))
        .groupBy("utm_source", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"))
    )


def estimate_audience_overlap(silver: DataFrame) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of sources.

    The self-join uses only one sketch per source. The matrix of pairs is split into bounded-size
    tiles, which an equi-join computes in parallel.
    """
    sketches = materialize(
        silver.filter("utm_source <> ''")
        .groupBy("utm_source")
        .agg(F.theta_sketch_agg("user_id", THETA_LOG_SIZE).alias("sketch"))
    )
    num_buckets = sketches.count() // _SOURCES_PER_TILE + 1
    replicated = sketches.select(
        "*",
        F.pmod(F.hash("utm_source"), F.lit(num_buckets)),
        F.explode(F.lit(list(range(num_buckets)))),
    )
    left = replicated.toDF("source_a", "a", "tile_row", "tile_column")
    right = replicated.toDF("source_b", "b", "tile_column", "tile_row")
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LOG_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        # Prevent a broadcast join: Spark's size estimate ignores the rows added by explode.
        left.join(right.hint("merge"), ["tile_row", "tile_column"])
        .filter("source_a < source_b")
        .select(
            "source_a",
            "source_b",
            union_size.alias("either_visitors"),
            intersection_size.alias("shared"),
        )
        .withColumn("shared_visitors", F.least("shared", "either_visitors"))
        .drop("shared")
    )
