"""Ordered per-key computations that stay parallel under heavy key skew.

A plain window shuffles all rows of a key to one task. These operators split each key's rows into
blocks along the sort order, process the blocks in parallel, and send only each block's aggregate
or boundary rows to the task that handles the whole key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, time_slot

BLOCK_COLUMN = "_block"
_RANK_SHARDS = 256


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_width: int,
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
) -> DataFrame:
    """Replace ``columns`` with their running ``F.sum`` or ``F.max`` over a numeric ``order_col``.

    Each result covers all rows of the key up to the current ``order_col`` value, including ties.
    The aggregate of a key's preceding blocks is carried into each block as one extra row.
    """
    blocks = df.withColumn(BLOCK_COLUMN, F.floor(F.col(order_col) / block_width))
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(*[agg_func(name).alias(name) for name in columns])
        .withColumns({name: agg_func(name).over(prefix_window) for name in columns})
        .dropna(how="all", subset=list(columns))
    )
    running_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        blocks.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in columns})
        .filter(F.col(order_col).isNotNull())
        .drop(BLOCK_COLUMN)
    )


def assign_overlapping_blocks(
    df: DataFrame, order_col: str, block_width: int, back: int, ahead: int = 0
) -> DataFrame:
    """Assign each row to a block, replicating rows near a boundary into the adjacent block.

    A window partitioned by ``BLOCK_COLUMN`` then includes all rows up to ``back`` before and
    ``ahead`` after any row of the block. Replicated rows are flagged by ``is_copy``.
    """
    first, primary, last = (
        F.floor((F.col(order_col) + offset) / block_width)
        for offset in (-ahead, 0, back)
    )
    blocks = df.withColumn(BLOCK_COLUMN, F.explode(F.sequence(first, last)))
    return blocks.withColumn("is_copy", F.col(BLOCK_COLUMN) != primary)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    gap_bounds: tuple[int, int],
    block_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Match each left row to the latest right row with the same key within ``gap_bounds``.

    ``time_cols`` names each side's timestamp column. ``gap_bounds`` is the inclusive minimum and
    maximum number of seconds by which the right row precedes the left. The ``match`` struct holds
    the right row's timestamp and other columns, which also break ties in descending order; it is
    null for unmatched rows. No candidate row pairs are generated.
    """
    (left_time, right_time), (min_gap, max_gap) = time_cols, gap_bounds
    payload = [name for name in right.columns if name not in (*keys, right_time)]
    probes = left.withColumn("_second", F.unix_seconds(left_time) - min_gap)
    candidates = right.select(
        *keys,
        F.unix_seconds(right_time).alias("_second"),
        F.struct(right_time, *payload).alias("match"),
    )
    combined = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    if max_gap <= block_seconds:
        running_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy("_second")
        matched = (
            assign_overlapping_blocks(combined, "_second", block_seconds, max_gap)
            .withColumn("match", F.max("match").over(running_window))
            .filter("NOT is_copy")
        )
    else:
        matched = running_aggregate(
            combined, keys, "_second", block_seconds, F.max, ["match"]
        )
    match_age = F.unix_seconds(left_time) - F.unix_seconds(F.col("match")[right_time])
    return matched.filter("_is_probe").select(
        *left.columns, F.when(match_age <= max_gap, F.col("match")).alias("match")
    )


def with_neighbours(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    value_col: str,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Add ``previous`` and ``next``: the time-ordered lag and lead of a non-null column per key.

    Most rows have both neighbours in their own block. Only the first and last row of each block go
    through a window over the whole key, which fills in their missing neighbour.
    """
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(time_col, tiebreak_col)
    is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
    boundary_window = Window.partitionBy(key, "_inner_block").orderBy(
        time_col, tiebreak_col
    )
    return (
        df.withColumn(BLOCK_COLUMN, time_slot(time_col, block_seconds))
        .withColumn("previous", F.lag(value_col).over(block_window))
        .withColumn("next", F.lead(value_col).over(block_window))
        .withColumn("_inner_block", F.when(is_interior, F.col(BLOCK_COLUMN)))
        .withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag(value_col).over(boundary_window)
                ),
                "next": F.coalesce("next", F.lead(value_col).over(boundary_window)),
            }
        )
        .drop(BLOCK_COLUMN, "_inner_block")
    )


def rank_by_count(df: DataFrame, key: str, count_col: str, item_col: str) -> DataFrame:
    """Add a 1-based ``rank`` per key by descending count, with ties in deterministic hash order."""
    shard = F.pmod(F.xxhash64(item_col), F.lit(_RANK_SHARDS))
    sharded = df.withColumns(
        {"_position": shard - F.col(count_col) * _RANK_SHARDS, "rank": F.lit(1)}
    )
    running_counts = running_aggregate(sharded, [key], "_position", 1, F.sum, ["rank"])
    reverse_rank = F.row_number().over(
        Window.partitionBy(key, "_position").orderBy(F.desc(item_col))
    )
    return running_counts.withColumn("rank", F.col("rank") - reverse_rank + 1).drop(
        "_position"
    )
