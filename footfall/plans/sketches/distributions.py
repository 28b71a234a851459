"""Approximate quantiles and heavy hitters using sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import event_day, month_key
from footfall.operators.groups import unpivot_values
from footfall.schemas import PRICE

# A KLL sketch of this size has a rank error of about 0.1%.
KLL_SIZE = 2_048
# Pre-merge the per-partition sketches in this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate monthly order amount quantiles, using integer cents to avoid precision loss."""
    monthly_sketches = orders.groupBy(
        month_key(event_day("ordered_at")).alias("order_month")
    ).agg(
        F.count("*").alias("order_count"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("bigint"), KLL_SIZE).alias(
            "sketch"
        ),
    )
    quantiles = {
        pct: F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100))
        for pct in percentiles
    }
    return monthly_sketches.select(
        "*", unpivot_values(quantiles, "pct", "cents")
    ).select(
        "order_month",
        "pct",
        "order_count",
        (F.col("cents").cast("decimal(20,0)") / 100).cast(PRICE).alias("amount"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find each column's values that occur in at least ``min_share`` of rows, with estimated counts.

    All such values are reported, and none below half that share. A frequent-items sketch tracking
    k values has a count error under 3.5 / k of all rows, here under an eighth of ``min_share``.
    """
    max_tracked = round(28 / min_share)
    k = round(2 / min_share)
    items = {name: F.col(name).cast("string") for name in columns}
    sketch = F.expr(f"approx_top_k_accumulate(item, {max_tracked})")
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        df.select(unpivot_values(items, "column_name", "item"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(F.count("*").alias("all_rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("all_rows").alias("all_rows"), top_items.alias("top"))
        .select("column_name", "all_rows", F.inline("top"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("all_rows"))
        .select("column_name", "item", F.col("count").alias("estimated_rows"))
    )
