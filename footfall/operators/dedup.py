"""Deduplication of hit versions and duplicate hits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from footfall.operators.groups import look_up
from footfall.schemas import SILVER, VIEW_KEY
from footfall.sources.scratch import materialize


def _columns_through(last_column: str) -> list[str]:
    return SILVER.names[: SILVER.names.index(last_column) + 1]


# Sort order that selects the latest version of a view. Ties are broken by the remaining columns in
# schema order, descending.
VERSION_ORDER = ("_processed_time", *SILVER.names)
# Sort order that selects the latest view per page-view id. Two views always differ in a column up
# to and including url, so later columns never break a tie and can be pruned from the shuffle.
WATCH_ID_ORDER = ("event_time", "_processed_time", *_columns_through("url"))
# Key shared by all versions of a view. A row is current if both this key and its page-view id are
# unique.
USER_TIME_KEY = ("user_id", "event_time")


def row_number_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    """Build ``row_number()`` SQL, partitioned by ``keys`` and sorted by ``order`` descending."""
    partition_by = ", ".join(f"`{name}`" for name in keys)
    order_by = ", ".join(
        f"`{name}` DESC" for name in dict.fromkeys(order) if name not in keys
    )
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by the ``order`` columns descending.

    Spark applies this form of top-1 both before and after the shuffle, so even a hot key shuffles
    only one row per input partition.
    """
    ranked = df.selectExpr("*", f"{row_number_sql(keys, order)} AS _place")
    return ranked.filter("_place = 1").drop("_place")


def replace_versions(
    silver: DataFrame, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Keep the latest version of each view, even if its page-view id has changed."""
    return get_latest_per_key(silver, VIEW_KEY, order)


def current_hits(silver: DataFrame, through: str = SILVER.names[-1]) -> DataFrame:
    """Deduplicate hits to the latest version per view, then to the latest view per page-view id.

    Neither step is bounded in time, and rows dropped by the first are excluded from the second.
    Ties are broken in schema order, which prevents automatic column pruning. Pass ``through`` to
    return only the columns up to and including that one; the rest are neither read nor shuffled.
    """
    output_columns = _columns_through(through)
    version_order, watch_id_order = (
        [
            name
            for name in order
            if name in (*output_columns, "event_time", "_processed_time")
        ]
        for order in (VERSION_ORDER, WATCH_ID_ORDER)
    )
    views = replace_versions(silver, [*version_order, "watch_id"])
    return get_latest_per_key(views, ["watch_id"], watch_id_order).selectExpr(
        output_columns
    )


def filter_current_hits(silver: DataFrame, condition: Column) -> DataFrame:
    """Return the current hits matching a selective condition, without a full deduplication.

    Filtering first would retain hits superseded by a non-matching row. Instead, find the ids of the
    matching rows, then all views with those ids, and deduplicate every version of those views.
    The lookups shuffle three numeric values per row.
    """
    join_keys = ["user_id", "event_time"]
    watch_ids = materialize(silver.filter(condition).select("watch_id").distinct())
    candidates = materialize(
        look_up(silver, watch_ids, ["watch_id"]).select(join_keys).distinct()
    )
    return current_hits(look_up(silver, candidates, join_keys)).filter(condition)


def deduplicate_views(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct combinations of visitor, time, URL and any extra columns."""
    return silver.select(*VIEW_KEY, *extra_columns).distinct()
