"""Visitor identity resolution and referral chain tracing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import has_order_id
from footfall.operators.dedup import replace_versions
from footfall.operators.graphs import connected_components, find_roots
from footfall.operators.groups import look_up, union_all, with_group_totals
from footfall.operators.ordered import as_of_join
from footfall.plans.behaviour.visits import VISIT_GAP
from footfall.schemas import VIEW_KEY
from footfall.sources.scratch import materialize


def linked_visitors(silver: DataFrame) -> DataFrame:
    """Assign each visitor id to a connected component based on shared page-view or order ids."""
    edges = union_all(
        _link_by_shared_value(silver, "watch_id"),
        _link_by_shared_value(silver.filter(has_order_id()), "param_order_id"),
    )
    non_roots = connected_components(edges).toDF("user_id", "group_id")
    roots = (
        non_roots.select("group_id").distinct().withColumn("user_id", F.col("group_id"))
    )
    members = with_group_totals(
        union_all(non_roots, roots), ["group_id"], size=F.count("*")
    )
    return (
        silver.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _link_by_shared_value(hits: DataFrame, join_key: str) -> DataFrame:
    """Link visitors sharing a value to their minimum ``user_id`` to avoid generating all pairs."""
    user_keys = hits.select(join_key, "user_id").distinct()
    min_ids = user_keys.groupBy(join_key).agg(
        F.min("user_id").alias("least"), F.count("*").alias("n")
    )
    return look_up(user_keys, min_ids.filter("n > 1"), [join_key]).select(
        "user_id", "least"
    )


def find_referral_origins(silver: DataFrame, max_gap: int = VISIT_GAP) -> DataFrame:
    """Return each view with the root view of its referral chain and the root's ``utm_source``.

    A view's parent is the visitor's latest view of its referer, 1 to ``max_gap`` seconds earlier.
    """
    latest = replace_versions(silver, ["_processed_time", "referer", "utm_source"])
    # Numeric ids are cheaper to shuffle than URLs. Materializing the rows keeps the ids stable.
    node_id = F.monotonically_increasing_id().alias("node")
    views = materialize(latest.select(*VIEW_KEY, "referer", "utm_source", node_id))
    children = views.selectExpr("user_id", "referer AS url", "event_time", "node")
    parents = views.select("user_id", "url", "event_time", "node")
    matched = as_of_join(
        children, parents, ["user_id", "url"], ("event_time",) * 2, (1, max_gap)
    )
    chains = find_roots(matched.selectExpr("node", "match.node AS parent"))
    roots = views.selectExpr(
        "node AS root",
        "event_time AS root_time",
        "url AS root_url",
        "utm_source AS root_source",
    )
    return views.join(chains.join(roots, "root"), "node").select(
        *VIEW_KEY, "hops", "root_time", "root_url", "root_source"
    )
