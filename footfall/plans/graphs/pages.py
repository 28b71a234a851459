"""PageRank and click depth on the page graph built from observed clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import is_home_page, page_of
from footfall.operators import graphs
from footfall.sources.scratch import materialize

_IS_LINK = "source <> '' AND target <> '' AND source <> target"


def page_rank(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each linked page, weighting links by their distinct click count."""
    clicks = _moves(silver).filter(_IS_LINK).distinct()
    links = clicks.groupBy("source", "target").agg(F.count("*").alias("weight"))
    return graphs.page_rank(links, iterations, damping).withColumnRenamed(
        "name", "page"
    )


def click_depth(silver: DataFrame) -> DataFrame:
    """Return the minimum clicks from a home page to each viewed page, or null if unreachable."""
    edges = materialize(
        _moves(silver).select("source", "target").filter("target <> ''").distinct()
    )
    pages = edges.select(F.col("target").alias("node")).distinct()
    distances = graphs.multi_source_bfs(
        pages.filter(is_home_page("node")), edges.filter(_IS_LINK)
    )
    return pages.join(distances, "node", "left").selectExpr(
        "node AS page", "step AS clicks", "start AS nearest_home"
    )


def _moves(silver: DataFrame) -> DataFrame:
    endpoints = page_of("referer").alias("source"), page_of("url").alias("target")
    return silver.select(*endpoints, "user_id", "event_time")
