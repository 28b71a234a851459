"""Product recommendations based on popularity within the shop sections a visitor browses.

Each visitor is modelled as a mixture of the sections they browse, and each section as a
distribution over its products. This avoids item-item and user-user pairs, which would grow
quadratically with a single shared cookie or bestseller.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import page_of
from footfall.operators.groups import (
    salted_left_join,
    top_n_per_group,
    with_group_totals,
)
from footfall.operators.ordered import rank_by_count
from footfall.sources.scratch import materialize

PRODUCT_URL_MARKER = "/item-"
# Fallback section of all products, for visitors who have viewed everything in their own sections.
_CATALOGUE = "#catalogue"
# Pseudocount added to each section's total views to avoid overconfident scores in tiny sections.
_SMOOTHING = 10
_RANKS_PER_TASK = 10_000


def get_viewed_products(silver: DataFrame) -> DataFrame:
    """Return the distinct pairs of visitor and viewed product ``page``."""
    pages = silver.select("user_id", page_of("url").alias("page"))
    return pages.filter(F.col("page").contains(PRODUCT_URL_MARKER)).distinct()


def recommend_products(viewed: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each visitor's ``top_n`` highest-scoring unseen products, ranked by ``place``.

    If a visitor has viewed n products in a section, their best unseen products are within its top
    n + ``top_n``, so limiting candidates to those ranks does not change the result.
    """
    viewed = materialize(viewed)
    sections = F.array(
        F.substring_index("page", PRODUCT_URL_MARKER, 1), F.lit(_CATALOGUE)
    )
    views = viewed.withColumn("section", F.explode(sections))
    weight = F.when(F.col("section") == _CATALOGUE, 1).otherwise(F.col("seen"))
    section_counts = views.groupBy("user_id", "section").agg(F.count("*").alias("seen"))
    join_key = F.struct("section", F.col("rank").cast("long").alias("rank")).alias(
        "slot"
    )
    candidate_ranks = materialize(
        _explode_candidate_ranks(section_counts, top_n).select(
            "user_id", "section", "seen", join_key
        )
    )
    # Every visitor joins to the top catalogue ranks, so salt those skewed keys by visitor.
    ranked_products = _rank_products(views).select(join_key, "page", "share")
    candidates = (
        salted_left_join(candidate_ranks, ranked_products, "slot", F.col("user_id"))
        .filter("page IS NOT NULL")
        .groupBy("user_id", "page")
        .agg(F.max(weight * F.col("share")).alias("score"))
        .join(viewed, ["user_id", "page"], "left_anti")
    )
    top_products = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "page"], top_n
    )
    return top_products.select("user_id", "place", "page")


def _rank_products(views: DataFrame) -> DataFrame:
    """Compute each product's ``rank`` and smoothed ``share`` of views within each section."""
    counts = materialize(views.groupBy("section", "page").count())
    with_totals = with_group_totals(
        counts, ["section"], total=F.sum("count") + _SMOOTHING
    )
    ranked = rank_by_count(with_totals, "section", "count", "page")
    return materialize(
        ranked.selectExpr("section", "rank", "page", "count / total AS share")
    )


def _explode_candidate_ranks(section_counts: DataFrame, top_n: int) -> DataFrame:
    """Explode to one row per ``rank`` up to ``seen`` + ``top_n``, splitting long ranges across tasks."""
    max_rank = F.col("seen") + top_n
    chunk_start = F.col("first_rank")
    chunks = section_counts.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_TASK)))
    )
    ranks = F.sequence(
        chunk_start, F.least(max_rank, chunk_start + _RANKS_PER_TASK - 1)
    )
    return chunks.repartition("user_id", "section", chunk_start).withColumn(
        "rank", F.explode(ranks)
    )
