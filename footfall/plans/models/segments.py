"""Visitor segmentation by browsing, return visit and purchase activity."""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.concurrency import map_in_parallel
from footfall.functions.measures import has_order_amount, reaches
from footfall.operators.groups import union_all
from footfall.plans.models.clustering import fit_kmeans
from footfall.schemas import CART_GOAL
from footfall.sources.scratch import materialize

ACTIVITY_COLUMNS = ("views", "active_days", "carts", "order_count")
_SEEDS = (1, 2, 3)


def visitor_activity(silver: DataFrame) -> DataFrame:
    """Count distinct views, active days, cart events and orders per visitor."""
    metric_inputs = (
        silver.select("user_id", "event_time", "url"),
        silver.select("user_id", "event_date"),
        silver.filter(reaches(CART_GOAL)).select("user_id", "event_time"),
        silver.filter(has_order_amount()).select("user_id", "param_order_id"),
    )
    indicators = [
        df.distinct().select("user_id", F.lit(1).alias(name))
        for name, df in zip(ACTIVITY_COLUMNS, metric_inputs, strict=True)
    ]
    return (
        union_all(*indicators)
        .groupBy("user_id")
        .agg(*[F.count(n).alias(n) for n in ACTIVITY_COLUMNS])
    )


def segment_visitors(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign a ``segment`` using k-means on log-transformed activity; 0 is the least active.

    Most visitors have the same four counts as many others, so the model is fitted on weighted
    distinct points. It is run to convergence from several seeds, and the lowest-cost model is kept.
    """
    activity = materialize(activity)
    features = array_to_vector(
        F.array([F.log1p(name) for name in ACTIVITY_COLUMNS])
    ).alias("features")
    points = materialize(activity.groupBy(*ACTIVITY_COLUMNS).count()).select(
        features, "count"
    )
    fit = partial(
        fit_kmeans, points, num_segments, weightCol="count", maxIter=300, tol=1e-6
    )
    models = map_in_parallel(activity.sparkSession, lambda seed: fit(seed=seed), _SEEDS)
    if not any(models):
        return activity.withColumn("segment", F.lit(0))
    best_model = min(filter(None, models), key=lambda model: model.summary.trainingCost)
    sort_keys = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(best_model.clusterCenters())
    ]
    segment = F.lit([sorted(sort_keys).index(key) for key in sort_keys])[
        F.col("prediction")
    ]
    clustered = best_model.transform(activity.select("*", features))
    return clustered.select(*activity.columns, segment.alias("segment"))
