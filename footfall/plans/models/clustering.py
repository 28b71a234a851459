"""K-means clustering that handles inputs with fewer distinct points than clusters."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame


def fit_kmeans(points: DataFrame, clusters: int, **settings) -> KMeansModel | None:
    """Fit k-means on ``features`` with k up to ``clusters``; return None if k would be below 2.

    MLlib's iterations fail when initialisation finds fewer centres than requested. Initialisation
    is deterministic, so it is first run on its own to determine how many centres it finds.
    """
    if points.isEmpty():
        return None
    while clusters > 1:
        estimator = KMeans(k=clusters, **settings)
        num_centroids = len(
            estimator.fit(points, {estimator.maxIter: 0}).clusterCenters()
        )
        if num_centroids == clusters:
            return estimator.fit(points)
        clusters = num_centroids
    return None
