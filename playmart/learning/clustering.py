"""Deterministic k-means clustering, independent of input partitioning."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

_ROWS_PER_PARTITION = 100_000


def cluster(
    points: DataFrame,
    key_columns: Sequence[str],
    features: Column,
    k: int,
    attempts: int = 1,
    **kmeans_params: object,
) -> DataFrame:
    """Run k-means on the ``features`` array and add a ``cluster`` column. Rows must be unique by ``key_columns``.

    K-means can produce empty clusters, so up to ``attempts`` seeds are tried until a run has none.
    With fewer than two points, training is skipped and ``cluster`` is 0.
    """
    row_count = points.count()
    k = min(k, row_count)
    if k < 2:
        return points.withColumn("cluster", lit(0))
    vectors = points.withColumn("features", array_to_vector(features))
    # Initial centroids are sampled by row position, so partitioning and order must depend only on the keys.
    training_data = vectors.repartition(
        row_count // _ROWS_PER_PARTITION + 1, *key_columns
    ).sortWithinPartitions(*key_columns)
    for seed in range(attempts):
        model = KMeans(k=k, seed=seed, predictionCol="cluster", **kmeans_params).fit(
            training_data
        )
        if seed == attempts - 1 or sum(map(bool, model.summary.clusterSizes)) == k:
            break
    return model.transform(vectors).drop("features")
