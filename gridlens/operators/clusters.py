"""K-means on a vector column."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, avg, col, lit, sqrt, zip_with

from gridlens.operators.layout import broadcast_if_small
from gridlens.session import materialize, run_concurrently


def k_means(
    df: DataFrame, num_clusters: int, num_runs: int = 4, max_iter: int = 300
) -> DataFrame:
    """Add each row's `cluster` and the `distance` from its `vector` to the cluster centroid.

    Each run is initialized from all rows (k-means||) and iterates to convergence; the model with the lowest
    squared error is used. Fewer than `num_clusters` clusters result only if there are fewer distinct vectors.
    """
    df = materialize(df, "vectors")
    if df.isEmpty():
        return df.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    points = df.withColumn("features", array_to_vector("vector"))
    params = {
        "k": num_clusters,
        "predictionCol": "cluster",
        "initSteps": 4,
        "maxIter": max_iter,
        "tol": 1e-12,
    }
    fit_jobs = [
        partial(KMeans(seed=seed, **params).fit, points) for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= max_iter:
        raise RuntimeError(f"the clusters did not settle in {max_iter} passes")

    assigned = best_model.transform(points).drop("features")
    centroid = array(
        *(avg(col("vector")[i]) for i in range(len(best_model.clusterCenters()[0])))
    )
    centroids = assigned.groupBy("cluster").agg(centroid.alias("mean"))
    squared_diffs = zip_with("vector", "mean", lambda a, b: (a - b) * (a - b))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
        "distance"
    )
    return assigned.join(broadcast_if_small(centroids, num_clusters), "cluster").select(
        *df.columns, "cluster", distance
    )
