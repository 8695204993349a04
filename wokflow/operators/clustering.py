"""Deterministic k-means for dense points (using MLlib) and keyword sets. All rows are fitted, without sampling."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, stddev_pop, struct

from wokflow.functions.arrays import sorted_distinct
from wokflow.operators.joins import lookup_join
from wokflow.operators.ranking import top_rows
from wokflow.operators.set_means import cluster_sets
from wokflow.operators.sizing import choose_fit_partition_count
from wokflow.session import (
    materialize,
    empty_dataframe,
    run_concurrently,
    materialize_parquet,
)

MAX_ITERATIONS = 1_000
ELBOW_K_VALUES = tuple(range(10, 101, 10))

# Poor initialization hurts most when k is small, so those fits restart until about this many centroids are tried.
_N_CANDIDATE_CENTROIDS = 20
_ATTEMPTS = 10


class _Points:
    """Rows with a `point` and its MLlib `features`, partitioned and sorted by `key` for a deterministic order."""

    def __init__(self, df: DataFrame, key: str, count: int):
        n_partitions = choose_fit_partition_count(
            count, smallest=2_000, largest=2_000_000
        )
        self.rows = materialize(
            df.repartition(n_partitions, key).sortWithinPartitions(key)
        )
        self.n_distinct = self.rows.select("point").distinct().count()

    def cluster(self, k: int, seed: int) -> DataFrame:
        """Add a `cluster` ID in `[0, k)`. Retry if the fit does not converge or leaves a cluster empty."""
        if self.n_distinct <= k:
            singletons = top_rows(
                self.rows.select("point").distinct(), ["point"], k, rank="cluster"
            )
            return lookup_join(
                self.rows.drop("features"),
                singletons.withColumn("cluster", col("cluster") - 1),
                ["point"],
            )
        for attempt in range(_ATTEMPTS):
            model = self._best_fit(
                k, seed + attempt * _N_CANDIDATE_CENTROIDS, seeding_steps=2 + attempt
            )
            if (
                model.summary.numIter < MAX_ITERATIONS
                and sum(size > 0 for size in model.summary.clusterSizes) == k
            ):
                return model.transform(self.rows).drop("features")
        raise RuntimeError(
            f"k-means did not settle on {k} clusters in {_ATTEMPTS} attempts"
        )

    def _best_fit(self, k: int, seed: int, seeding_steps: int) -> KMeansModel:
        def fit(seed_offset: int) -> KMeansModel:
            estimator = KMeans(
                k=k,
                predictionCol="cluster",
                maxIter=MAX_ITERATIONS,
                initSteps=seeding_steps,
            )
            return estimator.setSeed(seed + seed_offset).fit(self.rows)

        models = run_concurrently(
            self.rows.sparkSession, fit, range(max(1, _N_CANDIDATE_CENTROIDS // k))
        )
        # Round the cost so that floating-point noise from task completion order does not affect model selection.
        return min(models, key=lambda model: float(f"{model.summary.trainingCost:.8e}"))


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale `columns` to mean 0 and population standard deviation 1 over `df`. Constant columns become 0."""
    stats = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in columns
    ]
    return [
        (
            (col(name) - mean) / stddev if has_variance and stddev else col(name) * 0.0
        ).alias(name)
        for name, (mean, stddev, has_variance) in zip(columns, df.agg(*stats).first())
    ]


def cluster_measures(
    df: DataFrame, key: str, feature_columns: Sequence[str], k: int, seed: int = 1
) -> DataFrame:
    """Standardize `feature_columns`, which must be non-null, and cluster the rows with `cluster_points`."""
    df = materialize(df)
    points = df.select(
        key, array(*standardize_columns(df, feature_columns)).alias("point")
    )
    return cluster_points(points, key, len(feature_columns), k, seed)


def cluster_points(
    points: DataFrame, key: str, dimensions: int, k: int, seed: int = 1
) -> DataFrame:
    """Return each point's `cluster` and squared `distance` to its centroid. Expects materialized input."""
    point, axes = col("point"), range(dimensions)
    clustered = _Points(
        points.withColumn("features", array_to_vector(point)), key, points.count()
    ).cluster(k, seed)
    centroids = clustered.groupBy("cluster").agg(
        array(*[avg(point[axis]) for axis in axes]).alias("mean")
    )
    distance = sum((point[axis] - col("mean")[axis]) ** 2 for axis in axes)
    # Safe to broadcast: there are at most k centroids.
    return clustered.join(broadcast(centroids), "cluster").select(
        key, "cluster", distance.alias("distance")
    )


def _distinct_keyword_sets(documents: DataFrame) -> DataFrame:
    return materialize_parquet(
        documents.groupBy(sorted_distinct("keywords").alias("point")).agg(
            F.count("*").alias("weight")
        )
    )


def cluster_keywords(documents: DataFrame, k: int = 100) -> DataFrame:
    """Assign each document a `cluster` by its set of `keywords`. `k` is capped at the number of distinct sets."""
    documents = materialize(documents)
    points = _distinct_keyword_sets(documents)
    if not (k := min(k, points.count())):
        return documents.withColumn("cluster", lit(0))
    clusters = cluster_sets(points, [k], MAX_ITERATIONS).points.select(
        "point", col("clusters")[0].alias("cluster")
    )
    return lookup_join(
        documents.withColumn("point", sorted_distinct("keywords")), clusters, ["point"]
    ).drop("point")


def keyword_elbow(
    documents: DataFrame, sizes: Sequence[int] = ELBOW_K_VALUES
) -> DataFrame:
    """Return the sum of squared errors `sse` for each k in `sizes`, with the total sum of squares `total_ss`.

    Values of k above the number of distinct keyword sets are skipped.
    """
    points = _distinct_keyword_sets(documents)
    schema = "k int, n_documents bigint, total_ss double, sse double"
    n_distinct, n_documents = points.agg(F.count("*"), F.sum("weight")).first()
    if not (sizes := [k for k in sizes if k <= n_distinct]):
        return empty_dataframe(documents.sparkSession, schema)
    fit_result = cluster_sets(points, sizes, MAX_ITERATIONS)
    rows = [
        (k, n_documents, fit_result.unclustered_error, sse)
        for k, sse in zip(sizes, fit_result.errors)
    ]
    return documents.sparkSession.createDataFrame(rows, schema)
