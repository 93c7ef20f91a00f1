"""Cluster senders by behaviour, to give users, broadcasters and abusers different policies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.sources.files import Location
from chatsieve.sources.workspace import materialize

FEATURES = ["log_sent", "log_receivers", "blocked_share", "masked_share"]
SEED = 7


def segment_senders(scorecard: DataFrame, model_dir: Location, k: int = 5) -> DataFrame:
    """Return each sender's ``segment`` and centroid ``distance`` in standardized feature space.

    The scaling statistics and the centroids are saved to ``model_dir`` as ``segments.json``.
    """
    sent = F.col("sent")
    shares = (F.col("blocked") / sent, F.col("masked") / sent)
    raw_features = scorecard.select(
        "sender", F.log1p(sent), F.log1p("receivers"), *shares
    )
    raw_features = materialize(raw_features.toDF("sender", *FEATURES), "senders")
    scaling = _compute_scaling_stats(raw_features)
    senders = raw_features.withColumns(
        {
            name: (
                (F.col(name) - stats["mean"]) / stats["spread"]
                if stats["spread"]
                else F.lit(0.0)
            )
            for name, stats in scaling.items()
        }
    )

    points = _run_kmeans(
        senders.groupBy(*FEATURES).agg(F.count("*").alias("weight")), k
    )
    centroids = _compute_centroids(points)
    for empty_segment in sorted(set(range(k)) - set(centroids)):
        points = _fill_empty_cluster(points, centroids, empty_segment)
        centroids = _compute_centroids(points)

    (model_dir / "segments.json").write_json({"scaling": scaling, "means": centroids})
    return senders.join(_with_distance(points, centroids), FEATURES).select(
        "sender", "segment", "distance"
    )


def _compute_scaling_stats(raw_features: DataFrame) -> dict[str, dict[str, float]]:
    """Compute the mean and population standard deviation of each feature.

    Values are rounded to remove floating-point noise from parallel summation.
    """
    stat_exprs = (
        F.struct(
            F.round(F.avg(name), 12).alias("mean"),
            F.round(F.stddev_pop(name), 12).alias("spread"),
        ).alias(name)
        for name in FEATURES
    )
    return raw_features.agg(*stat_exprs).first().asDict(recursive=True)


def _run_kmeans(points: DataFrame, k: int) -> DataFrame:
    """Run k-means on distinct, weighted points.

    Partitioning and sort order are fixed so that the result is deterministic for a given seed.
    """
    if points.limit(k).count() < k:
        return points.withColumn("segment", F.lit(0))
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        points.repartition(num_partitions, *FEATURES).sortWithinPartitions(*FEATURES)
    )
    kmeans = KMeans(
        k=k, seed=SEED, maxIter=100, weightCol="weight", predictionCol="segment"
    )
    return materialize(
        kmeans.fit(vectors).transform(vectors).drop("features"), "points"
    )


def _compute_centroids(points: DataFrame) -> dict[int, dict[str, float]]:
    weighted_means = (
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")) for name in FEATURES
    )
    rows = points.groupBy("segment").agg(F.array(*weighted_means)).collect()
    return {
        segment: dict(zip(FEATURES, centroid)) for segment, centroid in sorted(rows)
    }


def _with_distance(
    points: DataFrame, centroids: dict[int, dict[str, float]]
) -> DataFrame:
    distance = F.lit(0.0)
    for segment, centroid in centroids.items():
        squared_distance = sum((F.col(name) - centroid[name]) ** 2 for name in FEATURES)
        distance = F.when(
            F.col("segment") == segment, F.sqrt(squared_distance)
        ).otherwise(distance)
    return points.withColumn("distance", distance)


def _fill_empty_cluster(
    points: DataFrame, centroids: dict[int, dict[str, float]], segment: int
) -> DataFrame:
    """Reassign the point farthest from its centroid to the empty ``segment``.

    Only points in clusters with more than one point are candidates.
    """
    multi_point_clusters = points.groupBy("segment").count().filter(F.col("count") > 1)
    candidates = _with_distance(points, centroids).join(
        multi_point_clusters, "segment", "left_semi"
    )
    farthest = (
        candidates.orderBy(F.desc("distance"), *FEATURES).select(*FEATURES).first()
    )
    if farthest is None:
        return points
    is_farthest = F.array(*FEATURES) == F.lit(list(farthest))
    return points.withColumn(
        "segment", F.when(is_farthest, segment).otherwise(F.col("segment"))
    )
