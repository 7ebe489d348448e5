"""User segmentation by usage pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.models.scaling import standardise
from logtally.operators.users import filter_signed_in
from logtally.sources.scratch import materialize


def segment_users(requests: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster users by k-means on request count, distinct endpoints, bytes and failure rate.

    Segments are numbered in ascending order of requests per user.
    """
    usage = materialize(
        filter_signed_in(requests)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("endpoint").alias("endpoints"),
            F.sum(F.greatest("bytes", F.lit(0))).alias("total_bytes"),
            F.count_if(F.col("status") >= 400).alias("failures"),
        ),
        "user_usage",
    )
    features = {
        "volume": F.log1p("requests"),
        "breadth": F.log1p("endpoints"),
        "data": F.log1p("total_bytes"),
        "failing": F.col("failures") / F.col("requests"),
    }
    scaled_features = F.array(*standardise(usage, features).values())
    if usage.filter(F.array_max(scaled_features) > 0).isEmpty():
        # No user differs from the average, and k-means needs two distinct points.
        return usage.withColumn("segment", F.lit(0))
    user_vectors = usage.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(user_vectors)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(user_vectors).select(
        *usage.columns, segment_ids[F.col("prediction")].alias("segment")
    )
