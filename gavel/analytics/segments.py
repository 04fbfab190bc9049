"""Bidder segmentation using k-means on activity, wins and average bid price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.joins import join_broadcast_if_small
from gavel.sources.scratch import cached, materialize

NUM_SEGMENTS = 5

# K-means can converge to a poor local optimum, so run several initializations and keep the best.
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3


def segment_bidders(
    entries: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each bidder a `segment` and compute the `distance` to its centroid.

    `entries` is the output of `aggregate_complete_bids` by username.
    """
    totals = entries.groupBy("username").agg(
        F.sum("bids").alias("total_spend"),
        F.count("*").alias("auctions"),
        F.sum("wins").alias("wins"),
        (F.sum("price_sum") / F.sum("bids")).alias("avg_bid_price"),
    )
    bidder_stats = materialize(totals, "bidder-records")
    if bidder_stats.isEmpty():
        return bidder_stats.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    log_counts = [F.log1p(name) for name in ("total_spend", "auctions", "wins")]
    features = bidder_stats.withColumn(
        "raw", array_to_vector(F.array(*log_counts, "avg_bid_price"))
    )
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="point")
    scaled_features = scaler.fit(features).transform(features)
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    with cached(scaled_features.select("point")) as train_df:
        models = [
            kmeans.setSeed(seed + i).fit(train_df) for i in range(_NUM_INITIALIZATIONS)
        ]
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled_features
    )

    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("point"))).alias("centre")
    )
    offsets = F.zip_with(
        vector_to_array("point"), "centre", lambda point, centroid: point - centroid
    )
    distance = F.aggregate(offsets, F.lit(0.0), F.hypot)
    return join_broadcast_if_small(clustered, centroids, "segment").select(
        *bidder_stats.columns, "segment", distance.alias("distance")
    )
