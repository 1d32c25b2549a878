"""Segments customers by recency, frequency and monetary value (RFM) with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("recency_days", "purchase_days", "spend")
_MIN_STDDEV = 1e-12


def segment_customers(
    summary: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column to a purchase summary, numbered in ascending order of spend.

    The measures are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    log_features = [F.log1p(name) for name in MEASURES]
    feature_stats = summary.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return summary.withColumn("segment", F.lit(0).cast("long"))

    features_df = summary.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *summary.columns, segment.alias("segment")
    )
