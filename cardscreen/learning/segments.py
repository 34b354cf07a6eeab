"""Segment cards by spending behaviour using k-means clustering."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    struct,
)

SPENDING_FEATURES = ("log_txns", "mean_log_amount", "terminal_variety")

_MODEL_SCHEMA = pa.schema(
    {
        "segment": pa.int32(),
        "feature": pa.string(),
        "centre": pa.float64(),
        "scale": pa.float64(),
    }
)
# A standard deviation this small is only floating-point noise, so the feature is treated as constant and ignored.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def compute_spending_features(genuine_txns: DataFrame, min_txns: int = 5) -> DataFrame:
    """Compute ``SPENDING_FEATURES`` for each card with at least ``min_txns`` genuine transactions."""
    txn_count = count("*")
    card_features = genuine_txns.groupBy("card_id").agg(
        txn_count.alias("txns"),
        log(txn_count).alias("log_txns"),
        avg(log("amount")).alias("mean_log_amount"),
        (count_distinct("pos_id") / txn_count).alias("terminal_variety"),
    )
    return card_features.filter(col("txns") >= min_txns).drop("txns")


def fit_segments(
    features: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Fit k-means and return the ``centre`` and feature ``scale`` for each segment and non-constant feature."""
    stddevs = (
        features.agg(*(stddev_pop(name).alias(name) for name in SPENDING_FEATURES))
        .first()
        .asDict()
    )
    scales = {
        name: scale
        for name, scale in stddevs.items()
        if scale and scale > _CONSTANT_FEATURE_TOLERANCE
    }
    centres = []
    if scales:
        scaled = array_to_vector(
            array(*(col(name) / scale for name, scale in scales.items()))
        )
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
        centres = kmeans.fit(features.select(scaled.alias("features"))).clusterCenters()
    rows = [
        {"segment": segment, "feature": name, "centre": value * scale, "scale": scale}
        for segment, centre in enumerate(sorted(map(tuple, centres)))
        for value, (name, scale) in zip(centre, scales.items())
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _MODEL_SCHEMA)
    )


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each card to the ``segment`` with the nearest centre. Also works for cards not seen in training."""
    distances = {0: lit(0.0)}
    for row in sorted(model.collect()):
        distances[row.segment] = (
            distances.get(row.segment, 0.0)
            + ((col(row.feature) - row.centre) / row.scale) ** 2
        )
    candidates = [
        struct(distance.alias("distance"), lit(i).alias("segment"))
        for i, distance in distances.items()
    ]
    return features.withColumn("segment", array_min(array(*candidates)).segment)
