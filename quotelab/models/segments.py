"""Cluster securities into segments by price level and traded volume.

Uses k-means, initialized from equal-frequency price buckets instead of random points. The result is therefore
deterministic, and never fits worse than those buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from quotelab.functions.cases import case_when
from quotelab.operators.closes import filter_identified_quotes, filter_priced_quotes
from quotelab.scaling.cumulative import with_row_number
from quotelab.scaling.workspace import MaterializedTable, materialize

N_SEGMENTS = 5

# K-means has converged once at most this share of the securities would be reassigned.
CONVERGENCE_SHARE = 0.02

# Coordinate differences below this are treated as floating-point rounding error.
EPSILON = 1e-10

_FEATURE_COLUMNS = ("log_close", "log_volume")

Centroid = tuple[float, float]


def cluster_securities(quotes: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return each security's geometric mean close and volume, and its ``segment``, numbered from 1."""
    features = materialize(
        filter_priced_quotes(filter_identified_quotes(quotes))
        .groupBy("code")
        .agg(
            avg(log("cloture")).alias("log_close"),
            avg(log1p(greatest("quantite_negociee", lit(0)))).alias("log_volume"),
        ),
        **{feature: stddev_pop(feature) for feature in _FEATURE_COLUMNS},
    )
    segment = (
        _nearest_centroid_index(_run_kmeans(features, n_segments)) + 1
        if features.n_rows
        else lit(1)
    )
    return _with_scaled_features(features.table, features).select(
        "code",
        exp("log_close").alias("typical_close"),
        exp("log_volume").alias("typical_volume"),
        segment.alias("segment"),
    )


def _with_scaled_features(df: DataFrame, features: MaterializedTable) -> DataFrame:
    """Add both features scaled to unit variance as ``x`` and ``y``. Centering would not affect distances."""

    def scale(feature: str) -> Column:
        std = features.figures[feature]
        return (
            rint(col(feature) / std / EPSILON) * EPSILON
            if std and std > EPSILON
            else lit(0.0)
        )

    return df.withColumns(dict(zip("xy", map(scale, _FEATURE_COLUMNS))))


def _initial_centroids(features: MaterializedTable, n_segments: int) -> list[Centroid]:
    """Return the centroids of equal-frequency price buckets. Any remainder goes to the first buckets."""
    bucket_size, remainder = divmod(features.n_rows, n_segments)
    ends = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, n_segments + 1)
    ]
    bucket = case_when(
        (col("place") <= end, lit(index)) for index, end in enumerate(ends)
    )
    ranked = _with_scaled_features(
        with_row_number(features, [], ["log_close", "code"], "place"), features
    )
    return [
        (x, y) for _, x, y in sorted(ranked.groupBy(bucket).avg("x", "y").collect())
    ]


def _run_kmeans(features: MaterializedTable, n_segments: int) -> list[Centroid]:
    """Run Lloyd's algorithm, one aggregation per iteration. Empty clusters are reseeded at the farthest point."""
    points = _with_scaled_features(features.table, features)
    centroids = _initial_centroids(features, n_segments)
    prev_centroids = None
    while True:
        is_reassigned = (
            col("segment") != _nearest_centroid_index(prev_centroids)
            if prev_centroids
            else lit(True)
        )
        clusters = sorted(
            points.withColumn("segment", _nearest_centroid_index(centroids))
            .groupBy("segment")
            .agg(
                avg("x").alias("x"),
                avg("y").alias("y"),
                count_if(is_reassigned).alias("n_moved"),
            )
            .collect()
        )
        if (
            prev_centroids
            and sum(cluster.n_moved for cluster in clusters)
            <= CONVERGENCE_SHARE * features.n_rows
        ):
            return prev_centroids
        centroids, prev_centroids = [
            (cluster.x, cluster.y) for cluster in clusters
        ], centroids
        if len(centroids) < n_segments:
            sq_dist, x, y = points.agg(
                F.max(struct(array_min(_squared_distances(centroids)), "x", "y"))
            ).first()[0]
            if sq_dist > (10 * EPSILON) ** 2:
                centroids = [*centroids, (x, y)]
                prev_centroids = None


def _squared_distances(centroids: list[Centroid]) -> Column:
    return array(*((col("x") - x) ** 2 + (col("y") - y) ** 2 for x, y in centroids))


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1
