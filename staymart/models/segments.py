"""K-means segmentation of destinations by feature similarity."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.models.vectors import to_matrix, to_list_array, fit_kmeans_centres
from staymart.sources.scratch import materialize


def assign_stable_segments(
    vectors: DataFrame, num_segments: int = 8, max_reassigned_share: float = 0.005
) -> DataFrame:
    """Assign each destination a `segment` and compute its `centre_distance` to that segment's centroid.

    Spark's k-means provides the initial centres, but guarantees neither `num_segments` non-empty segments nor
    convergence. Lloyd iterations therefore continue until at most `max_reassigned_share` of the destinations are
    closer to another centroid than their own. Each iteration lowers the total squared distance, so the loop terminates.
    """
    vectors = materialize(vectors)
    num_segments = (
        vectors.select(F.xxhash64("features")).distinct().limit(num_segments).count()
    )
    if num_segments == 0:
        return vectors.selectExpr(
            "destination_id", "0 AS segment", "0D AS centre_distance"
        )
    centres = fit_kmeans_centres(vectors, num_segments, maxIter=30, tol=0.0)
    while True:
        assigned_df = vectors.withColumn(
            "distances", _distances_to(centres)
        ).withColumn("segment", _nearest_centre_index())
        centroids = _compute_centroids(assigned_df)
        distances_df = assigned_df.withColumn("distances", _distances_to(centroids))
        if len(centroids) < num_segments:
            farthest_point = distances_df.orderBy(
                F.array_min("distances").desc(), "destination_id"
            ).first()
            centres = np.vstack([centroids, farthest_point.features])
        elif (
            distances_df.agg(
                F.avg((_nearest_centre_index() != F.col("segment")).cast("int"))
            ).first()[0]
            > max_reassigned_share
        ):
            centres = centroids
        else:
            return distances_df.selectExpr(
                "destination_id", "segment", "distances[segment] AS centre_distance"
            )


def _distances_to(centres: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def compute_distances(features: pa.Array) -> pa.Array:
        points = to_matrix(features)
        return to_list_array(
            np.column_stack(
                [np.linalg.norm(points - centre, axis=1) for centre in centres]
            )
        )

    return compute_distances("features")


def _nearest_centre_index() -> Column:
    return F.expr("int(array_position(distances, array_min(distances)) - 1)")


def _compute_centroids(assigned_df: DataFrame) -> np.ndarray:
    """Return the centroid of each non-empty segment, ordered by segment number."""
    centroid_rows = (
        assigned_df.groupBy("segment")
        .agg(Summarizer.mean(array_to_vector("features")))
        .collect()
    )
    return np.array(
        [
            centroid.toArray()
            for _, centroid in sorted(centroid_rows, key=lambda row: row.segment)
        ]
    )
