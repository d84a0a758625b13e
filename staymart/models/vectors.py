"""Destination feature vectors and the batch NumPy operations that executors run on them."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from staymart.schema import FEATURE_COLUMNS

_VECTORS_PER_TASK = 4000
_MAX_SCORES_PER_CHUNK = 2**21

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_feature_vectors(destinations: DataFrame) -> DataFrame:
    """Return `destination_id` and a `features` array for each destination with no null features."""
    return destinations.selectExpr(
        "srch_destination_id AS destination_id",
        f"array({', '.join(FEATURE_COLUMNS)}) AS features",
    ).filter("NOT exists(features, value -> value IS NULL)")


def fit_kmeans_centres(vectors: DataFrame, k: int, **kmeans_params) -> np.ndarray:
    """Fit up to `k` k-means centres. Partitioning and sorting by id makes them independent of row order and config."""
    partitioned_df = vectors.repartition(
        1 + vectors.count() // _VECTORS_PER_TASK, "destination_id"
    )
    training_df = partitioned_df.sortWithinPartitions("destination_id").select(
        array_to_vector("features").alias("features")
    )
    # Spark requires k >= 2, and only the row solver handles finding fewer centres than requested.
    model = KMeans(k=max(k, 2), seed=0, solver="row", **kmeans_params).fit(training_df)
    return np.array(model.clusterCenters())[:k]


def to_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a NumPy matrix."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy().reshape(len(features), -1)


def compute_distance_scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute per-query scores that increase with the distance to each point, using one matrix product."""
    origin = points.mean(axis=0)
    points = points - origin
    return (points**2).sum(axis=1) / 2 - (queries - origin) @ points.T


def find_nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of each query's `k` nearest neighbours, unsorted."""
    k = min(k, len(points))
    nearest = np.argpartition(compute_distance_scores(queries, points), k - 1, axis=1)[
        :, :k
    ]
    return nearest, np.column_stack(
        [np.linalg.norm(queries - points[indices], axis=1) for indices in nearest.T]
    )


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, optionally keeping only the values selected by `mask`."""
    mask = np.ones(matrix.shape, bool) if mask is None else mask
    return pa.ListArray.from_arrays(
        np.append(0, mask.sum(axis=1).cumsum()), matrix[mask]
    )


def iter_row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix of the given shape into chunks of bounded size."""
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // num_columns)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def select_next_cells(
    points: np.ndarray,
    visited_counts: np.ndarray,
    radius: np.ndarray,
    centres: np.ndarray,
    cell_sizes: np.ndarray,
) -> pa.StructArray:
    """Select the next-nearest cells to probe for each point, roughly doubling the number of candidates searched.

    The distance to the hyperplane bisecting a cell's centre and the point's nearest centre is a lower bound on the
    distance to that cell. Cells whose bound exceeds `radius` are pruned.
    """
    scores = compute_distance_scores(points, centres)
    cell_order = scores.argsort(axis=1, kind="stable")
    point_scores = np.take_along_axis(scores, cell_order, axis=1)
    centre_scores = np.take_along_axis(
        compute_distance_scores(centres[cell_order[:, 0]], centres), cell_order, axis=1
    )
    centre_distances = np.sqrt(
        np.maximum(2 * (centre_scores - centre_scores[:, :1]), np.finfo(float).tiny)
    )
    sizes = cell_sizes[cell_order]
    within_radius = (
        (point_scores - point_scores[:, :1]) / centre_distances <= radius[:, None]
    ) & (sizes > 0)
    visited_mask = np.arange(len(centres)) < visited_counts[:, None]
    target_size = 2 * np.maximum((sizes * visited_mask).sum(axis=1), cell_sizes.mean())
    next_visited_mask = visited_mask | (
        sizes.cumsum(axis=1) - sizes < target_size[:, None]
    )
    probe_mask = within_radius & next_visited_mask & ~visited_mask
    probe_plan = {
        "cells": to_list_array(cell_order, probe_mask),
        "residents": (sizes * probe_mask).sum(axis=1),
        "visited": next_visited_mask.sum(axis=1),
        "is_last": ~(within_radius & ~next_visited_mask).any(axis=1),
    }
    return pa.record_batch(probe_plan).to_struct_array()
