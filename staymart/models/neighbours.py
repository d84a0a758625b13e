"""Approximate nearest neighbour search over destinations, avoiding an all-pairs comparison.

An inverted file (IVF) index partitions feature space into cells around k-means centres fitted on all vectors.
Each query vector probes cells in order of centre distance and is compared with the vectors indexed there. Its search
doubles in size each iteration, until an iteration leaves its neighbour list unchanged. Cells that lie entirely
beyond its current k-th nearest neighbour are pruned.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.models.vectors import (
    to_matrix,
    compute_distance_scores,
    fit_kmeans_centres,
    find_nearest_points,
    select_next_cells,
    iter_row_chunks,
)
from staymart.operators.aggregates import top_n_per_group
from staymart.operators.frames import union_all
from staymart.sources.scratch import materialize

# The score matrix of one tile takes about 32 MB.
_TILE_SIZE = 2048
_NO_NEIGHBOURS = "CAST(array() AS array<struct<distance double, neighbour_id bigint>>)"


def find_nearest_neighbours(
    vectors: DataFrame, k: int = 10, tile_side: int = _TILE_SIZE
) -> DataFrame:
    """Return each destination's `k` approximate nearest neighbours, with their `position` and exact `distance`."""
    # Request one extra neighbour, because the list may include the destination itself.
    neighbour_lists = search_cells(vectors, k + 1, tile_side)
    return (
        vectors.select("destination_id", _vector_id())
        .join(neighbour_lists, "vector_id")
        .selectExpr(
            "destination_id",
            f"posexplode(slice(filter(nearest, other -> other.neighbour_id <> destination_id), 1, {k}))",
        )
        .selectExpr(
            "destination_id", "col.neighbour_id", "pos + 1 AS position", "col.distance"
        )
    )


def search_cells(
    vectors: DataFrame, places: int, tile_side: int = _TILE_SIZE
) -> DataFrame:
    """Return up to `places` neighbours (`nearest`) and the comparison count (`compared`) per distinct vector."""
    distinct_vectors = materialize(_deduplicate_vectors(vectors, places))
    active_queries = distinct_vectors.drop("ids").selectExpr(
        "*", "0L AS visited", "0L AS compared", f"{_NO_NEIGHBOURS} AS nearest"
    )
    converged_dfs = []
    if num_vectors := distinct_vectors.count():
        cells = _Cells.of(distinct_vectors, num_vectors)
        while not active_queries.isEmpty():
            state = materialize(
                _expand_search(active_queries, cells, places, tile_side)
            )
            converged_dfs.append(state.filter("is_settled"))
            active_queries = state.filter("NOT is_settled").drop("is_settled")
    return union_all(converged_dfs or [active_queries]).select(
        "vector_id", "nearest", "compared"
    )


@dataclass(frozen=True)
class _Cells:
    """An IVF index of the distinct vectors.

    `housed` holds the vectors with their assigned cell (`home`), `centres` the cell centres, and `residents`
    the number of vectors in each cell.
    """

    housed: DataFrame
    centres: Broadcast
    residents: np.ndarray

    @classmethod
    def of(cls, distinct_vectors: DataFrame, num_vectors: int) -> "_Cells":
        """Build the index by fitting k-means and assigning each vector to its nearest centre.

        Random initialization gives dense regions more cells. The centres for ten billion vectors take 60 MB.
        """
        fitted_centres = fit_kmeans_centres(
            distinct_vectors,
            math.ceil(math.sqrt(num_vectors) / 2),
            initMode="random",
            maxIter=4,
        )
        centres = distinct_vectors.sparkSession.sparkContext.broadcast(fitted_centres)

        @F.arrow_udf("bigint")
        def assign_cell(features: pa.Array) -> pa.Array:
            points = to_matrix(features)
            chunks = (
                points[rows]
                for rows in iter_row_chunks(len(points), len(centres.value))
            )
            return pa.array(
                np.concatenate(
                    [
                        compute_distance_scores(chunk, centres.value).argmin(axis=1)
                        for chunk in chunks
                    ]
                )
            )

        indexed_vectors = materialize(
            distinct_vectors.withColumn("home", assign_cell("features"))
        )
        cell_sizes = dict(indexed_vectors.groupBy("home").count().collect())
        return cls(
            indexed_vectors,
            centres,
            np.array([cell_sizes.get(cell, 0) for cell in range(len(fitted_centres))]),
        )

    def route(self, places: int) -> Column:
        """Return a struct column describing a query vector's next probe.

        It holds the `cells` to probe, their vector count (`residents`), the cumulative `visited` count,
        and whether this is the final probe (`is_last`).
        """
        centres, cell_sizes = self.centres, self.residents

        @F.arrow_udf(
            "cells array<bigint>, residents bigint, visited bigint, is_last boolean"
        )
        def plan_next_probe(
            features: pa.Array, visited: pa.Array, radius: pa.Array
        ) -> pa.Array:
            inputs = (
                to_matrix(features),
                visited.to_numpy(),
                radius.fill_null(np.inf).to_numpy(),
            )
            chunks = (
                [column[rows] for column in inputs]
                for rows in iter_row_chunks(len(features), len(cell_sizes))
            )
            return pa.concat_arrays(
                [
                    select_next_cells(*chunk, centres.value, cell_sizes)
                    for chunk in chunks
                ]
            )

        return plan_next_probe.asNondeterministic()(
            "features", "visited", F.get("nearest", places - 1).distance
        )


def _vector_id() -> Column:
    return F.unhex(F.md5(F.col("features").cast("string"))).alias("vector_id")


def _deduplicate_vectors(vectors: DataFrame, places: int) -> DataFrame:
    """Return one row per distinct vector, with its lowest `places` destination ids in `ids`.

    Distance ties are broken by lowest id, so the dropped ids cannot appear in any neighbour list.
    """
    return (
        top_n_per_group(
            vectors.select("*", _vector_id()), ["vector_id"], ["destination_id"], places
        )
        .groupBy("vector_id")
        .agg(
            F.min("destination_id").alias("destination_id"),
            F.first("features").alias("features"),
            F.collect_list("destination_id").alias("ids"),
        )
    )


def _expand_search(
    active_queries: DataFrame, cells: _Cells, places: int, tile_side: int
) -> DataFrame:
    """Run one search iteration, updating the neighbour lists and flagging converged queries as `is_settled`."""
    routed_queries = materialize(
        active_queries.withColumn("route", cells.route(places))
    )
    candidates = _compare_in_tiles(routed_queries, cells.housed, places, tile_side)
    top_candidates = (
        top_n_per_group(
            candidates, ["destination_id"], ["distance", "neighbour_id"], places
        )
        .groupBy("destination_id")
        .agg(F.collect_list(F.struct("distance", "neighbour_id")).alias("found"))
    )
    merged_nearest_sql = (
        f"slice(sort_array(nearest || coalesce(found, {_NO_NEIGHBOURS})), 1, {places})"
    )
    return routed_queries.join(top_candidates, "destination_id", "left").selectExpr(
        "vector_id",
        "destination_id",
        "features",
        "route.visited",
        "compared + route.residents AS compared",
        f"route.is_last OR size(nearest) = {places} AND nearest = {merged_nearest_sql} AS is_settled",
        f"{merged_nearest_sql} AS nearest",
    )


def _compare_in_tiles(
    routed_queries: DataFrame, indexed_vectors: DataFrame, places: int, tile_side: int
) -> DataFrame:
    """Find candidate neighbours for each query in the cells it probes.

    Large cells are split into tiles of bounded size, and every tile is searched.
    """
    probes = routed_queries.select(
        F.explode("route.cells").alias("cell"), "destination_id", "features"
    )
    combined_df = union_all(
        [
            probes,
            indexed_vectors.selectExpr(
                "home AS cell", "destination_id", "features", "ids"
            ),
        ]
    )
    grid_shapes = combined_df.groupBy("cell").agg(
        F.expr(f"ceil(count_if(ids IS NULL) / {tile_side}) AS tile_rows"),
        F.expr(f"ceil(count(ids) / {tile_side}) AS tile_columns"),
    )
    # `grid_shapes` has one row per cell, so it is small enough to broadcast.
    # Each query is replicated across one row of the tile grid, and each indexed vector across one column.
    tiled_df = (
        combined_df.join(
            F.broadcast(grid_shapes.filter("tile_rows > 0 AND tile_columns > 0")),
            "cell",
        )
        .withColumn(
            "own",
            F.expr(
                "pmod(xxhash64(destination_id), if(ids IS NULL, tile_rows, tile_columns))"
            ),
        )
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0L, if(ids IS NULL, tile_columns, tile_rows) - 1))"
            ),
        )
        .withColumn(
            "tile",
            F.expr(
                "if(ids IS NULL, own * tile_columns + other, other * tile_columns + own)"
            ),
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["ids"].is_null())
        candidates = tile.filter(tile["ids"].is_valid())
        nearest_indices = np.empty((queries.num_rows, 0), dtype=np.int64)
        distances = np.empty(0)
        if queries.num_rows and candidates.num_rows:
            nearest_indices, distances = find_nearest_points(
                to_matrix(queries["features"]),
                to_matrix(candidates["features"]),
                places,
            )
        return pa.table(
            {
                "destination_id": np.repeat(
                    queries["destination_id"].to_numpy(), nearest_indices.shape[1]
                ),
                "ids": candidates["ids"].take(nearest_indices.ravel()),
                "distance": distances.ravel(),
            }
        )

    return (
        tiled_df.select("cell", "tile", "destination_id", "features", "ids")
        .groupBy("cell", "tile")
        .applyInArrow(
            search_tile, "destination_id bigint, ids array<bigint>, distance double"
        )
        .select("destination_id", "distance", F.explode("ids").alias("neighbour_id"))
    )
