"""Algorithms on a proximity graph, which connects points within a given distance, without enumerating its edges.

The edge count is quadratic in dense areas. Both algorithms use grid cells small enough that the points in each
cell form a clique, and each cell has a bounded number of neighbouring cells.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from chubasco.functions.geo import haversine_km
from chubasco.operators import grid
from chubasco.operators.components import connected_components
from chubasco.operators.spatial import CELL_CAPACITY, SpatialGridIndex
from chubasco.runtime import materialize, materialize_observed


def cluster_by_distance(
    points: DataFrame, km: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Run single-linkage clustering with a distance threshold of `km`, adding `cluster` and `neighbours`.

    `neighbours` counts the other rows within `km`. Dense cells that lie entirely within that radius are counted
    from their aggregates, so point-to-point distances are only computed at the boundary of a dense neighbourhood.
    """
    clique_resolution = min(
        resolution
        for resolution in grid.RESOLUTIONS
        if resolution >= grid.clique_resolution(km)
    )
    index = SpatialGridIndex(points, capacity=capacity)
    matches = index.search(
        index.places.drop("weight").withColumn("reach", lit(grid.chord_radius(km))),
        keep_whole=f"side >= {clique_resolution} AND {grid.MAX_BOX_DISTANCE} <= reach - 2 * {grid.TOLERANCE}",
    ).filter(f"distance_km IS NULL OR distance_km <= {km}")
    adjacency = matches.groupBy(
        "lat", "lon", grid.cell_id(clique_resolution).alias("node")
    ).agg(
        (F.sum("weight") - 1).alias("neighbours"),
        collect_set(grid.cell_id(clique_resolution, grid.LOW_CORNER)).alias(
            "linked_cells"
        ),
    )
    adjacency = materialize(adjacency)
    components = connected_components(
        adjacency.selectExpr("node AS a", "explode(linked_cells) AS b")
    )
    labelled = adjacency.join(components, "node").selectExpr(
        "lat", "lon", "component AS cluster", "neighbours"
    )
    return points.join(labelled, ["lat", "lon"]).select(
        *points.columns, "cluster", "neighbours"
    )


def _join_sparse(
    points: DataFrame,
    sparse_points: DataFrame,
    km: float,
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join `points` to the `sparse_points` within `km`, prefixing right-side columns with `other_`.

    Both sides need `x`, `y` and `z`. One resolution is enough because the number of sparse points per cell is bounded.
    """
    radius = grid.chord_radius(km)
    resolution = max(1, math.floor(1 / (2 * radius + grid.TOLERANCE)))
    right = sparse_points.select(
        *(
            col(name).alias(f"other_{name}")
            for name in sparse_points.columns
            if name not in grid.AXES
        ),
        grid.explode_nearby_cells(resolution, radius).alias("cell"),
    )
    return points.join(
        right,
        [
            grid.cell_id(resolution) == col("cell"),
            *conditions,
            _distance_to_other() <= km,
        ],
        how,
    )


def _distance_to_other() -> Column:
    return haversine_km("lat", "lon", "other_lat", "other_lon")


def select_independent_set(points: DataFrame, key: str, km: float) -> DataFrame:
    """Select points more than `km` apart such that every point is within `km` of a selected one.

    Uses Luby's maximal independent set algorithm with one candidate per cell. A candidate is selected if no nearby
    candidate has a lower priority value, and the points it covers are removed. Priorities are hashes of the unique
    `key`, so the selection is deterministic. The result has columns `key`, `lat` and `lon`.
    """
    remaining = grid.with_position(
        points.select("lat", "lon", struct(xxhash64(key), key).alias("priority"))
    )
    selections = []
    while True:
        best = min_by(struct(*remaining.columns), "priority").alias("best")
        candidates = (
            remaining.groupBy(grid.cell_id(grid.clique_resolution(km)))
            .agg(best)
            .select("best.*")
        )
        selected = _join_sparse(
            candidates, candidates, km, "left_anti", expr("other_priority < priority")
        )
        uncovered = _join_sparse(remaining, selected, km, "left_anti")
        state = selected.withColumn("open", lit(False)).unionByName(
            uncovered.withColumn("open", lit(True))
        )
        state, metrics = materialize_observed(state, open=count_if("open"))
        selections.append(state.filter("NOT open"))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, selections).select(
                f"priority.{key}", "lat", "lon"
            )
        remaining = state.filter("open").drop("open")


def assign_nearest_centre(
    points: DataFrame, centres: DataFrame, key: str, km: float
) -> DataFrame:
    """Add the nearest centre's `key` and `distance_km` to each distinct point, breaking ties by lowest key."""
    pairs = _join_sparse(
        grid.with_position(points), grid.with_position(centres), km, "inner"
    )
    closest = F.min(
        struct(
            _distance_to_other().alias("distance_km"), col(f"other_{key}").alias(key)
        )
    )
    return (
        pairs.groupBy(*points.columns)
        .agg(closest.alias("closest"))
        .select(*points.columns, "closest.*")
    )
