"""Exact nearest-neighbour and radius joins on the sphere, without a cross join.

Both sides must have `lat` and `lon`. Rows are deduplicated by location before the search, so co-located rows add
no search cost. Each origin scans only the grid cells within its search radius and prunes sub-cells outside it.
Cells are subdivided while they hold too many locations, which avoids skewed join keys in dense areas and means
a distant origin is only compared with the near edge of such an area.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    rank,
)

from chubasco.functions.geo import haversine_km
from chubasco.functions.statistics import total
from chubasco.operators import grid
from chubasco.runtime import materialize, materialize_observed, estimate_task_count

# A cell with more distinct locations than this is subdivided before distances are computed.
CELL_CAPACITY = 1024

# Subdivision skips every other resolution, which halves the number of passes.
_SUB_CELL_RESOLUTIONS = grid.RESOLUTIONS[2::2]

# Up to this many candidate pairs, distances are computed without repartitioning.
_SMALL_JOIN_MAX_PAIRS = 200_000

_COORDINATE_COLUMNS = ("lat", "lon")
_TARGET_COORDINATE_COLUMNS = {"lat": "target_lat", "lon": "target_lon"}
_WITHIN_RADIUS = f"{grid.MIN_BOX_DISTANCE} <= reach"

type Narrowing = Callable[[DataFrame], DataFrame]


class SpatialGridIndex:
    """A hierarchical grid index over distinct target locations, with statistics for each non-empty cell.

    A location's `weight` is its row count. With `by`, locations are grouped by those columns, and an origin
    only matches targets in the same group.
    """

    def __init__(
        self, targets: DataFrame, by: Sequence[str] = (), capacity: int = CELL_CAPACITY
    ):
        self.by = list(by)
        self.origin_key = [*by, *_COORDINATE_COLUMNS]
        self._capacity = capacity
        self.places = grid.with_position(
            targets.groupBy(*self.origin_key).agg(count("*").alias("weight"))
        )
        agg_exprs = ["count(*) AS places", "sum(weight) AS weight"]
        agg_exprs += [f"min({axis}) AS {axis}_low" for axis in grid.AXES]
        agg_exprs += [f"max({axis}) AS {axis}_high" for axis in grid.AXES]
        cells = (
            grid.explode_grid_cells(self.places)
            .groupBy(*by, "side", "cell")
            .agg(*map(expr, agg_exprs))
        )
        self._cells = materialize(cells)

    def nearest_candidates(self, origins: DataFrame, k: int) -> DataFrame:
        """Return `search` candidates guaranteed to include the `k` nearest targets of each distinct origin location.

        The distance to the farthest corner of any cell with at least `k` targets is an upper bound on the search
        radius. The initial bound comes from the cells containing the origin, and each visited cell can tighten it.
        """
        origin_cells = grid.explode_grid_cells(
            grid.with_position(origins.select(*self.origin_key))
        )
        bounds = origin_cells.drop("side").join(
            self._cells.filter(f"weight >= {k} OR side = 1"), [*self.by, "cell"]
        )
        max_distance = f"{grid.MAX_BOX_DISTANCE} + {grid.TOLERANCE}"

        def prune_cells(cells: DataFrame) -> DataFrame:
            bound = F.min(expr(f"if(weight >= {k}, {max_distance}, NULL)")).over(
                Window.partitionBy(*self.origin_key)
            )
            return cells.withColumn("reach", least("reach", bound)).filter(
                _WITHIN_RADIUS
            )

        search_radii = bounds.groupBy(*self.origin_key).agg(
            expr(f"min({max_distance}) AS reach")
        )
        return self.search(grid.with_position(search_radii), prune_cells)

    def search(
        self,
        origins: DataFrame,
        prune: Narrowing = lambda cells: cells,
        keep_whole: str = "false",
    ) -> DataFrame:
        """Join origins to the locations within their `reach` radius, adding `weight`, bounding box and `distance_km`.

        Origins must already have position columns. `prune` may reduce search radii and drop cells before those over
        capacity are subdivided. An over-capacity cell matching the `keep_whole` predicate is not subdivided, and is
        returned as a single aggregate row with a null distance.
        """
        nearby = origins.withColumn("side", grid.covering_resolution("reach"))
        nearby = nearby.select(
            *origins.columns, grid.explode_nearby_cells("side", "reach").alias("cell")
        )
        cells, pair_count = self._divide(nearby, prune, keep_whole)
        if pair_count > _SMALL_JOIN_MAX_PAIRS:
            cells = cells.repartition(
                estimate_task_count(cells.sparkSession, pair_count), *self.origin_key
            )
        pairs = self._measure(
            cells.filter("NOT whole"), self._members(_SUB_CELL_RESOLUTIONS)
        )
        return pairs.unionByName(
            cells.filter("whole"), allowMissingColumns=True
        ).select(*pairs.columns)

    def _divide(
        self, frontier: DataFrame, prune: Narrowing, keep_whole: str
    ) -> tuple[DataFrame, int]:
        """Subdivide cells and return the leaf cells within the search radius and their origin-location pair count."""
        is_dense = f"places > {self._capacity} AND side < {grid.RESOLUTIONS[-1]}"
        parent_ids = (
            grid.cell_id(f"(side div {grid.BRANCHING_FACTOR**levels})", grid.LOW_CORNER)
            for levels in (1, 2)
        )
        sub_cells = self._cells.filter(f"side IN {_SUB_CELL_RESOLUTIONS}").withColumn(
            "parent", explode(array(*parent_ids))
        )
        leaf_cells, pair_count = [], 0
        while True:
            cells = (
                frontier.withColumnRenamed("cell", "parent")
                .join(sub_cells, [*self.by, "parent"])
                .drop("parent")
            )
            cells = prune(cells.filter(_WITHIN_RADIUS)).selectExpr(
                "*", f"{is_dense} AND NOT ({keep_whole}) AS divide"
            )
            cells, metrics = materialize_observed(
                cells, open=count_if("divide"), pairs=total("places", ~cells.divide)
            )
            leaf_cells.append(
                cells.filter("NOT divide").selectExpr(
                    "*", f"{is_dense} AND ({keep_whole}) AS whole"
                )
            )
            pair_count += metrics["pairs"]
            if not metrics["open"]:
                return reduce(DataFrame.unionByName, leaf_cells), pair_count
            frontier = cells.filter("divide").select(*frontier.columns)

    def _members(self, resolutions: Sequence[int]) -> DataFrame:
        return grid.explode_grid_cells(self.places, resolutions).selectExpr(
            *self.by,
            "cell",
            "weight",
            *(
                f"{name} AS {alias}"
                for name, alias in _TARGET_COORDINATE_COLUMNS.items()
            ),
            *(
                f"{axis} AS {axis}_{bound}"
                for axis in grid.AXES
                for bound in ("low", "high")
            ),
        )

    def _measure(self, cells: DataFrame, cell_locations: DataFrame) -> DataFrame:
        return (
            cells.select(*self.origin_key, *grid.AXES, "reach", "cell")
            .join(cell_locations, [*self.by, "cell"])
            .filter(_WITHIN_RADIUS)
            .withColumn(
                "distance_km",
                haversine_km(
                    *_COORDINATE_COLUMNS, *_TARGET_COORDINATE_COLUMNS.values()
                ),
            )
        )

    def pair_rows(
        self,
        origins: DataFrame,
        targets: DataFrame,
        pairs: DataFrame,
        *metric_cols: str,
    ) -> DataFrame:
        """Join location pairs back to the origin and target rows at those locations."""
        return (
            pairs.select(
                *self.origin_key, *_TARGET_COORDINATE_COLUMNS.values(), *metric_cols
            )
            .join(
                targets.withColumnsRenamed(_TARGET_COORDINATE_COLUMNS),
                [*self.by, *_TARGET_COORDINATE_COLUMNS.values()],
            )
            .join(origins, self.origin_key)
            .select(
                *origins.columns,
                *(name for name in targets.columns if name not in self.origin_key),
                *metric_cols,
            )
        )


def nearest_join(
    origins: DataFrame,
    targets: DataFrame,
    k: int = 1,
    by: Sequence[str] = (),
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each origin row to its `k` nearest target rows, with no distance limit.

    The result has the origin's columns, the target's other columns, `distance_km` and `distance_rank`, which is
    one more than the number of strictly closer targets. Ties are kept, so an origin can have more than `k` matches.
    """
    index = SpatialGridIndex(targets, by, capacity)
    distance_window = Window.partitionBy(*index.origin_key).orderBy("distance_km")
    closer_count = F.sum("weight").over(distance_window) - F.sum("weight").over(
        distance_window.rangeBetween(0, 0)
    )
    pairs = (
        index.nearest_candidates(origins, k)
        # Filtering directly on `rank` lets Spark drop all but the nearest locations before the shuffle.
        .withColumn("place_rank", rank().over(distance_window))
        .filter(f"place_rank <= {k}")
        .withColumn(
            "distance_rank",
            col("place_rank") if k == 1 else (closer_count + 1).cast("int"),
        )
        .filter(f"distance_rank <= {k}")
    )
    return index.pair_rows(origins, targets, pairs, "distance_km", "distance_rank")


def radius_join(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each origin row to all target rows at most `radius_km` away, adding `distance_km`."""
    index = SpatialGridIndex(targets, capacity=capacity)
    centres = grid.with_position(
        origins.select(*_COORDINATE_COLUMNS).distinct()
    ).withColumn("reach", lit(grid.chord_radius(radius_km)))
    pairs = index.search(centres).filter(col("distance_km") <= radius_km)
    return index.pair_rows(origins, targets, pairs, "distance_km")
