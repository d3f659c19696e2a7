"""A 3D grid of cubic cells over the globe, used to express spatial searches as equi-joins.

Points are projected onto a sphere inside the unit cube. Chord distance increases monotonically with great-circle
distance, and the antimeridian, the poles and out-of-range angles need no special handling.
A grid's resolution (column `side`) is its number of cells per axis. Arguments are SQL expressions or numbers.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from chubasco.functions.geo import EARTH_RADIUS_KM

AXES = ("x", "y", "z")

# Nested grids, from one cell for the whole globe to cells of about 15 m.
BRANCHING_FACTOR = 4
RESOLUTIONS = tuple(BRANCHING_FACTOR**level for level in range(11))

# Pad the search radius by about a metre so that floating-point error cannot exclude a match.
TOLERANCE = 6e-8

# Offset the centre so that cell boundaries do not fall on the equator or longitudes 0 and 180.
_RADIUS = 0.4
_CENTRE = 0.4581


def with_position(points: DataFrame) -> DataFrame:
    """Add `x`, `y` and `z`, the Cartesian coordinates of `lat` and `lon` in the unit cube."""
    return points.selectExpr(
        "*",
        f"{_CENTRE}d + {_RADIUS}d * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{_CENTRE}d + {_RADIUS}d * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{_CENTRE}d + {_RADIUS}d * sin(radians(lat)) AS z",
    )


def chord_radius(km: float) -> float:
    """Return a chord distance that covers every point within a great-circle distance of `km`."""
    return 2 * _RADIUS * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) + TOLERANCE


def clique_resolution(km: float) -> int:
    """Return the coarsest resolution at which any two points in a cell are within `km` of each other."""
    diagonal = chord_radius(km) - 2 * TOLERANCE
    if diagonal * RESOLUTIONS[-1] < math.sqrt(3):
        raise ValueError(f"{km} km is below the resolution of the finest grid.")
    return math.ceil(math.sqrt(3) / diagonal)


def _axis_index_sql(resolution: int | str, coordinate: str) -> str:
    return f"least(greatest(floor(({coordinate}) * {resolution}), 0), {resolution} - 1)"


def _cell_id_sql(resolution: int | str, indices: Sequence[str]) -> str:
    # The leading `resolution` term keeps cell IDs unique across the nested grids.
    return f"(({resolution} + {indices[0]}) * {resolution} + {indices[1]}) * {resolution} + {indices[2]}"


def cell_id(resolution: int | str, position: Sequence[str] = AXES) -> Column:
    """Return the ID of the cell that contains `position`."""
    return expr(
        _cell_id_sql(
            resolution,
            [_axis_index_sql(resolution, coordinate) for coordinate in position],
        )
    )


def explode_grid_cells(
    points: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
) -> DataFrame:
    """Return one row per point and resolution, with the resolution as `side` and the cell ID as `cell`."""
    literals = ", ".join(f"{resolution}L" for resolution in resolutions)
    return points.selectExpr("*", f"explode(array({literals})) AS side").withColumn(
        "cell", cell_id("side")
    )


def covering_resolution(radius: str) -> Column:
    """Return the finest resolution whose cells are at least twice as wide as `radius` and can be subdivided."""
    level = f"least(greatest(floor(-log({BRANCHING_FACTOR}, 2 * {radius} + {TOLERANCE})), 0), {len(RESOLUTIONS) - 2})"
    return expr(f"bigint(pow({BRANCHING_FACTOR}, {level}))")


def explode_nearby_cells(resolution: int | str, radius: float | str) -> Column:
    """Explode to the cells (at most eight) within `radius` of a position. Cells must be at least `2 * radius` wide."""
    bounds = [
        (
            _axis_index_sql(resolution, f"{axis} - {radius}"),
            _axis_index_sql(resolution, f"{axis} + {radius}"),
        )
        for axis in AXES
    ]
    corners = ", ".join(
        _cell_id_sql(resolution, indices) for indices in itertools.product(*bounds)
    )
    return expr(f"explode(array_distinct(array({corners})))")


def _norm_sql(template: str) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({template.format(axis)}, 2)" for axis in AXES) + ")"
    )


# Distances from a position to the bounding box given by `x_low` and `x_high`, and likewise on the other axes.
MIN_BOX_DISTANCE = _norm_sql("greatest({0}_low - {0}, {0} - {0}_high, 0d)")
MAX_BOX_DISTANCE = _norm_sql("greatest({0} - {0}_low, {0}_high - {0})")
LOW_CORNER = tuple(f"{axis}_low" for axis in AXES)
