"""Spatial distance join, implemented as an equi-join on map tiles.

The globe is divided into latitude bands one radius high, and each band into as many tiles as remain at least
one radius wide at its latitude, down to two at the poles. Positions within range of each other therefore
always lie in the same or neighboring tiles, including across the antimeridian.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from catchment.functions.geo import EARTH_DIAMETER_M, METRES_PER_DEGREE, Position

NEAR_POSITION = Position("near_lat", "near_lon")

# Tiles are slightly larger than the radius, so that rounding cannot put a pair two tiles apart.
_SAFETY_FACTOR = 1.0001
_MAX_TILES_PER_BAND = 2**32


def find_pairs_within_radius(
    points: DataFrame, neighbors: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point (``lat``, ``lon``) to the neighbors (``near_lat``, ``near_lon``) within ``radius_m``.

    All positions must be valid. ``on`` lists additional join keys, and the result includes ``distance_m``.
    ``neighbors`` is replicated to nine tiles and should be the smaller side. Callers should aggregate rows
    by position first, so that the cost scales with the number of distinct positions in a neighborhood.
    """
    tiling = _Tiling(radius_m)
    point, neighbor = Position(), NEAR_POSITION
    tiled_points = (
        points.selectExpr(
            "*", *_unit_vector_sql(point, "_"), f"{tiling.band(point)} AS _band"
        )
        .selectExpr("*", f"{tiling.tiles_in('_band')} AS _tiles")
        .selectExpr("*", f"{tiling.tile(point, '_band', '_tiles', 0)} AS _tile")
        .drop("_band", "_tiles")
    )
    tiled_neighbors = explode_neighbor_tiles(
        neighbors.selectExpr("*", *_unit_vector_sql(neighbor, "_near_")), radius_m
    )
    # Prefilter on chord distance, which needs no trigonometry and rules out most pairs in a tile.
    squared_chord = " + ".join(
        f"(_{axis} - _near_{axis}) * (_{axis} - _near_{axis})" for axis in "xyz"
    )
    return (
        tiled_points.join(tiled_neighbors, ["_tile", *on])
        .filter(f"{squared_chord} <= {_chord_length(radius_m * _SAFETY_FACTOR) ** 2}D")
        .filter(
            f"{squared_chord} < {_chord_length(radius_m / _SAFETY_FACTOR) ** 2}D OR {point.metres_to(neighbor)} <= {radius_m}D"
        )
        .selectExpr(
            *dict.fromkeys(points.columns + neighbors.columns),
            f"{point.metres_to(neighbor)} AS distance_m",
        )
    )


def explode_neighbor_tiles(df: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each row per ``_tile`` that may contain a point in range. ``near_lat`` and ``near_lon`` must be valid."""
    tiling = _Tiling(radius_m)
    return (
        df.selectExpr(
            "*",
            f"explode(sequence({tiling.band(NEAR_POSITION)} - 1, {tiling.band(NEAR_POSITION)} + 1)) AS _band",
        )
        .selectExpr("*", f"{tiling.tiles_in('_band')} AS _tiles")
        .selectExpr("*", "explode(sequence(-1, least(_tiles, 3) - 2)) AS _step")
        .selectExpr(
            *df.columns,
            f"{tiling.tile(NEAR_POSITION, '_band', '_tiles', '_step')} AS _tile",
        )
    )


def tile_id_sql(point: Position, radius_m: float) -> str:
    """Return SQL for a valid position's tile ID, the join key for the output of ``explode_neighbor_tiles``."""
    tiling = _Tiling(radius_m)
    band = tiling.band(point)
    return tiling.tile(point, band, tiling.tiles_in(band), 0)


class _Tiling:
    """Builds SQL expressions for the latitude bands and tiles of a given radius."""

    def __init__(self, radius_m: float):
        side_m = max(radius_m, 1.0) * _SAFETY_FACTOR
        self.band_degrees = side_m / METRES_PER_DEGREE
        self.half_chord = _chord_length(side_m) / 2

    def band(self, point: Position) -> str:
        return f"floor({point.lat} / {self.band_degrees}D)"

    def tiles_in(self, band: str) -> str:
        """Return SQL for a band's tile count, with tiles wide enough for the most poleward neighbor of any point in it."""
        max_abs_lat = f"least((abs({band} + 0.5D) + 1.5D) * {self.band_degrees}D, 90D)"
        return f"floor(pi() / asin(least({self.half_chord}D / cos(radians({max_abs_lat})), 1D)))"

    def tile(
        self, point: Position, band: str, num_tiles: str, east_offset: int | str
    ) -> str:
        return f"{band} * {_MAX_TILES_PER_BAND} + pmod(floor({point.lon} / 360 * {num_tiles}) + {east_offset}, {num_tiles})"


def _chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_m / EARTH_DIAMETER_M, math.pi / 2))


def _unit_vector_sql(point: Position, prefix: str) -> list[str]:
    lat = f"radians({point.lat})"
    lon = f"radians({point.lon})"
    axes = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    return [f"{expr} AS {prefix}{axis}" for axis, expr in axes.items()]
