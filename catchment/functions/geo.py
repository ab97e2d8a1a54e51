"""Geographic coordinates and great-circle distances.

The formulas are built as Spark SQL strings, so that the DataFrame code and the registered SQL functions
share one definition.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_DIAMETER_M = 12_742_000
METRES_PER_DEGREE = EARTH_DIAMETER_M * math.pi / 360
FEET_PER_METRE = 3.28084

# Proximity tiers: up to 65 feet from a location (rounded to the nearest foot) is close, anything else is far.
CLOSE_THRESHOLD_FEET = 65
CLOSE_TIER = 3
FAR_TIER = 4


class Position(NamedTuple):
    """Latitude and longitude in degrees, each a column name or parenthesized expression. Methods return SQL."""

    lat: str = "lat"
    lon: str = "lon"

    def is_valid(self) -> str:
        """Check that both coordinates are in range. NaN is invalid, as Spark orders it above every number."""
        return f"({self.lat} >= -90 AND {self.lat} < 90 AND {self.lon} >= -180 AND {self.lon} < 180)"

    def metres_to(self, other: Position) -> str:
        """Compute the great-circle distance between valid positions; null if any coordinate is null."""
        # For antipodal points, rounding can push the haversine just above 1, where asin returns NaN.
        return f"({EARTH_DIAMETER_M} * nanvl(asin(sqrt({self._haversine(other)})), pi() / 2))"

    def is_within(self, radius_m: float | str, other: Position) -> str:
        """Check that the distance is at most ``radius_m`` metres, avoiding the cost of ``asin``."""
        half_angle = f"least(double({radius_m}) / {EARTH_DIAMETER_M}, pi() / 2)"
        return f"({self._haversine(other)} <= pow(sin({half_angle}), 2))"

    def _haversine(self, other: Position) -> str:
        """Compute the haversine in squared-sine form, which unlike ``1 - cos`` stays precise at a few metres."""
        lat_term = f"pow(sin(radians({self.lat} - {other.lat}) / 2), 2)"
        lon_term = f"pow(sin(radians({self.lon} - {other.lon}) / 2), 2)"
        return f"{lat_term} + cos(radians({self.lat})) * cos(radians({other.lat})) * {lon_term}"


def has_valid_position() -> Column:
    """Check that ``lat`` and ``lon`` are in range."""
    return expr(Position().is_valid())


def proximity_tier(feet: str) -> str:
    """Return SQL for the tier of a distance rounded to the nearest foot. A null distance is in the far tier."""
    return f"if({feet} < {CLOSE_THRESHOLD_FEET + 0.5}D, {CLOSE_TIER}, {FAR_TIER})"
