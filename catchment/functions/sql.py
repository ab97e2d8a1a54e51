"""Location and address calculations exposed as Spark SQL functions.

Spark inlines SQL UDFs into the calling query, so they cost no more than built-ins.
``accuracy`` is the grid precision in decimal places of a degree; signals use 4.
"""

from pyspark.sql import SparkSession

from catchment.functions.addresses import normalize_address_sql
from catchment.functions.devices import ipv4_to_long_sql
from catchment.functions.geo import Position, proximity_tier
from catchment.functions.grid import Cell

_FROM = Position("lat1", "lon1")
_TO = Position("lat2", "lon2")
_POINT = Position()
_CELL = Cell.holding(_POINT, scale="bigint(pow(10, accuracy))").moved(
    "offset_lat", "offset_lon"
)
_CELL_ARGUMENTS = "lat DOUBLE, lon DOUBLE, offset_lat INT, offset_lon INT, accuracy INT"
_CELL_IS_VALID = f"{_POINT.is_valid()} AND {_CELL.is_on_map()}"

SQL_FUNCTIONS = {
    "calc_distance": f"""(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE
        COMMENT 'Metres between two positions; null unless both are valid.'
        RETURN if({_FROM.is_valid()} AND {_TO.is_valid()}, {_FROM.metres_to(_TO)}, NULL)""",
    "calc_distance_offset": f"""({_CELL_ARGUMENTS}) RETURNS DOUBLE
        COMMENT 'Metres from a valid position to the centre of the cell some rows and columns from its own.'
        RETURN if({_POINT.is_valid()}, {_POINT.metres_to(_CELL.centre())}, NULL)""",
    "proximity_score": f"""(feet DOUBLE) RETURNS INT
        COMMENT 'The tier of a distance taken to the nearest whole foot; an unknown distance is far.'
        RETURN {proximity_tier("feet")}""",
    "normalize_address": f"""(address STRING) RETURNS STRING
        COMMENT 'The address in a form that ignores case, spacing and the way a unit sign is written.'
        RETURN {normalize_address_sql("address")}""",
    "grid_encode": f"""({_CELL_ARGUMENTS}) RETURNS BIGINT
        COMMENT 'The code of the cell some rows and columns from that of a position; null off the map.'
        RETURN if({_CELL_IS_VALID}, {_CELL.code()}, NULL)""",
    "grid_circle_intersects": f"""({_CELL_ARGUMENTS}, radius_m DOUBLE) RETURNS BOOLEAN
        COMMENT 'Whether a circle around a position touches the cell some rows and columns from its own.'
        RETURN if({_CELL_IS_VALID}, {_POINT.is_within("radius_m", _CELL.nearest_to(_POINT))}, false)""",
    "grid_offsets_radius": """(reach INT) RETURNS TABLE (offset_lat INT, offset_lon INT)
        COMMENT 'All offsets of at most so many rows and columns.'
        RETURN SELECT offset_lat, explode(sequence(-reach, reach))
            FROM (SELECT explode(sequence(-reach, reach)) AS offset_lat)""",
    "ip_to_long": f"""(address STRING) RETURNS BIGINT
        COMMENT 'The number of a dotted IPv4 address; null for any other text.'
        RETURN {ipv4_to_long_sql("address")}""",
}


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named functions (all by default) in this session, replacing any existing definitions."""
    for name in names or SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{SQL_FUNCTIONS[name]}")
