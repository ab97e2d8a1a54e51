"""Shared SQL fragments for the DuckDB reference queries.

Each job package has a ``duckdb_sql.py`` that defines the expected output of its jobs with default parameters.
That SQL favours readability over speed and shares no code or constants with the jobs, so the tests can use it
as an independent reference implementation.
"""

KNOWN_DEVICE = (
    "coalesce(device_id NOT IN ('', '00000000-0000-0000-0000-000000000000'), false)"
)
OPTED_OUT = "coalesce(device_id IN (SELECT device_id FROM audience_feeds WHERE feed = 'suppression'), false)"
ADDRESSABLE = f"{KNOWN_DEVICE} AND NOT {OPTED_OUT}"

VALID_CELL = "grid_cell_id BETWEEN 0 AND 6479999999999"
CELL_ROW = "(grid_cell_id // 3600000 - 900000)"
CELL_COL = "(grid_cell_id % 3600000 - 1800000)"
CELL_CENTRE = (
    f"(({CELL_ROW}::DOUBLE + 0.5) / 10000)",
    f"(({CELL_COL}::DOUBLE + 0.5) / 10000)",
)
CELL_ID_FROM_POSITION = "try_cast((floor(lat * 10000) + 900000) * 3600000 + floor(lon * 10000) + 1800000 AS BIGINT)"

IS_NIGHTTIME = "(floor(observation_ts / 3600)::BIGINT % 24 + 24) % 24 IN (22, 23, 0, 1, 2, 3, 4, 5)"
IN_USE = "status IN (0, 2, 3, 5)"


def valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Return a SQL predicate that checks both coordinates are in range. It never evaluates to null."""
    in_range = f"{lat} >= -90 AND {lat} < 90 AND {lon} >= -180 AND {lon} < 180"
    return f"coalesce(isfinite({lat} + {lon}) AND {in_range}, false)"


def distance_metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in metres between two valid positions."""
    return f"""(12742000 * asin(sqrt(least(1,
        pow(sin(radians({lat1} - {lat2}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon1} - {lon2}) / 2), 2)))))"""


def proximity_tier(distance: str) -> str:
    """Return SQL that maps a distance in metres to its proximity tier."""
    return f"CASE WHEN floor({distance} * 3.28084 + 0.5) <= 65 THEN 3 ELSE 4 END"


def upper_trim(text: str) -> str:
    """Return SQL that uppercases a string and trims leading and trailing spaces."""
    return f"upper(trim({text}, ' '))"


def clean_address(text: str) -> str:
    """Return SQL that normalizes an address."""
    single_spaced = rf"regexp_replace({text}, '[ \t\n\v\f\r]+', ' ', 'g')"
    return upper_trim(
        rf"regexp_replace(regexp_replace({single_spaced}, '# *', 'UNIT ', 'g'), '\.\z', '')"
    )


def geofence_cells(
    condition: str, max_offset: int, lat: str = "lat", lon: str = "lon"
) -> str:
    """Return a subquery with one row per selected location and geofence cell, with ``distance_m`` to the cell centre."""
    nearest_lat = f"least(greatest({lat}, cell_row / 10000), (cell_row + 1) / 10000)"
    nearest_lon = f"least(greatest({lon}, cell_col / 10000), (cell_col + 1) / 10000)"
    return f"""(
        SELECT *,
            ((cell_row + 900000) * 3600000 + (cell_col + 5400000) % 3600000)::BIGINT AS grid_cell_id,
            {distance_metres(lat, lon, "((cell_row + 0.5) / 10000)", "((cell_col + 0.5) / 10000)")} AS distance_m
        FROM (
            SELECT *, floor({lat} * 10000) + offset_lat AS cell_row, floor({lon} * 10000) + offset_lon AS cell_col
            FROM target_locations,
                generate_series(-{max_offset}, {max_offset}) AS north(offset_lat),
                generate_series(-{max_offset}, {max_offset}) AS east(offset_lon)
            WHERE {condition} AND {valid_position(lat, lon)})
        WHERE cell_row BETWEEN -900000 AND 899999 AND {distance_metres(lat, lon, nearest_lat, nearest_lon)} <= 91.44)"""


def connected_components(node_col: str, nodes: str, edges: str) -> str:
    """Return SQL that labels each node with its component's smallest node and size; ``edges`` must be symmetric."""
    return f"""
    WITH RECURSIVE edges(a, b) AS MATERIALIZED ({edges}),
    reached(node, origin) AS (
        SELECT {node_col}, {node_col} FROM ({nodes})
        UNION
        SELECT b, origin FROM reached JOIN edges ON a = node WHERE b > origin)
    SELECT node AS {node_col}, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY node"""


MATCHES = f"""(
    SELECT * FROM device_signals JOIN {geofence_cells(IN_USE, 14)} USING (grid_cell_id)
    WHERE source_type = 'primary')"""

FLIGHT_MATCHES = f"""(
    SELECT * FROM {MATCHES}
    WHERE list_id = 5627 AND observation_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31')"""

LIST_VISITORS = f"(SELECT DISTINCT list_id, device_id FROM {MATCHES} WHERE list_id IS NOT NULL AND {KNOWN_DEVICE})"

PARCELS_NEAR_CELLS = f"""(
    SELECT grid_cell_id, parcel_id, min(metres) AS distance_m,
        row_number() OVER (PARTITION BY grid_cell_id ORDER BY min(metres), parcel_id)::INT AS distance_rank
    FROM (
        SELECT grid_cell_id, parcel_id, {distance_metres(*CELL_CENTRE, "lat", "lon")} AS metres
        FROM (SELECT DISTINCT grid_cell_id, {CELL_CENTRE[0]} AS centre FROM device_signals WHERE {VALID_CELL})
        JOIN parcels ON lat BETWEEN centre - 0.001 AND centre + 0.001
        WHERE {valid_position()})
    WHERE metres <= 100
    GROUP BY grid_cell_id, parcel_id)"""

NEAREST_PARCELS = f"(SELECT grid_cell_id, parcel_id, distance_m FROM {PARCELS_NEAR_CELLS} WHERE distance_rank = 1)"

HOME_CELLS = f"""(
    SELECT device_id, grid_cell_id FROM device_signals
    WHERE {ADDRESSABLE} AND {VALID_CELL} AND {IS_NIGHTTIME}
    GROUP BY device_id, grid_cell_id
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY count(DISTINCT observation_ts) DESC, grid_cell_id) = 1)"""
