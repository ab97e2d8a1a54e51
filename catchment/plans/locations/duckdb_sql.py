"""DuckDB reference queries that define the expected output of the location jobs."""

from catchment.plans.duckdb_terms import (
    IN_USE,
    clean_address,
    connected_components,
    geofence_cells,
    distance_metres,
    proximity_tier,
    upper_trim,
    valid_position,
)

_A_TO_B_DISTANCE = distance_metres("a.lat", "a.lon", "b.lat", "b.lon")
_STORED_CELLS = geofence_cells("true", 16, "mapped_lat", "mapped_lon")

GRID_CELL_MAP_REBUILD = f"""
    SELECT grid_cell_id, location_id AS point_id, list_id, distance_m FROM {geofence_cells("list_id = 1528", 16)}"""

CELL_MAP_REFRESH = f"""
    SELECT location_id AS point_id, grid_cell_id,
        CASE WHEN s.distance_m IS NULL THEN 'insert' WHEN w.distance_m IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        w.distance_m
    FROM {geofence_cells("true", 16)} w FULL JOIN {_STORED_CELLS} s USING (location_id, grid_cell_id)
    WHERE change_type <> 'update' OR w.lat <> s.mapped_lat OR w.lon <> s.mapped_lon"""

LOCATION_FUNCTIONS_IN_SQL = f"""
    SELECT location_id,
        CASE WHEN {valid_position()} AND {valid_position("mapped_lat", "mapped_lon")}
            THEN {distance_metres("lat", "lon", "mapped_lat", "mapped_lon")} END AS moved_m,
        CASE WHEN {valid_position()}
            THEN {distance_metres("lat", "lon", "(floor(lat * 10000) + 1.5) / 10000", "(floor(lon * 10000) + 1.5) / 10000")}
        END AS offset_m,
        {proximity_tier("offset_m")} AS proximity_tier, {clean_address("address_1")} AS address_clean
    FROM target_locations"""

SYNCED_LISTS = """
    SELECT l.* REPLACE (CASE WHEN m.status <> coalesce(l.status, '') THEN m.status ELSE l.status END AS status),
        l.status AS previous_status, m.sent_ts AS status_ts
    FROM location_lists l LEFT JOIN (
        FROM list_updates WHERE origin = 'feed' AND status IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY sent_ts DESC NULLS LAST, status) = 1
    ) m ON m.list_id = l.list_id"""

LIST_STATUS_SYNC = f"""
    SELECT list_id, previous_status, status, status IS DISTINCT FROM previous_status AS changed
    FROM ({SYNCED_LISTS})"""


def _stale_lists_query(lists_relation: str) -> str:
    return f"""
    SELECT l.list_id, l.load_date, l.last_update,
        p.load_date AS snapshot_load_date, p.last_update AS snapshot_last_update
    FROM {lists_relation} l LEFT JOIN list_updates p ON p.list_id = l.list_id AND p.origin = 'snapshot'
    WHERE l.status = 'OK' AND coalesce(l.load_date, p.load_date, DATE '2000-01-01') < coalesce(
        CASE WHEN l.last_update IS NOT NULL AND p.last_update IS NOT NULL
            THEN greatest(l.last_update, p.last_update) END,
        l.load_date, p.load_date, DATE '2000-01-02')"""


STALE_LISTS = _stale_lists_query("location_lists")

UNMAPPED_LISTS = f"""
    SELECT * FROM location_lists
    SEMI JOIN (FROM target_locations ANTI JOIN {_STORED_CELLS} USING (location_id)) USING (list_id)"""

LOCATION_LIST_MAINTENANCE = f"""
    SELECT list_id, status, load_date, last_update,
        list_id IN (SELECT list_id FROM ({_stale_lists_query(f"({SYNCED_LISTS})")})) AS is_stale,
        list_id IN (SELECT list_id FROM ({UNMAPPED_LISTS})) AS is_unmapped,
        NULL::VARCHAR AS process_step
    FROM ({SYNCED_LISTS})"""

FEBRUARY_LIST_REPROCESSING = f"""
    WITH points AS (
        SELECT list_id, coalesce(s.n, 0) AS stored, coalesce(w.n, 0) AS wanted FROM target_locations
        LEFT JOIN (SELECT location_id, count(*) AS n FROM {_STORED_CELLS} GROUP BY ALL) s USING (location_id)
        LEFT JOIN (SELECT location_id, count(*) AS n FROM {geofence_cells("true", 16)} GROUP BY ALL) w USING (location_id)),
    lists AS (
        SELECT list_id, load_date AS old_date,
            list_id IN (SELECT list_id FROM ({STALE_LISTS}) UNION SELECT list_id FROM ({UNMAPPED_LISTS})) AS reprocessed
        FROM location_lists)
    SELECT list_id, reprocessed, if(reprocessed, DATE '2020-02-10', old_date) AS load_date,
        coalesce(sum(stored), 0)::BIGINT AS cells_before,
        coalesce(sum(if(reprocessed, wanted, stored)), 0)::BIGINT AS cells_after,
        count(*) FILTER (stored = 0) AS unmapped_before,
        count(*) FILTER (if(reprocessed, wanted, stored) = 0) AS unmapped_after
    FROM lists LEFT JOIN points USING (list_id) GROUP BY list_id, reprocessed, old_date"""

LIST_STATUS_HISTORY = """
    SELECT list_id, sent_ts AS valid_from_ts,
        lead(sent_ts) OVER (PARTITION BY list_id ORDER BY sent_ts) AS valid_to_ts, lowest AS status
    FROM (
        SELECT list_id, sent_ts, min(status) AS lowest FROM list_updates
        WHERE origin = 'feed' AND list_id IS NOT NULL AND status IS NOT NULL AND sent_ts IS NOT NULL
        GROUP BY list_id, sent_ts
        QUALIFY lowest IS DISTINCT FROM lag(lowest) OVER (PARTITION BY list_id ORDER BY sent_ts))"""

GEOFENCE_OVERLAPS = f"""
    WITH cells AS MATERIALIZED {geofence_cells(IN_USE, 14)}
    SELECT a.location_id AS location_a, b.location_id AS location_b, count(*) AS shared_cells,
        {_A_TO_B_DISTANCE} AS distance_m, coalesce(a.list_id = b.list_id, false) AS same_list
    FROM cells a JOIN cells b ON a.grid_cell_id = b.grid_cell_id AND a.location_id < b.location_id
    GROUP BY ALL"""

NEAREST_RIVAL_LOCATION = f"""
    WITH taken AS MATERIALIZED (FROM target_locations WHERE {IN_USE} AND list_id IS NOT NULL AND {valid_position()}),
    rivals AS (
        SELECT a.location_id, b.location_id AS rival_id, {_A_TO_B_DISTANCE} AS metres
        FROM taken a JOIN taken b ON a.list_id <> b.list_id WHERE metres <= 5000)
    SELECT location_id, count(rival_id) AS rivals, first(rival_id ORDER BY metres, rival_id) AS rival_id,
        min(metres) AS distance_m
    FROM taken LEFT JOIN rivals USING (location_id) GROUP BY location_id"""

_DUPLICATE_LOCATION_PAIRS = f"""
    WITH named AS MATERIALIZED (
        SELECT location_id, lat, lon, {upper_trim("location_name")} AS name FROM target_locations
        WHERE {valid_position()} AND name <> '')
    SELECT a.location_id, b.location_id FROM named a JOIN named b USING (name) WHERE {_A_TO_B_DISTANCE} <= 30"""

DUPLICATE_LOCATION_GROUPS = f"""
    SELECT location_id, cluster_id AS group_id, cluster_size AS group_size
    FROM ({connected_components("location_id", nodes="FROM target_locations", edges=_DUPLICATE_LOCATION_PAIRS)})"""
