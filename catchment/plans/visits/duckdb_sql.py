"""DuckDB reference queries that define the expected output of the visit jobs."""

from catchment.plans.duckdb_terms import (
    ADDRESSABLE,
    CELL_CENTRE,
    FLIGHT_MATCHES,
    HOME_CELLS,
    IN_USE,
    KNOWN_DEVICE,
    LIST_VISITORS,
    MATCHES,
    geofence_cells,
    distance_metres,
    proximity_tier,
    upper_trim,
)


def stays(condition: str) -> str:
    """Return SQL that sessionizes timestamped matches with a valid device ID into visits, filtered by ``condition``."""
    return f"""
    WITH pings AS (
        SELECT DISTINCT device_id, location_id, observation_ts AS ts FROM {MATCHES}
        WHERE {KNOWN_DEVICE} AND observation_ts IS NOT NULL AND {condition}),
    gaps AS (
        SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY device_id, location_id ORDER BY ts) AS gap FROM pings),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY device_id, location_id ORDER BY ts) AS visit
        FROM gaps)
    SELECT device_id, location_id, min(ts) AS start_ts, max(ts) AS end_ts,
        max(ts) - min(ts) AS dwell_seconds, count(*) AS pings
    FROM numbered GROUP BY device_id, location_id, visit"""


CAMPAIGN_GRID_CELLS = f"""
    SELECT location_id, grid_cell_id, offset_lat::INT AS offset_lat, offset_lon::INT AS offset_lon,
        list_id, region_id, region_name, {upper_trim("location_name")} AS location_name, store_code,
        {upper_trim("coalesce(address_1, '') || ' ' || coalesce(address_2, '')")} AS full_address,
        {upper_trim("city")} AS city, state, zip, {proximity_tier("distance_m")} AS proximity_tier, 2 AS visit_flag
    FROM {geofence_cells(f"{IN_USE} AND list_id = 5627", 14)}"""

VISIT_MATCHES = f"""
    SELECT device_id, location_id,
        row_number() OVER (
            PARTITION BY device_id, location_id ORDER BY observation_ts NULLS LAST, grid_cell_id
        ) AS visit_sequence,
        observation_ts, grid_cell_id, {upper_trim("location_name")} AS location_name, region_name,
        {proximity_tier("distance_m")} AS proximity_tier
    FROM {FLIGHT_MATCHES}"""

VISIT_DISTANCES = f"SELECT device_id, observation_ts, grid_cell_id, location_id, distance_m FROM {FLIGHT_MATCHES}"

FIRST_VISITS = (
    f"SELECT * EXCLUDE (visit_sequence) FROM ({VISIT_MATCHES}) WHERE visit_sequence = 1"
)

CAMPAIGN_AUDIENCE = f"""
    SELECT device_id, 'visit_based' AS source FROM ({FIRST_VISITS})
    UNION ALL
    SELECT device_id, feed FROM audience_feeds WHERE feed IN ('ip_matched', 'lookalike')"""

CAMPAIGN_DELIVERY = f"""
    SELECT region_name, location_name, count(DISTINCT device_id) AS unique_devices, count(*) AS total_visits,
        min(observation_ts) AS first_visit, max(observation_ts) AS last_visit
    FROM ({FIRST_VISITS})
    GROUP BY ROLLUP (region_name, location_name) HAVING count(*) > 0"""

DWELL_VISITS = stays("true")

LOCATION_FOOTFALL_TREND = f"""
    WITH days AS (
        SELECT DISTINCT location_id, device_id, observation_date,
            min(observation_date) OVER (PARTITION BY location_id, device_id) AS first_day
        FROM {MATCHES} WHERE {KNOWN_DEVICE} AND observation_date IS NOT NULL)
    SELECT location_id, observation_date, count(*) AS visitors,
        count(*) FILTER (observation_date = first_day) AS new_visitors,
        (SELECT count(DISTINCT w.device_id) FROM days w
         WHERE w.location_id = d.location_id
            AND w.observation_date BETWEEN d.observation_date - 6 AND d.observation_date) AS visitors_7d
    FROM days d GROUP BY location_id, observation_date"""

STAFF_AND_RESIDENTS = f"""
    WITH seen AS (
        SELECT device_id, location_id, floor((observation_ts - 21600) / 86400) AS day,
            bool_or((observation_ts % 86400 + 86400) % 86400 < 21600) AS overnight,
            max(observation_ts) - min(observation_ts) AS span
        FROM {MATCHES} WHERE {ADDRESSABLE} AND observation_ts IS NOT NULL GROUP BY ALL),
    periods AS (
        SELECT device_id, location_id, count(*) AS days, count(*) FILTER (s.span >= 7200 AND NOT s.overnight) AS shifts,
            count(*) FILTER (s.overnight) AS nights
        FROM seen last JOIN seen s USING (device_id, location_id)
        WHERE last.day - s.day BETWEEN 0 AND 27 GROUP BY device_id, location_id, last.day)
    SELECT *, CASE WHEN nights >= 3 THEN 'resident' ELSE 'staff' END AS role
    FROM periods WHERE days >= 8 AND (nights >= 3 OR shifts >= 3)
    QUALIFY row_number() OVER (PARTITION BY device_id, location_id ORDER BY nights DESC, shifts DESC, days DESC) = 1"""

NEAREST_LOCATION_SIGNALS = f"""
    SELECT device_id, observation_ts, grid_cell_id, location_id, distance_m, candidates
    FROM device_signals JOIN (
        SELECT grid_cell_id, location_id, distance_m, count(*) OVER (PARTITION BY grid_cell_id) AS candidates
        FROM {geofence_cells(IN_USE, 14)}
        QUALIFY row_number() OVER (PARTITION BY grid_cell_id ORDER BY distance_m, location_id) = 1
    ) USING (grid_cell_id)
    WHERE source_type = 'primary'"""

LIST_CROSS_VISITATION = f"""
    WITH visitors AS (SELECT *, count(*) OVER (PARTITION BY list_id) AS devices FROM {LIST_VISITORS})
    SELECT a.list_id AS list_a, b.list_id AS list_b, a.devices AS devices_a, b.devices AS devices_b,
        count(*) AS shared_devices, count(*) / (a.devices + b.devices - count(*)) AS jaccard
    FROM visitors a JOIN visitors b ON a.device_id = b.device_id AND a.list_id < b.list_id
    GROUP BY a.list_id, b.list_id, a.devices, b.devices"""

TRADE_AREA_DISTANCES = f"""
    SELECT location_id, len(trips) AS visitors,
        trips[(len(trips) + 1) // 2] AS median_m, trips[(4 * len(trips) + 4) // 5] AS p80_m
    FROM (
        SELECT location_id, list_sort(list({distance_metres("lat", "lon", *CELL_CENTRE)})) AS trips
        FROM (SELECT DISTINCT device_id, location_id, lat, lon FROM {MATCHES})
        JOIN {HOME_CELLS} USING (device_id)
        GROUP BY location_id)"""
