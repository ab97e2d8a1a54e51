"""DuckDB reference queries that define the expected output of the signal jobs."""

from catchment.plans.duckdb_terms import (
    CELL_CENTRE,
    CELL_COL,
    CELL_ROW,
    KNOWN_DEVICE,
    VALID_CELL,
    connected_components,
    distance_metres,
)

SIGNAL_COLUMNS = "device_id, grid_cell_id, observation_ts, source_type, ip_address, observation_date, campaign_id"

CELL_METRICS = """
    SELECT observation_date, grid_cell_id, count(DISTINCT device_id) AS unique_devices, count(*) AS total_signals,
        min(observation_ts) AS first_seen, max(observation_ts) AS last_seen
    FROM device_signals WHERE observation_date IS NOT NULL GROUP BY observation_date, grid_cell_id"""

DAILY_CELL_METRICS = f"""
    SELECT * EXCLUDE (observation_date) FROM ({CELL_METRICS}) WHERE observation_date = DATE '2020-01-15'"""

DAILY_CELL_BACKFILL = f"""
    SELECT * FROM ({CELL_METRICS}) WHERE observation_date BETWEEN DATE '2019-12-23' AND DATE '2020-02-09'"""

LATE_SIGNAL_MERGE = f"""
    SELECT observation_date, count(*) FILTER (was_stored) AS rows_before,
        count(*) FILTER (NOT was_stored) AS rows_added, count(*) AS rows_after
    FROM (SELECT {SIGNAL_COLUMNS}, bool_or(received_ts < 1579132800) AS was_stored FROM device_signals GROUP BY ALL)
    GROUP BY observation_date"""

EXTERNAL_OBSERVATION_TABLE = """
    SELECT device_id, grid_cell_id, observation_ts, source_type, ip_address FROM device_signals"""

SIGNAL_QUALITY_REPORT = f"""
    SELECT observation_date, source_type, count(*) AS total_rows,
        count(*) - count(DISTINCT ({SIGNAL_COLUMNS})) AS repeated_rows,
        count(*) FILTER (NOT {KNOWN_DEVICE}) AS unknown_device,
        count(*) FILTER (({VALID_CELL}) IS NOT TRUE) AS bad_cell,
        count(*) FILTER ((observation_ts - epoch(observation_date) BETWEEN 0 AND 86399) IS NOT TRUE) AS bad_time,
        count(*) FILTER (received_ts::HUGEINT - observation_ts > 86400) AS late_rows
    FROM device_signals GROUP BY observation_date, source_type"""

SIGNAL_IP_NUMBERS = r"""
    SELECT device_id, observation_ts, ip_address,
        CASE WHEN list_max(n) <= 255 THEN ((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4] END AS ip_long
    FROM (
        SELECT *, CASE WHEN regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
            THEN string_split(ip_address, '.')::BIGINT[] END AS n
        FROM device_signals)"""

IMPOSSIBLE_TRAVEL = f"""
    WITH points AS (
        SELECT DISTINCT device_id, observation_ts, grid_cell_id, {CELL_CENTRE[0]} AS lat, {CELL_CENTRE[1]} AS lon
        FROM device_signals WHERE device_id IS NOT NULL AND observation_ts IS NOT NULL AND {VALID_CELL}),
    track AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY observation_ts, grid_cell_id) AS n FROM points),
    hops AS (
        SELECT a.device_id, {distance_metres("a.lat", "a.lon", "b.lat", "b.lon")} AS metres,
            metres > 1000 AND metres > 300 * (b.observation_ts::HUGEINT - a.observation_ts) AS is_impossible
        FROM track a JOIN track b ON a.device_id = b.device_id AND b.n = a.n + 1)
    SELECT device_id, count(*) AS hops, count(*) FILTER (is_impossible) AS impossible_hops,
        max(metres) FILTER (is_impossible) AS longest_m
    FROM hops GROUP BY device_id HAVING impossible_hops > 0"""

CELL_DENSITY_PYRAMID = f"""
    SELECT accuracy, floor({CELL_ROW} / side)::BIGINT AS cell_row, floor({CELL_COL} / side)::BIGINT AS cell_col,
        count(*) AS total_signals, count(DISTINCT device_id) AS unique_devices
    FROM device_signals, (VALUES (3, 10), (2, 100), (1, 1000)) AS levels(accuracy, side)
    WHERE {VALID_CELL} GROUP BY ALL"""

_DENSE_BLOCKS = f"""
    SELECT [floor({CELL_ROW} / 10)::BIGINT, floor({CELL_COL} / 10)::BIGINT] AS block,
        list(DISTINCT device_id) AS devices
    FROM device_signals WHERE {KNOWN_DEVICE} AND {VALID_CELL} GROUP BY block HAVING len(devices) >= 5"""

_ADJACENT_BLOCKS = f"""
    SELECT x.block, y.block FROM ({_DENSE_BLOCKS}) x JOIN ({_DENSE_BLOCKS}) y
        ON y.block[1] BETWEEN x.block[1] - 1 AND x.block[1] + 1 AND abs(x.block[2] - y.block[2]) <= 1"""

SIGNAL_HOTSPOTS = f"""
    SELECT cluster_id[1] AS block_row, cluster_id[2] AS block_col, count(*) AS blocks,
        list_unique(flatten(list(devices)))::BIGINT AS devices
    FROM ({connected_components("block", nodes=_DENSE_BLOCKS, edges=_ADJACENT_BLOCKS)}) JOIN ({_DENSE_BLOCKS}) USING (block)
    GROUP BY cluster_id"""
