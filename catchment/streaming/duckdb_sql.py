"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from catchment.plans.duckdb_terms import KNOWN_DEVICE, MATCHES, VALID_CELL
from catchment.plans.locations.duckdb_sql import SYNCED_LISTS
from catchment.plans.signals.duckdb_sql import CELL_METRICS, SIGNAL_COLUMNS
from catchment.plans.visits.duckdb_sql import stays

STREAM_SIGNAL_INGEST = f"""
    SELECT DISTINCT {SIGNAL_COLUMNS} FROM device_signals
    WHERE device_id <> '' AND {VALID_CELL} AND observation_date IS NOT NULL
        AND received_ts::HUGEINT - observation_ts BETWEEN 0 AND 604800"""

STREAM_DAILY_CELL_METRICS = CELL_METRICS

STREAM_FIRST_VISITS = f"""
    SELECT device_id, location_id, observation_ts, grid_cell_id FROM {MATCHES} WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id, location_id ORDER BY observation_ts NULLS LAST, grid_cell_id) = 1"""

STREAM_DWELL_VISITS = f"""
    SELECT * EXCLUDE (pings) FROM ({stays("received_ts::HUGEINT - observation_ts BETWEEN 0 AND 172800")})"""

STREAM_CAMPAIGN_PACING = """
    SELECT campaign_id, impression_ts - (impression_ts % 3600 + 3600) % 3600 AS hour_ts, count(*) AS impressions,
        count(*) FILTER (channel = 'mobile') AS mobile_impressions,
        count(*) FILTER (channel = 'desktop') AS desktop_impressions
    FROM (SELECT DISTINCT * FROM impressions) JOIN campaigns USING (campaign_id)
    WHERE status = 'active' AND impression_ts IS NOT NULL
    GROUP BY campaign_id, hour_ts"""

STREAM_EXPOSED_VISITS = f"""
    SELECT DISTINCT impression_id, location_id, visit_ts, campaign_id, device_id,
        visit_ts - impression_ts AS lag_seconds
    FROM impressions JOIN store_visits USING (campaign_id, device_id)
    WHERE {KNOWN_DEVICE} AND visit_ts::HUGEINT - impression_ts BETWEEN 0 AND 86400"""

STREAM_LIST_STATUS_SYNC = f"SELECT list_id, status, status_ts FROM ({SYNCED_LISTS})"
