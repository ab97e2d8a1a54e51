"""DuckDB reference queries for the campaign jobs."""

from catchment.plans.duckdb_terms import (
    ADDRESSABLE,
    CELL_CENTRE,
    IN_USE,
    KNOWN_DEVICE,
    MATCHES,
    OPTED_OUT,
    CELL_ID_FROM_POSITION,
    geofence_cells,
    valid_position,
)
from catchment.plans.households.duckdb_sql import DEVICE_HOME_PARCELS

_CAMPAIGN_MATCHES = f"""(
    SELECT DISTINCT c.campaign_id, m.device_id, m.location_id
    FROM campaigns c JOIN {MATCHES} m USING (list_id)
    WHERE observation_date >= start_date AND (end_date IS NULL OR observation_date <= end_date))"""

JANUARY_PERFORMANCE_REPORT = f"""
    SELECT campaign_id, campaign_name, total_impressions, total_reach, mobile_impressions, desktop_impressions,
        attributed_visits, DATE '2020-01-31' AS report_date
    FROM campaigns
    LEFT JOIN (
        SELECT campaign_id, count(*) AS total_impressions,
            count(DISTINCT (device_id, impression_date)) FILTER (device_id IS NOT NULL) AS total_reach,
            count(*) FILTER (channel = 'mobile') AS mobile_impressions,
            count(*) FILTER (channel = 'desktop') AS desktop_impressions
        FROM impressions GROUP BY campaign_id) USING (campaign_id)
    LEFT JOIN (
        SELECT campaign_id, count(DISTINCT device_id) AS attributed_visits
        FROM store_visits WHERE NOT {OPTED_OUT} GROUP BY campaign_id) USING (campaign_id)
    WHERE status = 'active' AND start_date <= DATE '2020-01-31'"""

CAMPAIGN_REACH_CURVE = """
    SELECT *, sum(new_devices) OVER (PARTITION BY campaign_id ORDER BY impression_date)::BIGINT AS cumulative_reach
    FROM (
        SELECT campaign_id, impression_date, count(DISTINCT impression_id) AS impressions,
            count(DISTINCT device_id) AS daily_reach,
            count(DISTINCT device_id) FILTER (impression_date = first_day) AS new_devices
        FROM (SELECT *, min(impression_date) OVER (PARTITION BY campaign_id, device_id) AS first_day FROM impressions)
        WHERE campaign_id IS NOT NULL AND impression_date IS NOT NULL
        GROUP BY campaign_id, impression_date)"""

CAMPAIGN_FREQUENCY = f"""
    SELECT campaign_id, least(seen, 10)::INT AS frequency, count(*) AS devices, sum(seen)::BIGINT AS impressions,
        count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS device_share
    FROM (
        SELECT campaign_id, count(DISTINCT impression_id) AS seen FROM impressions
        WHERE campaign_id IS NOT NULL AND {KNOWN_DEVICE} GROUP BY campaign_id, device_id)
    GROUP BY campaign_id, frequency"""

CAMPAIGN_HOME_REACH = f"""
    SELECT campaign_id, count(DISTINCT parcel_id) AS homes, count(DISTINCT device_id) AS devices,
        count(*) AS impressions, max(at_home) AS top_home_frequency
    FROM (
        SELECT *, count(*) OVER (PARTITION BY campaign_id, parcel_id) AS at_home
        FROM (SELECT DISTINCT * FROM impressions) JOIN ({DEVICE_HOME_PARCELS}) USING (device_id))
    WHERE campaign_id IS NOT NULL GROUP BY campaign_id"""

IMPRESSION_GRID_CELLS = f"""
    SELECT *, {CELL_CENTRE[0]} AS centre_lat, {CELL_CENTRE[1]} AS centre_lon
    FROM (
        SELECT DISTINCT impression_id, CASE WHEN {valid_position()} THEN {CELL_ID_FROM_POSITION} END AS grid_cell_id
        FROM impressions)"""

GEOFENCED_IMPRESSION_SHARE = f"""
    SELECT campaign_id, count(DISTINCT impression_id) AS located,
        count(DISTINCT impression_id) FILTER (location_id IS NOT NULL) AS in_fence,
        in_fence / nullif(located, 0) AS in_fence_share
    FROM campaigns
    LEFT JOIN (
        SELECT impression_id, campaign_id, {CELL_ID_FROM_POSITION} AS grid_cell_id FROM impressions WHERE {valid_position()}
    ) USING (campaign_id)
    LEFT JOIN {geofence_cells(IN_USE, 14)} USING (list_id, grid_cell_id)
    GROUP BY campaign_id"""

ALL_CAMPAIGNS_DELIVERY = f"""
    SELECT campaign_id, count(DISTINCT device_id) AS unique_devices, count(location_id) AS total_visits,
        count(DISTINCT location_id) AS visited_locations
    FROM campaigns LEFT JOIN {_CAMPAIGN_MATCHES} USING (campaign_id)
    WHERE status = 'active' GROUP BY campaign_id"""

CAMPAIGN_VISIT_LIFT = f"""
    SELECT campaign_id, count(saw_ad) AS exposed, count(saw_ad AND visited) AS exposed_visitors,
        count(device_id) - exposed AS control, count(visited) - exposed_visitors AS control_visitors,
        (exposed_visitors / nullif(exposed, 0)) / nullif(control_visitors / nullif(control, 0), 0) AS lift
    FROM (SELECT campaign_id FROM campaigns WHERE status = 'active')
    LEFT JOIN (
        SELECT DISTINCT device_id FROM device_signals WHERE source_type = 'primary' AND {KNOWN_DEVICE}) ON true
    LEFT JOIN (SELECT DISTINCT campaign_id, device_id, true AS saw_ad FROM impressions)
        USING (campaign_id, device_id)
    LEFT JOIN (SELECT DISTINCT campaign_id, device_id, true AS visited FROM {_CAMPAIGN_MATCHES})
        USING (campaign_id, device_id)
    GROUP BY campaign_id"""

LAST_TOUCH_ATTRIBUTION = f"""
    SELECT v.*, count(impression_id) OVER visit AS touches, impression_id, channel,
        visit_ts - impression_ts AS lag_seconds
    FROM (
        SELECT DISTINCT * FROM store_visits
        WHERE campaign_id IS NOT NULL AND visit_ts IS NOT NULL AND {ADDRESSABLE}) v
    LEFT JOIN (SELECT DISTINCT * FROM impressions) i ON i.campaign_id = v.campaign_id
        AND i.device_id = v.device_id AND impression_ts BETWEEN visit_ts - 1209600 AND visit_ts
    WINDOW visit AS (PARTITION BY v.campaign_id, v.device_id, location_id, visit_ts)
    QUALIFY row_number() OVER (visit ORDER BY impression_ts DESC, impression_id DESC) = 1"""

REPORTED_VISIT_VERIFICATION = f"""
    SELECT campaign_id, count(*) AS reported, count(*) FILTER (is_checkable) AS checkable,
        count(*) FILTER (is_checkable AND is_backed) AS confirmed
    FROM (
        SELECT campaign_id, {KNOWN_DEVICE} AND location_id IS NOT NULL AND visit_ts IS NOT NULL AS is_checkable,
            EXISTS (
                FROM {MATCHES} m WHERE m.device_id = v.device_id AND m.location_id = v.location_id
                    AND abs(observation_ts::HUGEINT - visit_ts) <= 1800) AS is_backed
        FROM (SELECT DISTINCT * FROM store_visits) v)
    GROUP BY campaign_id"""
