"""Expected results of the audience jobs, expressed as DuckDB SQL queries."""

from catchment.plans.duckdb_terms import (
    ADDRESSABLE,
    FLIGHT_MATCHES,
    HOME_CELLS,
    KNOWN_DEVICE,
    LIST_VISITORS,
    MATCHES,
    NEAREST_PARCELS,
    OPTED_OUT,
)
from catchment.plans.households.duckdb_sql import HOUSEHOLD_GRAPH_BUILD, SMALL_NETWORKS
from catchment.plans.visits.duckdb_sql import CAMPAIGN_AUDIENCE

DELIVERABLE_AUDIENCE = f"""
    SELECT device_id,
        arg_min(source, list_position(['visit_based', 'ip_matched', 'lookalike'], source)) AS source,
        count(DISTINCT source)::INT AS source_count
    FROM ({CAMPAIGN_AUDIENCE}) WHERE {ADDRESSABLE} GROUP BY device_id"""

IP_MATCHED_AUDIENCE = f"""
    WITH members AS (
        SELECT *, device_id IN (SELECT device_id FROM {FLIGHT_MATCHES} WHERE {KNOWN_DEVICE}) AS is_visitor
        FROM ({SMALL_NETWORKS}))
    SELECT other.device_id, count(DISTINCT ip_address) AS shared_addresses,
        count(DISTINCT visitor.device_id) AS linked_visitors
    FROM members other JOIN members visitor USING (ip_address)
    WHERE visitor.is_visitor AND NOT other.is_visitor
    GROUP BY other.device_id"""

HOUSEHOLD_AUDIENCE = f"""
    SELECT household_id, count(DISTINCT device_id) AS devices
    FROM {HOME_CELLS} JOIN {NEAREST_PARCELS} USING (grid_cell_id) JOIN parcels USING (parcel_id)
    WHERE household_id IS NOT NULL AND device_id IN (SELECT device_id FROM {FLIGHT_MATCHES})
    GROUP BY household_id"""

WEEKLY_SEGMENT_VALIDATION = """
    SELECT *, format('Records: {}; seg_a: {}; seg_b: {}; seg_c: {}', total_records, seg_a, seg_b, seg_c) AS message
    FROM (
        SELECT count(*) AS total_records,
            count(DISTINCT device_id) FILTER (segment = 'segment_a') AS seg_a,
            count(DISTINCT device_id) FILTER (segment = 'segment_b') AS seg_b,
            count(DISTINCT device_id) FILTER (segment = 'segment_c') AS seg_c
        FROM audience_feeds WHERE feed = 'weekly' AND week_start = DATE '2020-01-13')"""

WEEKLY_SEGMENT_DRIFT = """
    WITH weeks AS (
        SELECT segment, week_start, count(DISTINCT device_id) AS devices FROM audience_feeds
        WHERE feed = 'weekly' AND device_id IS NOT NULL AND segment IS NOT NULL AND week_start IS NOT NULL
        GROUP BY segment, week_start),
    due AS (
        SELECT segment, unnest(generate_series(min(week_start), max(last_week), INTERVAL 7 DAY))::DATE AS week_start
        FROM weeks, (SELECT max(week_start) AS last_week FROM weeks) GROUP BY segment),
    sizes AS (
        SELECT segment, week_start, coalesce(devices, 0) AS devices
        FROM weeks FULL JOIN due USING (segment, week_start))
    SELECT w.*, p.devices AS previous_devices, (w.devices - p.devices) / nullif(p.devices, 0) AS relative_change,
        (abs(relative_change) > 0.2 OR 0 IN (w.devices, p.devices)) IS TRUE AS is_suspect
    FROM sizes w ASOF LEFT JOIN sizes p ON p.segment = w.segment AND w.week_start > p.week_start"""

SEGMENT_WEEKLY_CHURN = """
    WITH weeks AS (
        SELECT segment, week_start, list(DISTINCT device_id) AS devices FROM audience_feeds
        WHERE feed = 'weekly' AND device_id IS NOT NULL AND segment IS NOT NULL AND week_start IS NOT NULL
        GROUP BY segment, week_start),
    compared AS (
        SELECT w.segment, w.week_start, len(w.devices) AS members, coalesce(len(p.devices), 0) AS earlier,
            len(list_intersect(w.devices, coalesce(p.devices, []))) AS stayed
        FROM weeks w LEFT JOIN weeks p ON p.segment = w.segment AND p.week_start = w.week_start - 7)
    SELECT segment, week_start, members, members - stayed AS joined, earlier - stayed AS dropped FROM compared"""

SEGMENT_LIST_AFFINITY = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY segment) / count(DISTINCT device_id) OVER () AS overall_share
        FROM (
            SELECT DISTINCT device_id, segment FROM audience_feeds
            WHERE feed = 'weekly' AND segment IS NOT NULL AND {KNOWN_DEVICE})),
    visitors AS (
        SELECT *, count(DISTINCT device_id) OVER (PARTITION BY list_id) AS list_visitors
        FROM {LIST_VISITORS} JOIN members USING (device_id))
    SELECT list_id, segment, count(*) AS devices, count(*) / list_visitors / overall_share AS affinity
    FROM visitors GROUP BY list_id, segment, list_visitors, overall_share"""

JANUARY_AUDIENCE_EXPORT = """
    SELECT nullif(nullif(device_id, ''), 'NULL') AS device_id, nullif(nullif(segment, ''), 'NULL') AS segment,
        nullif(nullif(region, ''), 'NULL') AS region, score
    FROM audience_feeds WHERE export_date = DATE '2020-01-15'"""

AUDIENCE_DELTA_EXPORT = f"""
    WITH members AS (FROM audience_feeds WHERE device_id IS NOT NULL AND segment IS NOT NULL),
    earlier AS (SELECT device_id, segment FROM members WHERE export_date = DATE '2020-01-08'),
    later AS (SELECT device_id, segment FROM members WHERE export_date = DATE '2020-01-15' AND NOT {OPTED_OUT})
    SELECT *, 'add' AS change_type FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM later)"""

SUPPRESSION_PURGE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (opted_out) AS rows_removed,
        count(*) FILTER (NOT opted_out) AS rows_after,
        count(DISTINCT device_id) FILTER (opted_out) AS devices_removed
    FROM (SELECT device_id, {OPTED_OUT} AS opted_out FROM {table})"""
    for table in ("device_signals", "impressions", "store_visits")
)

FEBRUARY_AUDIENCE_HANDOVER = f"""
    WITH members AS (
        SELECT device_id, count(DISTINCT list_id) AS lists_visited
        FROM (
            SELECT device_id, list_id FROM {MATCHES}
            WHERE list_id IN (5627, 1528) AND observation_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
            UNION ALL
            SELECT device_id, NULL FROM audience_feeds WHERE feed IN ('ip_matched', 'lookalike'))
        WHERE {ADDRESSABLE} GROUP BY device_id),
    scores AS (
        FROM audience_feeds WHERE feed = 'weekly' AND export_date = DATE '2020-02-05' AND segment IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY device_id, segment ORDER BY score DESC NULLS LAST, region NULLS LAST) = 1)
    SELECT device_id, segment, region, score, lists_visited FROM members LEFT JOIN scores USING (device_id)"""

MAILING_LIST_ONBOARDING = f"""
    SELECT device_id, parcel_id, count(*) AS records, count(DISTINCT household_id) AS households
    FROM {HOME_CELLS} JOIN {NEAREST_PARCELS} USING (grid_cell_id) JOIN ({HOUSEHOLD_GRAPH_BUILD}) USING (parcel_id)
    GROUP BY device_id, parcel_id"""
