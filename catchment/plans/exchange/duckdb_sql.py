"""DuckDB reference queries for the load and export jobs."""

PARSED_LINES = r"""
    SELECT * EXCLUDE (f), f[1] AS device_id, try_cast(f[2] AS BIGINT) AS campaign_id,
        try_cast(f[3] AS DATE) AS event_date, f[4] AS metadata, try_cast(f[5] AS BIGINT) AS record_count,
        CASE
            WHEN len(f) <> 5 THEN 'wrong number of fields'
            WHEN length(f[1]) > 100 THEN 'device_id too long'
            WHEN NOT regexp_full_match(f[2], '-?[0-9]{1,18}') THEN 'campaign_id malformed'
            WHEN f[3] IS NOT NULL AND (event_date IS NULL OR f[3] < '0001')
                OR NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'event_date malformed'
            WHEN length(f[4]) > 50 THEN 'metadata too long'
            WHEN NOT regexp_full_match(f[5], '-?[0-9]{1,18}') THEN 'record_count malformed'
        END AS reject_reason,
        reject_reason IS NULL AS is_accepted
    FROM (
        SELECT *, [nullif(nullif(field, ''), '\N') FOR field IN string_split(line_text, chr(9))] AS f
        FROM staged_lines)"""

STAGED_REJECT_REASONS = f"""
    SELECT file_id, reject_reason, count(*) AS lines, min(line_no) AS first_line_no,
        first(line_text ORDER BY line_no) AS first_line_text
    FROM ({PARSED_LINES}) WHERE NOT is_accepted GROUP BY file_id, reject_reason"""

STAGED_LOAD_REPORT = f"""
    SELECT file_id, count(*) AS rows_parsed, count(*) FILTER (is_accepted) AS rows_loaded,
        count(*) FILTER (NOT is_accepted) AS rows_rejected,
        min(line_no) FILTER (NOT is_accepted) AS first_error_line,
        CASE WHEN bool_and(is_accepted) THEN 'LOADED' WHEN bool_or(is_accepted) THEN 'PARTIALLY_LOADED'
            ELSE 'LOAD_FAILED' END AS load_status
    FROM ({PARSED_LINES}) GROUP BY file_id"""

STAGED_COUNTS_UPSERT = f"""
    SELECT device_id, campaign_id, event_date, metadata, record_count, file_id
    FROM ({PARSED_LINES}) WHERE is_accepted
    QUALIFY row_number() OVER (
        PARTITION BY device_id, campaign_id, event_date, metadata
        ORDER BY landed_date DESC, file_id DESC, line_no DESC) = 1"""

DAILY_OBSERVATION_TRANSFER = """
    SELECT device_id, campaign_id, observation_date AS event_date, source_type AS metadata,
        count(*) AS record_count
    FROM device_signals
    WHERE observation_date = DATE '2020-01-15' AND (length(device_id) > 100 OR length(source_type) > 50) IS NOT TRUE
    GROUP BY ALL"""

CHUNKED_TSV_EXPORT = """
    SELECT nullif(device_id, '') AS device_id, grid_cell_id, observation_ts,
        nullif(source_type, '') AS source_type, nullif(ip_address, '') AS ip_address, observation_date
    FROM device_signals"""

HEADERLESS_TSV_EXPORT = """
    SELECT record_id, nullif(zip5, '') AS zip5, nullif(zip4, '') AS zip4, nullif(zip2, '') AS zip2,
        nullif(state, '') AS state, nullif(city, '') AS city,
        nullif(address_1, '') AS address_1, nullif(address_2, '') AS address_2
    FROM household_records"""

STAGED_COUNTS_RECONCILIATION = f"""
    WITH loaded AS (
        SELECT event_date, campaign_id, device_id, sum(coalesce(record_count, 0)) AS n
        FROM ({PARSED_LINES}) WHERE is_accepted GROUP BY ALL),
    own AS (SELECT observation_date, campaign_id, device_id, count(*) AS n FROM device_signals GROUP BY ALL)
    SELECT coalesce(l.event_date, o.observation_date) AS event_date,
        coalesce(l.campaign_id, o.campaign_id) AS campaign_id,
        count(*) FILTER (l.n = o.n) AS agreeing, count(*) FILTER (l.n <> o.n) AS differing,
        count(*) FILTER (o.n IS NULL) AS only_loaded, count(*) FILTER (l.n IS NULL) AS only_own
    FROM loaded l FULL JOIN own o ON l.event_date IS NOT DISTINCT FROM o.observation_date
        AND l.campaign_id IS NOT DISTINCT FROM o.campaign_id AND l.device_id IS NOT DISTINCT FROM o.device_id
    GROUP BY 1, 2"""
