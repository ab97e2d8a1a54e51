"""DuckDB SQL reference queries that define the expected output of the household jobs."""

from catchment.plans.duckdb_terms import (
    ADDRESSABLE,
    IS_NIGHTTIME,
    NEAREST_PARCELS,
    PARCELS_NEAR_CELLS,
    clean_address,
    connected_components,
    upper_trim,
)

OBSERVATION_PARCEL_LOOKUP = f"""
    SELECT device_id, observation_ts, parcel_id, distance_m
    FROM device_signals JOIN {NEAREST_PARCELS} USING (grid_cell_id) WHERE source_type = 'primary'"""

PARCELS_WITHIN_RADIUS = f"""
    SELECT * FROM {PARCELS_NEAR_CELLS}
    WHERE grid_cell_id IN (SELECT grid_cell_id FROM device_signals WHERE source_type = 'primary')"""

PARCEL_TRAFFIC_IN_SQL = f"""
    SELECT parcel_id, count(*) AS nearby_signals, count(*) FILTER (distance_rank = 1) AS resolved_signals,
        count(DISTINCT device_id) FILTER (distance_rank = 1) AS unique_devices,
        avg(distance_m) FILTER (distance_rank = 1) AS mean_distance_m
    FROM device_signals JOIN {PARCELS_NEAR_CELLS} USING (grid_cell_id)
    WHERE source_type = 'primary' GROUP BY parcel_id"""

DEVICE_HOME_PARCELS = f"""
    SELECT device_id, parcel_id, count(DISTINCT floor((observation_ts - 21600) / 86400)) AS nights
    FROM device_signals JOIN {NEAREST_PARCELS} USING (grid_cell_id)
    WHERE {ADDRESSABLE} AND {IS_NIGHTTIME}
    GROUP BY device_id, parcel_id HAVING nights >= 2
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY nights DESC, parcel_id) = 1"""

SMALL_NETWORKS = f"""
    SELECT ip_address, device_id FROM device_signals WHERE {ADDRESSABLE} AND ip_address <> ''
    GROUP BY ip_address, device_id
    QUALIFY count(*) OVER (PARTITION BY ip_address) BETWEEN 2 AND 8"""

DEVICE_IP_CLUSTERS = connected_components(
    "device_id",
    nodes=f"SELECT DISTINCT device_id FROM device_signals WHERE {ADDRESSABLE}",
    edges=f"SELECT x.device_id, y.device_id FROM ({SMALL_NETWORKS}) x JOIN ({SMALL_NETWORKS}) y USING (ip_address)",
)

_MATCHED_RECORDS = """(
    SELECT * REPLACE (coalesce(household_id, primary_id, supplementary_id) AS household_id),
        CASE WHEN household_id IS NOT NULL THEN 'stored' WHEN primary_id IS NOT NULL THEN 'primary'
            WHEN supplementary_id IS NOT NULL THEN 'supplementary' END AS id_origin
    FROM (
        SELECT *,
            (SELECT min(l.household_id) FROM household_links l
             WHERE l.postal_code_ext = r.postal_code_ext AND link_source = 'primary') AS primary_id,
            (SELECT min(l.household_id) FROM household_links l
             WHERE l.postal_code_ext = r.postal_code_ext AND link_source = 'supplementary') AS supplementary_id
        FROM (
            SELECT * REPLACE (
                CASE WHEN coalesce(postal_code_ext, '') = ''
                    AND regexp_full_match(zip5 || '-' || zip4 || '-' || zip2, '[0-9]{5}-[0-9]{4}-[0-9]{2}')
                THEN zip5 || zip4 || zip2 ELSE postal_code_ext END AS postal_code_ext)
            FROM household_records) r))"""

HOUSEHOLD_GRAPH_BUILD = f"""
    SELECT record_id, postal_code_ext, household_id,
        coalesce(parcel_id, (SELECT min(p.parcel_id) FROM parcels p WHERE p.household_id = m.household_id))
            AS parcel_id
    FROM {_MATCHED_RECORDS} m"""

NEW_HOUSEHOLDS = f"""
    SELECT
        (SELECT max(household_id) FROM household_links WHERE link_source IN ('primary', 'supplementary'))
            + row_number() OVER (ORDER BY postal_code_ext) AS household_id,
        postal_code_ext, max({upper_trim("state")}) AS state,
        min(CASE WHEN regexp_full_match(zip5, ' *[0-9]{{1,9}} *') THEN zip5::INT END) AS zip5,
        max({upper_trim("city")}) AS city, min({upper_trim("address_1")}) AS address_primary,
        min({upper_trim("address_2")}) AS address_secondary, 'household_quarterly' AS source
    FROM {_MATCHED_RECORDS} WHERE id_origin IS NULL AND postal_code_ext IS NOT NULL
    GROUP BY postal_code_ext"""

HOUSEHOLD_ID_MERGE = f"""
    SELECT record_id, coalesce(m.household_id, n.household_id) AS household_id,
        coalesce(id_origin, CASE WHEN n.household_id IS NOT NULL THEN 'new' END) AS id_origin
    FROM {_MATCHED_RECORDS} m LEFT JOIN ({NEW_HOUSEHOLDS}) n USING (postal_code_ext)"""

HOUSEHOLD_MATCH_RATES = f"""
    SELECT state, grouping(state) = 1 AS is_total, count(*) AS records,
        count(*) FILTER (id_origin = 'stored') AS already_known,
        count(*) FILTER (id_origin = 'primary') AS by_primary,
        count(*) FILTER (id_origin = 'supplementary') AS by_supplementary,
        count(*) FILTER (id_origin IS NULL AND coalesce(postal_code_ext, '') = '') AS no_key,
        count(*) FILTER (id_origin IS NULL AND postal_code_ext <> '') AS unmatched,
        count(id_origin) / nullif(count(*), 0) AS match_rate
    FROM (SELECT {upper_trim("state")} AS state, id_origin, postal_code_ext FROM {_MATCHED_RECORDS})
    GROUP BY ROLLUP (state)"""

POSTAL_KEY_AUDIT = f"""
    SELECT record_id, postal_code_ext,
        CASE
            WHEN postal_code_ext IS NULL OR postal_code_ext = '' THEN bad_piece
            WHEN NOT regexp_full_match(postal_code_ext, '[0-9]{{11}}') THEN 'malformed key'
            WHEN postal_code_ext = '00000000000' THEN 'filler key'
            WHEN bad_piece IS NULL AND postal_code_ext <> zip5 || zip4 || zip2 THEN 'differs from zip'
        END AS key_fault
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(zip5, '[0-9]{{5}}') IS NOT TRUE THEN 'bad zip5'
            WHEN regexp_full_match(zip4, '[0-9]{{4}}') IS NOT TRUE THEN 'bad zip4'
            WHEN regexp_full_match(zip2, '[0-9]{{2}}') IS NOT TRUE THEN 'bad zip2' END AS bad_piece
        FROM {_MATCHED_RECORDS})"""

HOUSEHOLD_ID_CONFLICTS = f"""
    SELECT record_id, postal_code_ext, household_id AS stored_id, coalesce(primary_id, supplementary_id) AS linked_id,
        CASE WHEN primary_id IS NULL THEN 'supplementary' ELSE 'primary' END AS link_source
    FROM {_MATCHED_RECORDS} ANTI JOIN household_links USING (postal_code_ext, household_id)
    WHERE id_origin = 'stored' AND linked_id IS NOT NULL AND postal_code_ext NOT IN ('', '00000000000')"""

HOUSEHOLD_CLUSTERS = connected_components(
    "household_id",
    nodes="SELECT DISTINCT household_id FROM household_links WHERE household_id IS NOT NULL",
    edges="""
        SELECT x.household_id, y.household_id
        FROM household_links x JOIN household_links y USING (postal_code_ext)
        WHERE postal_code_ext NOT IN ('', '00000000000')""",
)

ADDRESS_PARSE = rf"""
    SELECT record_id, address_1 AS address_raw, {clean_address("address_1")} AS address_clean,
        CASE
            WHEN regexp_full_match(address_1, '(?i).*\b(APT|APARTMENT)\s*#?\d+.*') THEN 'APARTMENT'
            WHEN regexp_full_match(address_1, '(?i).*\b(STE|SUITE)\s*#?\d+.*') THEN 'SUITE'
            WHEN regexp_full_match(address_1, '(?i).*\bUNIT\s*#?[A-Z0-9]+.*') THEN 'UNIT'
            WHEN regexp_full_match(address_1, '(?i).*\bPO\s*BOX\s*\d+.*') THEN 'PO_BOX'
            ELSE 'SINGLE_FAMILY'
        END AS address_type,
        regexp_extract(address_1, '^[^ ]*') AS street_number,
        regexp_replace(street_number, '[0-9]', '', 'g') AS non_numeric_check
    FROM household_records WHERE trim(address_1, ' ') <> ''"""

ADDRESS_DUPLICATES = f"""
    SELECT record_id, min(record_id) OVER same_address AS survivor_id, count(*) OVER same_address AS group_size
    FROM (
        SELECT record_id, zip5,
            {clean_address("coalesce(address_1, '') || coalesce(' ' || address_2, '')")} AS address,
            CASE WHEN regexp_full_match(zip5, '[0-9]{{5}}') AND address <> '' THEN NULL ELSE record_id END AS alone
        FROM household_records)
    WINDOW same_address AS (PARTITION BY zip5, address, alone)"""

# DuckDB computes Levenshtein distance over bytes, so each pair is re-encoded with one byte per character.
SIMILAR_ADDRESS_PAIRS = f"""
    WITH spellings AS (
        SELECT DISTINCT zip5, {clean_address("address_1")} AS address FROM household_records
        WHERE regexp_full_match(zip5, '[0-9]{{5}}') AND address <> ''),
    pairs AS (
        SELECT a.zip5, a.address AS address_a, b.address AS address_b,
            list_distinct(string_split(a.address || b.address, '')) AS alphabet
        FROM spellings a JOIN spellings b
            ON a.zip5 = b.zip5 AND split_part(a.address, ' ', 1) = split_part(b.address, ' ', 1)
        WHERE a.address < b.address)
    SELECT zip5, address_a, address_b, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(address_a, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(address_b, '')], '')
    )::INT AS edit_distance
    FROM pairs WHERE edit_distance <= 2"""
