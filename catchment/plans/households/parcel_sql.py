"""Expose the parcel lookup as a SQL table function that can be applied to the grid cells of any table::

    SELECT device_id, parcel_id, distance_m FROM device_signals, LATERAL nearest_parcel(grid_cell_id)

The function is defined in SQL. Spark inlines it and rewrites the lateral call as two equi-joins: the table's distinct
cells are joined to parcels on map tile, and the result is joined back to the input rows.
"""

import threading

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.grid import Cell, is_valid_cell_sql
from catchment.operators.proximity import (
    NEAR_POSITION,
    explode_neighbor_tiles,
    tile_id_sql,
)
from catchment.plans.households.parcels import (
    PARCEL_RADIUS_M,
    get_parcel_positions,
    deduplicate_parcel_positions,
)
from catchment.plans.visits.matching import PRIMARY_SOURCE
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

SIGHTINGS_QUERY = """
    SELECT grid_cell_id, device_id, count(*) AS signals FROM {signals} WHERE source_type = {source} GROUP BY ALL
"""

PARCEL_TRAFFIC_QUERY = """
    WITH cells AS (SELECT grid_cell_id, sum(signals) AS signals FROM {sightings} GROUP BY grid_cell_id),
    nearby AS (
        SELECT parcel_id, sum(signals) AS nearby_signals
        FROM cells, LATERAL parcels_near(grid_cell_id)
        GROUP BY parcel_id),
    resolved AS (
        SELECT parcel_id, sum(signals) AS resolved_signals, count(DISTINCT device_id) AS unique_devices,
            sum(signals * distance_m) / sum(signals) AS mean_distance_m
        FROM {sightings}, LATERAL nearest_parcel(grid_cell_id)
        GROUP BY parcel_id)
    SELECT parcel_id, nearby_signals, coalesce(resolved_signals, 0) AS resolved_signals,
        coalesce(unique_devices, 0) AS unique_devices, mean_distance_m
    FROM nearby LEFT JOIN resolved USING (parcel_id)
"""

# Temporary functions are session-scoped, so other threads must not redefine one before a query has resolved it.
_BINDING_LOCK = threading.Lock()


def register_parcel_lookup(
    name: str,
    parcels: DataFrame,
    radius_m: float = PARCEL_RADIUS_M,
    nearest_only: bool = True,
) -> None:
    """Register the SQL table function ``name(cell)``, replacing any existing function with that name.

    It returns the ``parcel_id`` and minimum ``distance_m`` of every parcel within ``radius_m`` of the cell's centre.
    With ``nearest_only``, it returns only the nearest parcel, breaking ties by lowest id. A null or invalid cell
    returns no rows.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot be the name of a function")
    positions = (
        deduplicate_parcel_positions(parcels)
        if nearest_only
        else get_parcel_positions(parcels).distinct()
    )
    explode_neighbor_tiles(positions, radius_m).createOrReplaceTempView(f"{name}_tiles")

    centre = Cell.decode("cell").centre()
    # With a bare column reference, Spark would apply the tile predicate only after cross joining cells and parcels.
    tile_key = "greatest(_tile, _tile)"
    join_condition = f"{tile_key} = if({is_valid_cell_sql('cell')}, {tile_id_sql(centre, radius_m)}, NULL)"
    candidates_sql = f"""
        (SELECT _tile, parcel_id, {centre.metres_to(NEAR_POSITION)} AS distance_m FROM {name}_tiles WHERE {join_condition})
        WHERE distance_m <= {radius_m}D"""
    # Each cell maps to one tile, so partitioning the window by the join key avoids a shuffle. With an aggregate
    # instead of the window, Spark would also join all pairs back to the cells a second time.
    partition_by = tile_key if nearest_only else f"{tile_key}, parcel_id"
    row_number_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY distance_m, parcel_id)"
    body = f"SELECT parcel_id, distance_m FROM (SELECT *, {row_number_sql} AS place FROM {candidates_sql}) WHERE place = 1"
    signature = (
        f"{name}(cell BIGINT) RETURNS TABLE (parcel_id BIGINT, distance_m DOUBLE)"
    )
    parcels.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
    )


def register_parcel_lookups(
    parcels: DataFrame, radius_m: float = PARCEL_RADIUS_M
) -> None:
    """Register the SQL table functions ``nearest_parcel(cell)`` and ``parcels_near(cell)`` (all parcels in range)."""
    register_parcel_lookup("nearest_parcel", parcels, radius_m)
    register_parcel_lookup("parcels_near", parcels, radius_m, nearest_only=False)


def parcel_traffic_in_sql(
    spark: SparkSession, data_dir: str, radius_m: float = PARCEL_RADIUS_M
) -> DataFrame:
    """Register the SQL parcel lookups and use them to count primary signals on and around each parcel."""
    tables = Tables(spark, data_dir)
    sightings = materialize(
        spark.sql(
            SIGHTINGS_QUERY, signals=tables["device_signals"], source=PRIMARY_SOURCE
        )
    )
    with _BINDING_LOCK:
        register_parcel_lookups(tables["parcels"], radius_m)
        return spark.sql(PARCEL_TRAFFIC_QUERY, sightings=sightings)
