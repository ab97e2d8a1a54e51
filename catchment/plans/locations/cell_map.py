"""Build and maintain the cell map, a table of each point's geofence cells for systems that join on the cell ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from catchment.functions.geo import FEET_PER_METRE, has_valid_position
from catchment.functions.grid import GRID_ACCURACY, distance_to_cell
from catchment.functions.sql import register_sql_functions
from catchment.operators.geofence import explode_geofence_cells
from catchment.sources.parquet import replace_table
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable

CELL_MAP_REACH = 16
DEFAULT_REBUILD_LIST = 1528

LOCATION_CHECK_QUERY = """
    SELECT
        location_id,
        calc_distance(lat, lon, mapped_lat, mapped_lon) AS moved_m,
        offset_m,
        proximity_score(offset_m * {feet_per_metre}) AS proximity_tier,
        normalize_address(address_1) AS address_clean
    FROM (SELECT *, calc_distance_offset(lat, lon, 1, 1, {accuracy}) AS offset_m FROM {locations})
"""

_CELL_KEY = ["point_id", "grid_cell_id"]
_POINT_POSITION_COLUMNS = ["point_id", "lat", "lon"]


def get_cell_map_table(folder: SharedPath) -> VersionedTable:
    """Return the cell map table in an output folder."""
    return VersionedTable(folder / "grid_cell_map", _CELL_KEY)


def get_or_create_cell_map(folder: SharedPath, locations: DataFrame) -> VersionedTable:
    """Return the cell map in an output folder, initializing it from the last mapped positions if it does not exist."""
    cell_map = get_cell_map_table(folder)
    cell_map.start_from(
        build_cell_map(get_mapped_points(locations).select(*_POINT_POSITION_COLUMNS))
    )
    return cell_map


def get_current_points(locations: DataFrame) -> DataFrame:
    """Return a point for each location with a valid current position, regardless of status."""
    return _to_valid_points(locations, "lat", "lon")


def get_mapped_points(locations: DataFrame) -> DataFrame:
    """Return the points at their positions as of the last cell map build."""
    return _to_valid_points(locations, "mapped_lat", "mapped_lon")


def build_cell_map(points: DataFrame) -> DataFrame:
    """Return one row per point and geofence cell, with the point's position and its distance to the cell centre."""
    cells = explode_geofence_cells(points, "point_id", reach=CELL_MAP_REACH)
    return cells.select(
        "grid_cell_id", *points.columns, distance_to_cell().alias("distance_m")
    )


def rebuild_list_cells(
    locations: DataFrame, list_id: int, folder: SharedPath
) -> DataFrame:
    """Overwrite the rebuild table with the cells of one list."""
    cells = build_cell_map(
        get_current_points(locations.filter(col("list_id") == list_id))
    )
    return replace_table(cells.drop("lat", "lon"), folder / "grid_cell_map_rebuild")


def diff_cell_map(existing: DataFrame, points: DataFrame) -> DataFrame:
    """Return the rows to ``insert``, ``update`` and ``delete``. Cells are computed only for new or moved points."""
    expected = build_cell_map(
        points.join(
            existing.select(*_POINT_POSITION_COLUMNS).distinct(),
            _POINT_POSITION_COLUMNS,
            "left_anti",
        )
    )
    outdated = existing.join(points, _POINT_POSITION_COLUMNS, "left_anti").select(
        *_CELL_KEY, lit(True).alias("is_stored")
    )
    change_type = (
        when(isnull("is_stored"), "insert")
        .when(isnull("distance_m"), "delete")
        .otherwise("update")
    )
    return (
        expected.join(outdated, _CELL_KEY, "full")
        .withColumn("change_type", change_type)
        .drop("is_stored")
    )


def replace_cells(cell_map: VersionedTable, locations: DataFrame) -> None:
    """Replace the given locations' cells with those of their current positions, writing only changed rows."""
    values = struct("lat", "lon", "distance_m")
    expected = build_cell_map(
        get_current_points(locations).select(*_POINT_POSITION_COLUMNS)
    )
    existing = cell_map.read().join(
        locations.select(col("location_id").alias("point_id")), "point_id", "left_semi"
    )
    joined = expected.join(
        existing.select(*_CELL_KEY, values.alias("stored")), _CELL_KEY, "full"
    )
    changes = joined.filter(~values.eqNullSafe(col("stored"))).drop("stored")
    cell_map.upsert(
        changes.withColumn("is_gone", isnull("distance_m")), delete_flag="is_gone"
    )


def grid_cell_map_rebuild(
    spark: SparkSession,
    data_dir: str,
    list_id: int = DEFAULT_REBUILD_LIST,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild one location list's cell map, with each cell's distance from its point."""
    return rebuild_list_cells(
        Tables(spark, data_dir)["target_locations"],
        list_id,
        resolve_output_folder(spark, output_dir),
    )


def cell_map_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge changes for new, moved and no longer valid points into the cell map, and return those changes.

    If the cell map does not exist, it is first initialized from the locations' last mapped positions.
    """
    locations = Tables(spark, data_dir)["target_locations"]
    cell_map = get_or_create_cell_map(
        resolve_output_folder(spark, output_dir), locations
    )
    changes = materialize(
        diff_cell_map(
            cell_map.read(),
            get_current_points(locations).select(*_POINT_POSITION_COLUMNS),
        )
    )
    cell_map.upsert(
        changes.withColumn("is_gone", col("change_type") == "delete"),
        delete_flag="is_gone",
    )
    return changes.select(*_CELL_KEY, "change_type", "distance_m")


def location_functions_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the location SQL functions and use them to check each location's position and address."""
    register_sql_functions(
        spark,
        "calc_distance",
        "calc_distance_offset",
        "proximity_score",
        "normalize_address",
    )
    locations = Tables(spark, data_dir)["target_locations"]
    return spark.sql(
        LOCATION_CHECK_QUERY,
        locations=locations,
        accuracy=GRID_ACCURACY,
        feet_per_metre=FEET_PER_METRE,
    )


def _to_valid_points(locations: DataFrame, lat_col: str, lon_col: str) -> DataFrame:
    points = locations.select("location_id", "list_id", lat_col, lon_col).toDF(
        "point_id", "list_id", "lat", "lon"
    )
    return points.filter(has_valid_position())
