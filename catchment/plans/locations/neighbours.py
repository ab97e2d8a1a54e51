"""Spatial self-joins on locations: overlapping geofences, nearby competitors and duplicate locations.

All three searches run on distinct positions, so a position shared by many locations is compared only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from catchment.functions.geo import has_valid_position
from catchment.functions.grid import MAX_CELL_DIAGONAL_M
from catchment.functions.text import upper_trim
from catchment.operators.components import label_clusters
from catchment.operators.crowds import (
    MAX_DENSE_POINTS,
    find_aggregated_pairs,
    build_proximity_edges,
)
from catchment.operators.geofence import GEOFENCE_RADIUS_M, count_shared_cells
from catchment.operators.joins import lookup, repartition_across_cores
from catchment.operators.proximity import NEAR_POSITION, find_pairs_within_radius
from catchment.plans.visits.matching import filter_locations_in_use
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

COMPETITOR_RADIUS_M = 5_000.0
DUPLICATE_RADIUS_M = 30.0

_POSITION_COLUMNS = ["lat", "lon"]
_NEAR_COLUMN_MAPPING = {"lat": NEAR_POSITION.lat, "lon": NEAR_POSITION.lon}


def find_overlapping_pairs(locations: DataFrame) -> DataFrame:
    """Return the location pairs whose geofences overlap, with their shared cell count and distance."""
    positions = (
        locations.filter(has_valid_position())
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min("location_id").alias("spot"), F.max("location_id").alias("last_id"))
    )
    candidate_pairs = find_pairs_within_radius(
        repartition_across_cores(positions, "spot").select(
            *_POSITION_COLUMNS, col("spot").alias("spot_a")
        ),
        positions.withColumnsRenamed({**_NEAR_COLUMN_MAPPING, "spot": "spot_b"}),
        2 * GEOFENCE_RADIUS_M + MAX_CELL_DIAGONAL_M,
    ).filter(col("spot_a") < col("last_id"))
    pairs = count_shared_cells(
        candidate_pairs.select("spot_a", "spot_b", "distance_m"), positions, "spot"
    )
    members = lookup(locations, positions, _POSITION_COLUMNS).select(
        "spot", "location_id", "list_id"
    )
    side_a, side_b = (
        members.toDF(f"spot_{side}", f"location_{side}", f"list_{side}")
        for side in "ab"
    )
    same_list = coalesce(col("list_a") == col("list_b"), lit(False))
    return (
        lookup(
            repartition_across_cores(lookup(side_a, pairs, "spot_a"), "location_a"),
            side_b,
            "spot_b",
        )
        .filter(col("location_a") < col("location_b"))
        .select(
            "location_a",
            "location_b",
            "shared_cells",
            "distance_m",
            same_list.alias("same_list"),
        )
    )


def find_nearest_competitors(
    locations: DataFrame,
    radius_m: float = COMPETITOR_RADIUS_M,
    max_dense_points: int = MAX_DENSE_POINTS,
) -> DataFrame:
    """Return the competitor count and nearest competitor for each location with a list and a valid position.

    The count is all locations within the radius minus those on the same list. The lowest competitor ID at a
    position is its ``first_id`` or, for the list that owns that ID, the lowest ID from any other list.
    """
    locations = locations.filter(has_valid_position() & isnotnull("list_id"))
    site_key = [*_POSITION_COLUMNS, "list_id"]
    sites = locations.groupBy(*site_key).agg(
        F.min("location_id").alias("first_id"), count("*").alias("weight")
    )
    first_lists = sites.groupBy(*_POSITION_COLUMNS).agg(
        min_by("list_id", "first_id").alias("first_list")
    )
    sites = materialize(lookup(sites, first_lists, _POSITION_COLUMNS))
    is_first_list = col("list_id") == col("first_list")
    positions = sites.groupBy(*_POSITION_COLUMNS, "first_list").agg(
        F.sum("weight").alias("weight"),
        F.min("list_id").alias("lowest_label"),
        F.max("list_id").alias("highest_label"),
        F.min("first_id").alias("first_id"),
        F.min(when(~is_first_list, col("first_id"))).alias("other_id"),
    )
    negated_sites = sites.selectExpr(
        *site_key,
        "-weight AS weight",
        "list_id AS lowest_label",
        "list_id AS highest_label",
    )

    query_points = repartition_across_cores(sites.select(*site_key), *site_key)
    all_pairs = find_aggregated_pairs(
        query_points,
        positions.withColumnsRenamed(_NEAR_COLUMN_MAPPING),
        radius_m,
        "list_id",
        [],
        max_dense_points,
    )
    same_list_pairs = find_aggregated_pairs(
        query_points,
        negated_sites.withColumnsRenamed(_NEAR_COLUMN_MAPPING),
        radius_m,
        "list_id",
        ["list_id"],
        max_dense_points,
    )
    competitor_stats = (
        all_pairs.withColumn(
            "rival_id", when(is_first_list, col("other_id")).otherwise(col("first_id"))
        )
        .unionByName(same_list_pairs, allowMissingColumns=True)
        .groupBy(*site_key)
        .agg(
            F.sum("weight").alias("rivals"),
            F.min(when(isnotnull("rival_id"), struct("distance_m", "rival_id"))).alias(
                "nearest"
            ),
        )
    )
    return lookup(locations, competitor_stats, site_key).select(
        "location_id", "rivals", "nearest.rival_id", "nearest.distance_m"
    )


def group_duplicate_locations(
    locations: DataFrame, radius_m: float = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Assign each location to a duplicate group: a connected component of nearby locations with the same name."""
    named_locations = (
        locations.filter(has_valid_position())
        .select(
            "location_id", *_POSITION_COLUMNS, upper_trim("location_name").alias("name")
        )
        .filter(col("name") != "")
    )
    edges = build_proximity_edges(named_locations, "location_id", radius_m, on=["name"])
    groups = label_clusters(locations.select("location_id"), edges, "location_id")
    return groups.withColumnsRenamed(
        {"cluster_id": "group_id", "cluster_size": "group_size"}
    )


def geofence_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of locations in use whose geofences share cells, where one signal counts as a visit to both."""
    return find_overlapping_pairs(
        filter_locations_in_use(Tables(spark, data_dir)["target_locations"])
    )


def nearest_rival_location(
    spark: SparkSession, data_dir: str, radius_m: float = COMPETITOR_RADIUS_M
) -> DataFrame:
    """For each location in use, count competitors (locations on other lists) within the radius and find the nearest."""
    return find_nearest_competitors(
        filter_locations_in_use(Tables(spark, data_dir)["target_locations"]), radius_m
    )


def duplicate_location_groups(
    spark: SparkSession, data_dir: str, radius_m: float = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Group duplicate locations, within or across lists, to avoid double-counting visits."""
    return group_duplicate_locations(
        Tables(spark, data_dir)["target_locations"], radius_m
    )
