"""Campaign delivery: build geofences, visits, a regional report and an audience from a location list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit

from catchment.functions.grid import distance_to_cell, cell_proximity_tier
from catchment.functions.text import upper_trim
from catchment.operators.geofence import explode_geofence_cells
from catchment.operators.joins import lookup
from catchment.operators.ordering import ascending, sort_and_number
from catchment.plans.audiences.feeds import union_audience_sources
from catchment.plans.visits.matching import (
    DEFAULT_FLIGHT,
    Flight,
    get_earliest_matches,
    filter_locations_in_use,
)
from catchment.sources.parquet import single_file_per_task, replace_table
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables

# Flag value for cells in which a signal counts as a visit.
VISIT_FLAG = 2


def expand_locations_to_cells(locations: DataFrame) -> DataFrame:
    """Explode active locations into geofence cells, with a proximity tier and normalized location details."""
    cleaned = filter_locations_in_use(locations).withColumns(
        {
            "location_name": upper_trim("location_name"),
            "full_address": upper_trim(concat_ws(" ", "address_1", "address_2")),
            "city": upper_trim("city"),
        }
    )
    return explode_geofence_cells(cleaned, "location_id").select(
        "location_id",
        "grid_cell_id",
        "offset_lat",
        "offset_lon",
        "list_id",
        "region_id",
        "region_name",
        "location_name",
        "store_code",
        "full_address",
        "city",
        "state",
        "zip",
        cell_proximity_tier().alias("proximity_tier"),
        lit(VISIT_FLAG).alias("visit_flag"),
    )


def add_visit_sequence(matches: DataFrame) -> DataFrame:
    """Sort matches by device, location and time, and add ``visit_sequence``, a row number per device and location."""
    visit_key = ["device_id", "location_id"]
    order_cols = ["observation_ts", "grid_cell_id"]
    enriched = materialize(
        matches.select(*visit_key, *order_cols, *_location_detail_columns())
    )
    numbered = sort_and_number(enriched, visit_key, order_cols, "visit_sequence")
    return numbered.select(
        *visit_key, "visit_sequence", *enriched.drop(*visit_key).columns
    )


def with_location_details(visits: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the location name, region and proximity tier, joined late to keep them out of earlier shuffles."""
    return lookup(visits, locations, "location_id").select(
        *visits.columns, *_location_detail_columns()
    )


def build_regional_report(visits: DataFrame) -> DataFrame:
    """Roll up first visits by region and location name. Subtotal and grand total rows have null names."""
    rollup_cols = ["region_name", "location_name"]
    totals = visits.rollup(*rollup_cols).agg(
        count_distinct("device_id").alias("unique_devices"),
        count("*").alias("total_visits"),
        F.min("observation_ts").alias("first_visit"),
        F.max("observation_ts").alias("last_visit"),
    )
    return totals.orderBy(*ascending(rollup_cols))


def campaign_grid_cells(
    spark: SparkSession,
    data_dir: str,
    flight: Flight = DEFAULT_FLIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Expand a campaign's locations into geofence cells and write them clustered by cell."""
    cells = expand_locations_to_cells(flight.locations(Tables(spark, data_dir)))
    output_path = resolve_output_folder(spark, output_dir) / "campaign_grid_cells"
    return replace_table(cells, output_path, cluster_by=["grid_cell_id", "location_id"])


def visit_matches(
    spark: SparkSession,
    data_dir: str,
    flight: Flight = DEFAULT_FLIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Match signals to a campaign's geofences, number them in time order and write them sorted by device."""
    matches = add_visit_sequence(flight.matches(Tables(spark, data_dir)))
    with single_file_per_task(spark):
        return replace_table(
            matches, resolve_output_folder(spark, output_dir) / "campaign_matches"
        )


def visit_distances(
    spark: SparkSession, data_dir: str, flight: Flight = DEFAULT_FLIGHT
) -> DataFrame:
    """Compute the distance from each campaign match to its location, to assess whether a geofence is too wide."""
    matches = flight.matches(Tables(spark, data_dir))
    distance = distance_to_cell().alias("distance_m")
    return matches.select(
        "device_id", "observation_ts", "grid_cell_id", "location_id", distance
    )


def first_visits(
    spark: SparkSession, data_dir: str, flight: Flight = DEFAULT_FLIGHT
) -> DataFrame:
    """Return each device's first visit to each campaign location."""
    tables = Tables(spark, data_dir)
    return with_location_details(
        get_earliest_matches(flight.matches(tables)), flight.locations(tables)
    )


def campaign_audience(
    spark: SparkSession,
    data_dir: str,
    flight: Flight = DEFAULT_FLIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the audience table with one row per first visit and per purchased feed device, tagged by source."""
    return _write_audience(
        first_visits(spark, data_dir, flight), Tables(spark, data_dir), output_dir
    )


def campaign_delivery(
    spark: SparkSession,
    data_dir: str,
    flight: Flight = DEFAULT_FLIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a campaign's audience and return its regional visit report, using one pass over the signals."""
    visits = materialize(first_visits(spark, data_dir, flight))
    _write_audience(visits, Tables(spark, data_dir), output_dir)
    return build_regional_report(visits)


def _location_detail_columns() -> list[Column]:
    location_name = upper_trim("location_name").alias("location_name")
    return [
        location_name,
        col("region_name"),
        cell_proximity_tier().alias("proximity_tier"),
    ]


def _write_audience(
    visits: DataFrame, tables: Tables, output_dir: str | None
) -> DataFrame:
    output_path = resolve_output_folder(tables.spark, output_dir) / "campaign_audience"
    return replace_table(
        union_audience_sources(visits, tables["audience_feeds"]), output_path
    )
