"""Geotargeting reports: map impressions to grid cells and geofences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, try_divide

from catchment.functions.geo import has_valid_position
from catchment.functions.grid import Cell, cell_id_from_position
from catchment.operators.geofence import match_geofences
from catchment.plans.campaigns.serving import deduplicate_impressions
from catchment.plans.visits.matching import get_distinct_list_positions
from catchment.sources.tables import Tables


def add_grid_cells(impressions: DataFrame) -> DataFrame:
    """Return the grid cell ID and cell centre of each distinct impression, or nulls if its position is invalid."""
    centre = Cell.decode().centre()
    encoded = deduplicate_impressions(
        impressions, cell_id_from_position().alias("grid_cell_id")
    )
    return encoded.selectExpr(
        "*", f"{centre.lat} AS centre_lat", f"{centre.lon} AS centre_lon"
    )


def compute_geofence_shares(
    campaigns: DataFrame, impressions: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count each campaign's geolocated impressions and the share inside any geofence on its location list."""
    located = impressions.filter(has_valid_position()).select(
        "impression_id", "campaign_id", cell_id_from_position().alias("grid_cell_id")
    )
    with_list_id = located.join(
        campaigns.select("campaign_id", "list_id"), "campaign_id"
    )
    in_fence = match_geofences(
        with_list_id, get_distinct_list_positions(locations), on=["list_id"]
    )

    report = campaigns.select("campaign_id")
    for name, df in {"located": located, "in_fence": in_fence}.items():
        counts = df.groupBy("campaign_id").agg(
            count_distinct("impression_id").alias(name)
        )
        report = report.join(counts, "campaign_id", "left")
    return report.fillna(0).withColumn(
        "in_fence_share", try_divide("in_fence", "located")
    )


def impression_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode raw coordinates as grid cells so that geolocated impressions can be matched like signals."""
    return add_grid_cells(Tables(spark, data_dir)["impressions"])


def geofenced_impression_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each campaign's geolocated impressions that were served at its target locations."""
    tables = Tables(spark, data_dir)
    return compute_geofence_shares(
        tables["campaigns"], tables["impressions"], tables["target_locations"]
    )
