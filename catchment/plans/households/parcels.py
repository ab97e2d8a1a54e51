"""Spatial joins from the grid cells of signals to nearby land parcels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from catchment.functions.geo import has_valid_position
from catchment.functions.grid import Cell, is_valid_cell
from catchment.operators.joins import lookup, repartition_across_cores
from catchment.operators.ordering import number_rows
from catchment.operators.proximity import find_pairs_within_radius
from catchment.plans.visits.matching import filter_primary_signals
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

PARCEL_RADIUS_M = 100.0
PREVIEW_ROWS = 100

# Sample sizes that the preview tries in order before falling back to the full table.
_PREVIEW_SAMPLE_SIZES = (2_000, 100_000)


def get_parcel_households(parcels: DataFrame) -> DataFrame:
    """Return the distinct non-null (``parcel_id``, ``household_id``) pairs."""
    return parcels.select("parcel_id", "household_id").dropna().distinct()


def get_parcel_positions(parcels: DataFrame) -> DataFrame:
    """Return the valid positions of each parcel as ``near_lat`` and ``near_lon``."""
    valid_parcels = parcels.filter(has_valid_position())
    return valid_parcels.select(
        "parcel_id", col("lat").alias("near_lat"), col("lon").alias("near_lon")
    )


def deduplicate_parcel_positions(parcels: DataFrame) -> DataFrame:
    """Keep the lowest parcel id at each position, since it always wins the nearest-parcel tie-break."""
    return (
        get_parcel_positions(parcels)
        .groupBy("near_lat", "near_lon")
        .agg(F.min("parcel_id").alias("parcel_id"))
    )


def with_nearest_parcel(
    observations: DataFrame, parcels: DataFrame, radius_m: float = PARCEL_RADIUS_M
) -> DataFrame:
    """Add the parcel nearest to each row's cell centre and its ``distance_m``, breaking ties by lowest id.

    Rows with no parcel in range are dropped. The search runs once per distinct cell and parcel
    position, regardless of how many rows share them.
    """
    nearest_parcels = (
        find_pairs_within_radius(
            _get_cell_centres(observations),
            deduplicate_parcel_positions(parcels),
            radius_m,
        )
        .groupBy("grid_cell_id")
        .agg(F.min(struct("distance_m", "parcel_id")).alias("nearest"))
        .select("grid_cell_id", "nearest.parcel_id", "nearest.distance_m")
    )
    return lookup(observations, nearest_parcels, "grid_cell_id")


def find_candidate_parcels(
    observations: DataFrame, parcels: DataFrame, radius_m: float = PARCEL_RADIUS_M
) -> DataFrame:
    """Return all parcels in range of each observed cell, ranked by the distance to their nearest position."""
    candidates = materialize(
        find_pairs_within_radius(
            _get_cell_centres(observations),
            get_parcel_positions(parcels).distinct(),
            radius_m,
        )
        .groupBy("grid_cell_id", "parcel_id")
        .agg(F.min("distance_m").alias("distance_m"))
    )
    ranked = number_rows(
        candidates, ["grid_cell_id"], ["distance_m", "parcel_id"], "distance_rank"
    )
    return ranked.withColumn("distance_rank", col("distance_rank").cast("int"))


def register_parcel_view(tables: Tables) -> None:
    """Register the temp view ``cell_parcels``, which maps each observed cell to the nearest ``parcel_id`` in range."""
    if tables.path("device_signals").exists() and tables.path("parcels").exists():
        cells = tables["device_signals"].select("grid_cell_id").distinct()
        with_nearest_parcel(cells, tables["parcels"]).createOrReplaceTempView(
            "cell_parcels"
        )


def observation_parcel_lookup(
    spark: SparkSession, data_dir: str, radius_m: float = PARCEL_RADIUS_M
) -> DataFrame:
    """Resolve each primary observation to the nearest land parcel in range."""
    tables = Tables(spark, data_dir)
    return _resolve_parcels(
        _get_primary_observations(tables), tables["parcels"], radius_m
    )


def parcel_lookup_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return an arbitrary sample of resolved observations as a quick check of the parcel lookup.

    Returns early if enough of the first signals resolve, and otherwise falls back to the full table.
    """
    tables = Tables(spark, data_dir)
    observations = _get_primary_observations(tables)
    for sample_size in _PREVIEW_SAMPLE_SIZES:
        sample_rows = observations.take(sample_size)
        preview = materialize(
            _resolve_parcels(
                spark.createDataFrame(sample_rows, observations.schema),
                tables["parcels"],
            ).limit(rows)
        )
        if len(sample_rows) < sample_size or preview.count() == rows:
            return preview
    return observation_parcel_lookup(spark, data_dir).limit(rows)


def parcels_within_radius(
    spark: SparkSession, data_dir: str, radius_m: float = PARCEL_RADIUS_M
) -> DataFrame:
    """List every parcel in range of each cell with a primary signal, as a reusable table of candidates."""
    tables = Tables(spark, data_dir)
    return find_candidate_parcels(
        filter_primary_signals(tables["device_signals"]), tables["parcels"], radius_m
    )


def _get_primary_observations(tables: Tables) -> DataFrame:
    return filter_primary_signals(tables["device_signals"]).select(
        "device_id", "observation_ts", "grid_cell_id"
    )


def _resolve_parcels(
    observations: DataFrame, parcels: DataFrame, radius_m: float = PARCEL_RADIUS_M
) -> DataFrame:
    return with_nearest_parcel(observations, parcels, radius_m).drop("grid_cell_id")


def _get_cell_centres(observations: DataFrame) -> DataFrame:
    centre = Cell.decode().centre()
    cells = observations.select("grid_cell_id").filter(is_valid_cell()).distinct()
    return repartition_across_cores(cells, "grid_cell_id").selectExpr(
        "grid_cell_id", f"{centre.lat} AS lat", f"{centre.lon} AS lon"
    )
