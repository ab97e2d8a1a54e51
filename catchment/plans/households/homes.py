"""Infer device home locations from nighttime signals and shared small IP networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from catchment.functions.columns import deterministic_max_by
from catchment.functions.grid import is_valid_cell
from catchment.functions.times import is_night, night_index
from catchment.operators.components import label_clusters, build_star_edges
from catchment.operators.joins import lookup
from catchment.plans.audiences.feeds import filter_addressable
from catchment.plans.households.parcels import with_nearest_parcel
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

MIN_HOME_NIGHTS = 2

# An IP address with more devices than this is assumed to be an office, cafe or carrier gateway, not a home.
MAX_NETWORK_DEVICES = 8


def filter_night_signals(signals: DataFrame) -> DataFrame:
    """Return the nighttime signals that have a valid grid cell."""
    return signals.filter(is_valid_cell() & is_night("observation_ts"))


def infer_home_cells(signals: DataFrame) -> DataFrame:
    """Return the cell with the most distinct nighttime timestamps per device, breaking ties by lowest cell id."""
    return (
        filter_night_signals(signals)
        .groupBy("device_id", "grid_cell_id")
        .agg(count_distinct("observation_ts").alias("times"))
        .groupBy("device_id")
        .agg(deterministic_max_by("grid_cell_id", "times").alias("grid_cell_id"))
    )


def count_parcel_nights(signals: DataFrame, parcels: DataFrame) -> DataFrame:
    """Count, per device and parcel, the distinct ``nights`` on which that parcel was nearest to the device."""
    night_cells = filter_night_signals(signals).select(
        "device_id", "grid_cell_id", night_index("observation_ts").alias("night")
    )
    night_parcels = with_nearest_parcel(night_cells, parcels)
    return night_parcels.groupBy("device_id", "parcel_id").agg(
        count_distinct("night").alias("nights")
    )


def infer_home_parcels(
    signals: DataFrame, parcels: DataFrame, min_nights: int = MIN_HOME_NIGHTS
) -> DataFrame:
    """Return the parcel with the most nights (at least ``min_nights``) per device, breaking ties by lowest id."""
    return (
        count_parcel_nights(signals, parcels)
        .filter(col("nights") >= min_nights)
        .groupBy("device_id")
        .agg(
            deterministic_max_by("parcel_id", "nights").alias("parcel_id"),
            F.max("nights").alias("nights"),
        )
    )


def filter_small_networks(
    device_ips: DataFrame, max_devices: int = MAX_NETWORK_DEVICES
) -> DataFrame:
    """Keep rows whose IP address has 2 to ``max_devices`` devices. The input must be unique by IP and device."""
    device_counts = device_ips.groupBy("ip_address").count()
    small_networks = device_counts.filter(
        (col("ip_address") != "") & col("count").between(2, max_devices)
    )
    return lookup(device_ips, small_networks.drop("count"), "ip_address")


def cluster_devices_by_network(
    device_ips: DataFrame, max_devices: int = MAX_NETWORK_DEVICES
) -> DataFrame:
    """Label each device with its connected component, using shared small networks as edges."""
    edges = build_star_edges(
        filter_small_networks(device_ips, max_devices), ["ip_address"], "device_id"
    )
    return label_clusters(device_ips.select("device_id").distinct(), edges, "device_id")


def get_addressable_device_ips(tables: Tables) -> DataFrame:
    """Return the distinct IP addresses of each addressable device, scanning the signals only once."""
    device_ips = tables["device_signals"].select("ip_address", "device_id").distinct()
    return materialize(filter_addressable(device_ips, tables["audience_feeds"]))


def device_home_parcels(
    spark: SparkSession, data_dir: str, min_nights: int = MIN_HOME_NIGHTS
) -> DataFrame:
    """Map addressable devices to the parcel where they spend the most nights, for joining to households."""
    tables = Tables(spark, data_dir)
    return filter_addressable(
        infer_home_parcels(tables["device_signals"], tables["parcels"], min_nights),
        tables["audience_feeds"],
    )


def device_ip_clusters(
    spark: SparkSession, data_dir: str, max_devices: int = MAX_NETWORK_DEVICES
) -> DataFrame:
    """Cluster addressable devices that are connected through shared small networks into likely households."""
    return cluster_devices_by_network(
        get_addressable_device_ips(Tables(spark, data_dir)), max_devices
    )
