"""Build audiences for delivery. All of them exclude opted-out devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    lit,
    size,
    when,
    xxhash64,
)

from catchment.operators.joins import lookup, semi_join
from catchment.plans.audiences.feeds import (
    PURCHASED_FEEDS,
    VISIT_SOURCE,
    WEEKLY_FEED,
    filter_addressable,
    union_audience_sources,
    filter_feeds,
)
from catchment.plans.households.homes import (
    get_addressable_device_ips,
    infer_home_cells,
    filter_small_networks,
)
from catchment.plans.households.parcels import (
    get_parcel_households,
    with_nearest_parcel,
)
from catchment.plans.visits.matching import DEFAULT_FLIGHT, Flight
from catchment.sources.parquet import replace_table
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables

CONTROL_SHARE = 0.1
DEFAULT_EXPERIMENT = "holdout"


def deduplicate_devices(device_sources: DataFrame) -> DataFrame:
    """Return one row per device with its highest-priority ``source`` and the number of sources it appears in."""
    source_exprs = [
        when(bool_or(col("source") == name), name)
        for name in (VISIT_SOURCE, *PURCHASED_FEEDS)
    ]
    by_device = device_sources.groupBy("device_id").agg(
        array_compact(array(*source_exprs)).alias("sources")
    )
    return by_device.select(
        "device_id",
        get("sources", 0).alias("source"),
        size("sources").alias("source_count"),
    )


def find_network_neighbours(visitors: DataFrame, networks: DataFrame) -> DataFrame:
    """Return non-visitors that share a small network with a visitor, with counts of shared IPs and linked visitors."""
    members = lookup(
        networks, visitors.withColumn("visitor", col("device_id")), "device_id", "left"
    )
    # The collected arrays stay short because the input only contains small networks.
    by_network = members.groupBy("ip_address").agg(
        collect_list("visitor").alias("visitors"),
        collect_list(when(col("visitor").isNull(), col("device_id"))).alias("others"),
    )
    return (
        by_network.withColumn("device_id", explode("others"))
        .withColumn("visitor", explode("visitors"))
        .groupBy("device_id")
        .agg(
            count_distinct("ip_address").alias("shared_addresses"),
            count_distinct("visitor").alias("linked_visitors"),
        )
    )


def assign_experiment_arms(
    devices: DataFrame,
    control_share: float = CONTROL_SHARE,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Add ``arm`` by hashing only the experiment name and device ID, so assignments are stable across runs."""
    normalized_hash = xxhash64(lit(experiment), "device_id") / 2.0**64 + 0.5
    return devices.withColumn(
        "arm", when(normalized_hash < control_share, "control").otherwise("treatment")
    )


def find_visitor_households(
    visitors: DataFrame, signals: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return the households on visitors' inferred home parcels, with the number of visitor devices in each."""
    home_cells = materialize(
        infer_home_cells(semi_join(signals, visitors, "device_id"))
    )
    parcel_device_counts = (
        with_nearest_parcel(home_cells, parcels).groupBy("parcel_id").count()
    )
    matched_households = lookup(
        get_parcel_households(parcels), parcel_device_counts, "parcel_id"
    )
    return matched_households.groupBy("household_id").agg(
        F.sum("count").alias("devices")
    )


def deliverable_audience(
    spark: SparkSession,
    data_dir: str,
    flight: Flight = DEFAULT_FLIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a campaign's visitors and purchased audiences, deduplicated to one row per addressable device."""
    tables = Tables(spark, data_dir)
    feeds = tables["audience_feeds"]
    audience = filter_addressable(
        deduplicate_devices(union_audience_sources(flight.visitors(tables), feeds)),
        feeds,
    )
    return replace_table(
        audience, resolve_output_folder(spark, output_dir) / "deliverable_audience"
    )


def ip_matched_audience(
    spark: SparkSession, data_dir: str, flight: Flight = DEFAULT_FLIGHT
) -> DataFrame:
    """Find additional devices that share a small network, such as a home network, with a campaign's visitors."""
    tables = Tables(spark, data_dir)
    return find_network_neighbours(
        flight.visitors(tables),
        filter_small_networks(get_addressable_device_ips(tables)),
    )


def audience_holdout_split(
    spark: SparkSession,
    data_dir: str,
    control_share: float = CONTROL_SHARE,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Deterministically hold out a share of the addressable audience as a control group before delivery."""
    feeds = Tables(spark, data_dir)["audience_feeds"]
    devices = (
        filter_feeds(feeds, WEEKLY_FEED, *PURCHASED_FEEDS)
        .select("device_id")
        .distinct()
    )
    return assign_experiment_arms(
        filter_addressable(devices, feeds), control_share, experiment
    )


def household_audience(
    spark: SparkSession, data_dir: str, flight: Flight = DEFAULT_FLIGHT
) -> DataFrame:
    """Resolve a campaign's visitors to households for direct mail."""
    tables = Tables(spark, data_dir)
    visitors = filter_addressable(flight.visitors(tables), tables["audience_feeds"])
    return find_visitor_households(
        visitors, tables["device_signals"], tables["parcels"]
    )
