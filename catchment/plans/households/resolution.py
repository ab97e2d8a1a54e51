"""Resolve each device to one household, with a confidence score.

The first step selects a parcel by weighted vote. Each night a device spends on a parcel is one vote, and
nights of other devices on its home network count at a lower weight, which also locates devices that never
report a position. The second step selects a household on that parcel. Devices on the same home network get
the same household, and networks are assigned to households round-robin. The data does not identify which
unit a device belongs to, so the confidence is divided by the number of homes on the parcel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from catchment.functions.addresses import is_valid_postal_key
from catchment.functions.columns import deterministic_max_by
from catchment.functions.times import is_night, night_index
from catchment.operators.joins import lookup, semi_join
from catchment.operators.ordering import number_rows
from catchment.plans.audiences.feeds import filter_addressable
from catchment.plans.households.homes import count_parcel_nights, filter_small_networks
from catchment.plans.households.parcels import get_parcel_households
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

# Weight of a night from another device on the same home network, relative to one of the device's own nights.
HOUSEMATE_WEIGHT = 0.5
# Smoothing term added to the denominator to keep confidence low when there is little evidence.
CONFIDENCE_SMOOTHING_NIGHTS = 1.0
CONFIDENCE_BANDS = 10


def count_ip_nights(signals: DataFrame) -> DataFrame:
    """Count the distinct nights for each device and IP address, including pairs with zero nights."""
    night = when(is_night("observation_ts"), night_index("observation_ts"))
    return signals.groupBy("device_id", "ip_address").agg(
        count_distinct(night).alias("nights")
    )


def infer_home_networks(ip_nights: DataFrame) -> DataFrame:
    """Return the ``ip_address`` of the small network that each device used on the most nights."""
    night_networks = filter_small_networks(ip_nights).filter(col("nights") > 0)
    return night_networks.groupBy("device_id").agg(
        deterministic_max_by("ip_address", "nights").alias("ip_address")
    )


def compute_parcel_votes(parcel_nights: DataFrame, networks: DataFrame) -> DataFrame:
    """Sum, per device and parcel, the device's own ``nights`` and its ``votes``, which add weighted housemate nights."""
    housemates = lookup(
        networks, networks.withColumnRenamed("device_id", "housemate"), "ip_address"
    )
    housemate_votes = lookup(
        parcel_nights,
        housemates.filter(col("device_id") != col("housemate")),
        "device_id",
    ).select(
        col("housemate").alias("device_id"),
        "parcel_id",
        lit(0).alias("nights"),
        (col("nights") * HOUSEMATE_WEIGHT).alias("votes"),
    )
    all_votes = parcel_nights.withColumn(
        "votes", col("nights").cast("double")
    ).unionByName(housemate_votes)
    return all_votes.groupBy("device_id", "parcel_id").agg(
        F.sum("nights").alias("nights"), F.sum("votes").alias("votes")
    )


def rank_parcel_households(parcels: DataFrame, links: DataFrame) -> DataFrame:
    """Rank each parcel's households in the ``home`` column, ordering those with a valid postal key first.

    Households with the same parcel and postal key are duplicates, so only the lowest id is kept.
    """
    postal_keys = (
        links.filter(is_valid_postal_key())
        .groupBy("household_id")
        .agg(F.min("postal_code_ext").alias("mailbox"))
    )
    is_key_missing = col("mailbox").isNull()
    homes = (
        lookup(get_parcel_households(parcels), postal_keys, "household_id", "left")
        .groupBy("parcel_id", "mailbox", when(is_key_missing, col("household_id")))
        .agg(F.min("household_id").alias("household_id"))
        .select("parcel_id", "household_id", is_key_missing.alias("no_mailbox"))
    )
    return number_rows(
        materialize(homes), ["parcel_id"], ["no_mailbox", "household_id"], "home"
    ).drop("no_mailbox")


def select_home_parcels(votes: DataFrame, homes: DataFrame) -> DataFrame:
    """Select the occupied parcel with the most votes per device. Votes for vacant parcels lower the confidence."""
    home_counts = homes.groupBy("parcel_id").agg(count("*").alias("homes"))
    sort_key = struct(-col("votes"), "parcel_id", "votes", "nights", "homes")
    top_parcels = (
        lookup(votes, home_counts, "parcel_id", "left")
        .groupBy("device_id")
        .agg(
            F.min(when(col("homes") > 0, sort_key)).alias("best"),
            F.sum("votes").alias("all_votes"),
        )
        .dropna()
    )
    confidence = (
        col("best.votes")
        / (col("all_votes") + CONFIDENCE_SMOOTHING_NIGHTS)
        / col("best.homes")
    )
    return top_parcels.select(
        "device_id",
        "best.parcel_id",
        "best.votes",
        "best.nights",
        "best.homes",
        confidence.alias("confidence"),
    )


def assign_households(
    device_parcels: DataFrame, networks: DataFrame, homes: DataFrame
) -> DataFrame:
    """Assign a ``household_id`` to each parcel's devices, round-robin by network in descending order of votes."""
    group_keys = ["parcel_id", "ip_address", "lone_device"]
    device_parcels = lookup(device_parcels, networks, "device_id", "left")
    device_parcels = materialize(
        device_parcels.withColumn(
            "lone_device", when(isnull("ip_address"), col("device_id"))
        )
    )
    device_groups = device_parcels.groupBy(*group_keys).agg(
        (-F.sum("votes")).alias("weakness")
    )
    ranked_groups = number_rows(
        device_groups, ["parcel_id"], ["weakness", "ip_address", "lone_device"], "turn"
    )
    ranked_devices = lookup(device_parcels, ranked_groups, group_keys, nulls_match=True)
    return lookup(
        ranked_devices.withColumn("home", (col("turn") - 1) % col("homes") + 1),
        homes,
        ["parcel_id", "home"],
    )


def resolve_devices(
    signals: DataFrame, parcels: DataFrame, links: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return one row per addressable device. Unresolved devices have a null household and a confidence of 0."""
    ip_nights = materialize(filter_addressable(count_ip_nights(signals), feeds))
    networks = materialize(infer_home_networks(ip_nights))
    votes = compute_parcel_votes(
        materialize(filter_addressable(count_parcel_nights(signals, parcels), feeds)),
        networks,
    )
    homes = rank_parcel_households(parcels, links)
    assignments = assign_households(select_home_parcels(votes, homes), networks, homes)
    return (
        lookup(
            ip_nights.select("device_id").distinct(), assignments, "device_id", "left"
        )
        .withColumn("shares_network", isnotnull("ip_address"))
        .select(
            "device_id",
            "household_id",
            "parcel_id",
            "nights",
            "shares_network",
            "confidence",
        )
        .fillna(0, ["nights", "confidence"])
    )


def evaluate_against_signups(
    resolved: DataFrame, signups: DataFrame, links: DataFrame
) -> DataFrame:
    """Count, per confidence band, the assigned devices and how many are checked and confirmed by a sign-up.

    A device is checked against its latest sign-up whose postal key is linked to a household. Null timestamps sort
    earliest and ties are broken by highest ``signup_id``. The device is confirmed if its household is linked to that
    key. Some users sign up with an address other than their own, so even a perfect assignment scores below 1.
    """
    valid_links = (
        links.filter(is_valid_postal_key())
        .select("postal_code_ext", "household_id")
        .dropna()
        .distinct()
    )
    latest_key = max_by("postal_code_ext", struct("signup_ts", "signup_id")).alias(
        "postal_code_ext"
    )
    signup_keys = (
        semi_join(signups, valid_links, "postal_code_ext")
        .groupBy("device_id")
        .agg(latest_key)
    )
    assignments = resolved.dropna(subset="household_id").join(
        signup_keys, "device_id", "left"
    )
    band = floor(col("confidence") * CONFIDENCE_BANDS) / CONFIDENCE_BANDS
    return (
        lookup(
            assignments,
            valid_links.withColumn("agrees", lit(True)),
            valid_links.columns,
            "left",
        )
        .groupBy(band.alias("confidence_from"))
        .agg(
            count("*").alias("devices"),
            avg("confidence").alias("mean_confidence"),
            count("postal_code_ext").alias("checked"),
            count("agrees").alias("confirmed"),
        )
        .withColumn("confirmed_share", try_divide("confirmed", "checked"))
    )


def device_household_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each addressable device to one household using nighttime locations, home networks and homes per parcel."""
    tables = Tables(spark, data_dir)
    signals = tables["device_signals"]
    feeds = tables["audience_feeds"]
    return resolve_devices(signals, tables["parcels"], tables["household_links"], feeds)


def household_resolution_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate household assignments against sign-up addresses to help choose a confidence threshold for delivery."""
    tables = Tables(spark, data_dir)
    resolved = device_household_resolution(spark, data_dir)
    return evaluate_against_signups(
        resolved, tables["device_signups"], tables["household_links"]
    )
