"""Lookalike audiences: devices that resemble a chain's visitors in their segments and ad exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    count_if,
    lit,
    log1p,
    signum,
)

from catchment.functions.devices import is_valid_device_id
from catchment.operators.classifier import Classifier, hash_category
from catchment.operators.joins import lookup, semi_join
from catchment.plans.audiences.feeds import WEEKLY_FEED, filter_feeds
from catchment.plans.campaigns.serving import deduplicate_impressions
from catchment.plans.visits.matching import DEFAULT_FLIGHT
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables

LOOKALIKE_MODEL = Classifier(
    label="is_visitor",
    numbers=["ads", "chain_ads", "saw_chain_ad", "located_ads"],
    categories="segments",
)


def build_device_features(
    feeds: DataFrame, impressions: DataFrame, campaigns: DataFrame, list_id: int
) -> DataFrame:
    """Build the model features for every valid device ID in the weekly feed.

    Each segment is hashed twice: by name, and by name crossed with the device's maximum score in buckets of 0.25.
    Impression counts are log-scaled and cover all ads, ads that promote the chain, and ads with coordinates.
    """
    score_bucket = (col("score") * 4).try_cast("int")
    segment_hashes = array_union(
        collect_set(hash_category("segment")),
        collect_set(hash_category("segment", score_bucket)),
    )
    segment_features = (
        filter_feeds(feeds, WEEKLY_FEED)
        .filter(is_valid_device_id())
        .groupBy("device_id", "segment")
        .agg(F.max("score").alias("score"))
        .groupBy("device_id")
        .agg(segment_hashes.alias("segments"))
    )
    unique_impressions = deduplicate_impressions(
        impressions.filter(is_valid_device_id()), "campaign_id", "device_id", "lat"
    )
    chain_ad_count = count_if(col("list_id") == list_id)
    exposure_features = (
        lookup(
            unique_impressions,
            campaigns.select("campaign_id", "list_id"),
            "campaign_id",
            "left",
        )
        .groupBy("device_id")
        .agg(
            log1p(count("*")).alias("ads"),
            log1p(chain_ad_count).alias("chain_ads"),
            signum(chain_ad_count).alias("saw_chain_ad"),
            log1p(count("lat")).alias("located_ads"),
        )
    )
    return lookup(segment_features, exposure_features, "device_id", "left").fillna(0)


def flag_visitors(
    devices: DataFrame, visits: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``is_visitor``, true if the device has a reported visit to any of the locations."""
    visitors = semi_join(visits, locations, "location_id").select(
        "device_id", lit(True).alias("is_visitor")
    )
    return lookup(devices, visitors.distinct(), "device_id", "left").fillna(
        False, ["is_visitor"]
    )


def lookalike_scoring(
    spark: SparkSession,
    data_dir: str,
    list_id: int = DEFAULT_FLIGHT.list_ids[0],
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a lookalike model for a chain's visitors, then score every device in the weekly feed."""
    tables = Tables(spark, data_dir)
    model_path = resolve_output_folder(spark, output_dir) / "lookalike_model"
    features = build_device_features(
        tables["audience_feeds"], tables["impressions"], tables["campaigns"], list_id
    )
    chain_locations = tables["target_locations"].filter(col("list_id") == list_id)
    labeled_df = materialize(
        flag_visitors(features, tables["store_visits"], chain_locations)
    )
    LOOKALIKE_MODEL.train(labeled_df, model_path)
    return LOOKALIKE_MODEL.score(labeled_df, model_path, "score").select(
        "device_id", "is_visitor", "held_out", "score"
    )
