"""Campaign visit attribution: delivery totals, lift, last-touch attribution and third-party visit verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
)

from catchment.functions.devices import is_valid_device_id
from catchment.functions.times import SECONDS_PER_DAY
from catchment.operators.intervals import with_event_nearby, with_recent_events
from catchment.operators.joins import lookup, semi_join
from catchment.plans.audiences.feeds import filter_addressable
from catchment.plans.campaigns.serving import (
    filter_active_campaigns,
    deduplicate_impressions,
)
from catchment.plans.visits.matching import (
    get_all_matches,
    list_visitors,
    match_signals,
    filter_primary_signals,
)
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

LOOKBACK_DAYS = 14
CONFIRMATION_SECONDS = 1_800

_EXPOSURE_KEY = ["campaign_id", "device_id"]


def join_campaigns_in_flight(
    observations: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Join each observation to the campaigns promoting its location list on that date, adding ``campaign_id``."""
    observation_date = col("observation_date")
    flights = campaigns.select("campaign_id", "list_id", "start_date", "end_date")
    is_in_flight = observation_date.between(
        col("start_date"), coalesce("end_date", observation_date)
    )
    return (
        observations.join(flights, "list_id")
        .filter(is_in_flight)
        .select("campaign_id", *observations.columns)
    )


def compute_delivery_totals(
    campaigns: DataFrame, signals: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count devices, visits and visited locations per campaign, limited to its location list and flight dates."""
    matches = match_signals(signals, _filter_promoted_locations(locations, campaigns))
    observations = matches.select(
        "list_id", "observation_date", "device_id", "location_id"
    )
    totals = (
        join_campaigns_in_flight(observations, campaigns)
        .select(*_EXPOSURE_KEY, "location_id")
        .distinct()
        .groupBy("campaign_id")
        .agg(
            count_distinct("device_id").alias("unique_devices"),
            count("*").alias("total_visits"),
            count_distinct("location_id").alias("visited_locations"),
        )
    )
    return campaigns.select("campaign_id").join(totals, "campaign_id", "left").fillna(0)


def compute_visit_lift(
    campaigns: DataFrame,
    impressions: DataFrame,
    signals: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Compute lift per campaign: the visit rate of exposed devices divided by that of the rest of the panel.

    The panel is every valid device ID with a primary signal. The control group size is the panel size minus the
    exposed count, which avoids cross joining campaigns with unexposed devices.
    """
    panel = materialize(
        filter_primary_signals(signals)
        .filter(is_valid_device_id())
        .select("device_id")
        .distinct()
    )
    exposures = impressions.join(campaigns, "campaign_id", "left_semi").select(
        *_EXPOSURE_KEY, lit(True).alias("is_ad")
    )
    observations = list_visitors(
        signals, _filter_promoted_locations(locations, campaigns), "observation_date"
    )
    visits = join_campaigns_in_flight(observations, campaigns).select(
        *_EXPOSURE_KEY, lit(False).alias("is_ad")
    )
    device_flags = (
        exposures.unionByName(visits)
        .groupBy(*_EXPOSURE_KEY)
        .agg(bool_or("is_ad").alias("saw_ad"), bool_or(~col("is_ad")).alias("visited"))
    )

    saw_ad = col("saw_ad")
    visited = col("visited")
    counts = (
        lookup(device_flags, panel, "device_id")
        .groupBy("campaign_id")
        .agg(
            count_if(saw_ad).alias("exposed"),
            count_if(saw_ad & visited).alias("exposed_visitors"),
            count_if(~saw_ad).alias("control_visitors"),
        )
    )
    control_size = (panel.count() - col("exposed")).alias("control")
    visit_rates = [
        try_divide(f"{group}_visitors", group) for group in ("exposed", "control")
    ]
    return (
        campaigns.select("campaign_id")
        .join(counts, "campaign_id", "left")
        .fillna(0)
        .select(
            "campaign_id",
            "exposed",
            "exposed_visitors",
            control_size,
            "control_visitors",
        )
        .withColumn("lift", try_divide(*visit_rates))
    )


def attribute_last_touch(
    visits: DataFrame, impressions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each distinct visit with its last campaign impression and impression count in the lookback window."""
    visits = visits.dropna(subset=[*_EXPOSURE_KEY, "visit_ts"]).distinct()
    visitor_impressions = semi_join(
        impressions.dropna(subset=["impression_ts"]), visits, _EXPOSURE_KEY
    )
    touches = deduplicate_impressions(
        visitor_impressions, *_EXPOSURE_KEY, "impression_ts", "channel"
    )
    attributed_visits = with_recent_events(
        visits,
        touches,
        _EXPOSURE_KEY,
        "visit_ts",
        "impression_ts",
        lookback_days * SECONDS_PER_DAY,
    )
    return attributed_visits.select(
        *visits.columns,
        col("recent_events").alias("touches"),
        "latest_event.impression_id",
        "latest_event.channel",
        (col("visit_ts") - col("latest_event.impression_ts")).alias("lag_seconds"),
    )


def verify_visits(
    visits: DataFrame, matches: DataFrame, tolerance_seconds: int = CONFIRMATION_SECONDS
) -> DataFrame:
    """Count per campaign the distinct visits that are reported, checkable, and confirmed by a matched signal."""
    join_keys = ["device_id", "location_id"]
    observations = semi_join(matches.filter(is_valid_device_id()), visits, join_keys)
    flagged_visits = with_event_nearby(
        visits.distinct(),
        observations,
        join_keys,
        "visit_ts",
        "observation_ts",
        tolerance_seconds,
    )
    return flagged_visits.groupBy("campaign_id").agg(
        count("*").alias("reported"),
        count_if(
            is_valid_device_id() & isnotnull("location_id") & isnotnull("visit_ts")
        ).alias("checkable"),
        count_if("event_nearby").alias("confirmed"),
    )


def all_campaigns_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure visits for all active campaigns in one pass, using each campaign's location list and flight dates."""
    tables = Tables(spark, data_dir)
    return compute_delivery_totals(
        filter_active_campaigns(tables["campaigns"]),
        tables["device_signals"],
        tables["target_locations"],
    )


def campaign_visit_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the visit rates of exposed and unexposed devices for each active campaign."""
    tables = Tables(spark, data_dir)
    campaigns = filter_active_campaigns(tables["campaigns"])
    return compute_visit_lift(
        campaigns,
        tables["impressions"],
        tables["device_signals"],
        tables["target_locations"],
    )


def last_touch_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute each reported visit by an addressable device to the campaign's most recent prior impression."""
    tables = Tables(spark, data_dir)
    visits = filter_addressable(tables["store_visits"], tables["audience_feeds"])
    return attribute_last_touch(visits, tables["impressions"], lookback_days)


def reported_visit_verification(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = CONFIRMATION_SECONDS
) -> DataFrame:
    """Verify visits reported by a third party against our own device signals."""
    tables = Tables(spark, data_dir)
    return verify_visits(
        tables["store_visits"], get_all_matches(tables), tolerance_seconds
    )


def _filter_promoted_locations(locations: DataFrame, campaigns: DataFrame) -> DataFrame:
    return locations.join(campaigns, "list_id", "left_semi")
