"""Weekly segment analysis: delivery validation, drift, churn, affinity and overlap."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    format_string,
    lag,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_divide,
    when,
)

from catchment.functions.devices import hash_device_id, is_valid_device_id
from catchment.operators.joins import lookup
from catchment.operators.ordering import with_global_row_number
from catchment.operators.sketches import group_by_salted_keys
from catchment.plans.audiences.feeds import PURCHASED_FEEDS, WEEKLY_FEED, filter_feeds
from catchment.plans.visits.matching import list_visitors
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

DEFAULT_WEEK = date(2020, 1, 13)
MAX_WEEKLY_CHANGE = 0.2

# Segments counted by the weekly validation, keyed by output column name.
CHECKED_SEGMENTS = {"seg_a": "segment_a", "seg_b": "segment_b", "seg_c": "segment_c"}

# Sketches with 2**14 entries have a standard error of 0.8% of the union size.
_OVERLAP_SKETCH_BITS = 14


def summarize_week(feeds: DataFrame, week_start: date) -> DataFrame:
    """Return one row with the week's record count, distinct devices per checked segment, and a summary message."""
    device_counts = [
        count_distinct(when(col("segment") == segment, col("device_id"))).alias(label)
        for label, segment in CHECKED_SEGMENTS.items()
    ]
    template = "; ".join(f"{label}: %s" for label in ("Records", *CHECKED_SEGMENTS))
    return (
        filter_feeds(feeds, WEEKLY_FEED)
        .filter(col("week_start") == week_start)
        .agg(count("*").alias("total_records"), *device_counts)
        .withColumn(
            "message", format_string(template, "total_records", *CHECKED_SEGMENTS)
        )
    )


def compute_weekly_churn(feeds: DataFrame) -> DataFrame:
    """Count the members per segment and week, and the devices that joined or dropped out since seven days earlier."""
    is_member = col("is_member")
    was_member = col("was_member")
    # Explode each membership into the following week as well, to avoid a self-join.
    return (
        _get_weekly_members(feeds)
        .withColumn("days_on", explode(lit([0, 7])))
        .groupBy(
            "segment",
            "device_id",
            date_add("week_start", "days_on").alias("week_start"),
        )
        .agg(
            bool_or(col("days_on") == 0).alias("is_member"),
            bool_or(col("days_on") == 7).alias("was_member"),
        )
        .groupBy("segment", "week_start")
        .agg(
            count_if(is_member).alias("members"),
            count_if(~was_member).alias("joined"),
            count_if(~is_member).alias("dropped"),
        )
        .filter(col("members") > 0)
    )


def detect_weekly_drift(
    feeds: DataFrame, threshold: float = MAX_WEEKLY_CHANGE
) -> DataFrame:
    """Compute each segment's week-over-week size change, from its first delivery to the feed's last week.

    Missing weeks are filled with 0 devices. A week is flagged as suspect if it is missing, follows a missing
    week, or has a relative change of more than ``threshold`` in either direction.
    """
    group_keys = ["segment", "week_start"]
    weekly_counts = materialize(
        _get_weekly_members(feeds)
        .groupBy(*group_keys)
        .agg(count_distinct("device_id").alias("devices"))
    )
    (last_week,) = weekly_counts.agg(F.max("week_start")).first()
    week_range = sequence(
        F.min("week_start"), lit(last_week).cast("date"), expr("INTERVAL 7 DAYS")
    )
    expected_weeks = weekly_counts.groupBy("segment").agg(
        explode(week_range).alias("week_start"), lit(0).alias("devices")
    )

    devices = col("devices")
    previous_devices = lag("devices").over(
        Window.partitionBy("segment").orderBy("week_start")
    )
    relative_change = try_divide(devices - previous_devices, previous_devices)
    is_suspect = coalesce(
        (devices == 0) | (previous_devices == 0) | (F.abs(relative_change) > threshold),
        lit(False),
    )
    return (
        weekly_counts.unionByName(expected_weeks)
        .groupBy(*group_keys)
        .agg(F.max("devices").alias("devices"))
        .withColumns(
            {
                "previous_devices": previous_devices,
                "relative_change": relative_change,
                "is_suspect": is_suspect,
            }
        )
    )


def compute_segment_affinity(feeds: DataFrame, visitors: DataFrame) -> DataFrame:
    """Compute affinity per list and segment: the segment's share of the list's visitors divided by its overall share."""
    # Also add every device to a null segment, whose counts provide the denominators for the shares.
    members = materialize(
        filter_feeds(feeds, WEEKLY_FEED)
        .filter(is_valid_device_id() & col("segment").isNotNull())
        .select("device_id", explode(array("segment", lit(None))).alias("segment"))
        .distinct()
    )
    is_total = col("segment").isNull()
    segment_totals = members.groupBy("segment").agg(count("*").alias("segment_devices"))
    total_devices = members.filter(is_total).agg(count("*")).scalar()
    visitor_counts = materialize(
        lookup(visitors, members, "device_id")
        .groupBy("list_id", "segment")
        .agg(count("*").alias("devices"))
    )
    list_totals = visitor_counts.filter(is_total).select(
        "list_id", col("devices").alias("list_devices")
    )
    affinity = (col("devices") / col("list_devices")) / (
        col("segment_devices") / total_devices
    )
    with_totals = lookup(
        lookup(visitor_counts, list_totals, "list_id"), segment_totals, "segment"
    )
    return with_totals.select(
        "list_id", "segment", "devices", affinity.alias("affinity")
    )


def build_audience_sketches(feeds: DataFrame) -> DataFrame:
    """Build one theta sketch of devices per weekly segment and per purchased feed."""
    is_weekly = col("feed") == WEEKLY_FEED
    audience_name = when(is_weekly, concat("feed", lit(":"), "segment")).otherwise(
        col("feed")
    )
    selected_feeds = filter_feeds(feeds, WEEKLY_FEED, *PURCHASED_FEEDS)
    members = selected_feeds.select(
        audience_name.alias("audience"), hash_device_id().alias("device")
    ).dropna()
    return (
        group_by_salted_keys(members, "audience")
        .agg(theta_sketch_agg("device", _OVERLAP_SKETCH_BITS).alias("sketch"))
        .groupBy("audience")
        .agg(theta_union_agg("sketch", _OVERLAP_SKETCH_BITS).alias("sketch"))
    )


def estimate_audience_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes for every pair of audiences from their sketches.

    Each audience is equi-joined to the preceding ones by row number, so the cost is linear in the output size.
    """
    numbered = with_global_row_number(sketches, ["audience"], "number")
    left = numbered.toDF("audience_a", "sketch_a", "number")
    right = (
        numbered.toDF("audience_b", "sketch_b", "number")
        .filter(col("number") > 1)
        .withColumn("number", explode(sequence(lit(1), col("number") - 1)))
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _OVERLAP_SKETCH_BITS)
    )
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")), union_size
    )
    return lookup(right, left, "number").select(
        "audience_a",
        "audience_b",
        union_size.alias("approx_union"),
        intersection_size.alias("approx_shared"),
    )


def weekly_segment_validation(
    spark: SparkSession, data_dir: str, week_start: date = DEFAULT_WEEK
) -> DataFrame:
    """Report one week's record count and the distinct device counts of three segments to validate the delivery."""
    return summarize_week(Tables(spark, data_dir)["audience_feeds"], week_start)


def weekly_segment_drift(
    spark: SparkSession, data_dir: str, threshold: float = MAX_WEEKLY_CHANGE
) -> DataFrame:
    """Check all weekly deliveries, flagging segments that change sharply in size, skip a week or stop arriving."""
    return detect_weekly_drift(Tables(spark, data_dir)["audience_feeds"], threshold)


def segment_weekly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that join and drop out of each segment from week to week."""
    return compute_weekly_churn(Tables(spark, data_dir)["audience_feeds"])


def segment_list_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which segments are over-represented among each location list's visitors; an affinity of 1 is neutral."""
    tables = Tables(spark, data_dir)
    visitors = list_visitors(tables["device_signals"], tables["target_locations"])
    return compute_segment_affinity(tables["audience_feeds"], visitors)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap of segments and purchased audiences, for planning."""
    return estimate_audience_overlaps(
        build_audience_sketches(Tables(spark, data_dir)["audience_feeds"])
    )


def _get_weekly_members(feeds: DataFrame) -> DataFrame:
    return filter_feeds(feeds, WEEKLY_FEED).dropna(
        subset=["device_id", "segment", "week_start"]
    )
