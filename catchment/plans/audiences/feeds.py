"""Third-party device feeds: weekly segments, purchased audiences and opt-outs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from catchment.functions.devices import is_valid_device_id
from catchment.operators.joins import anti_join

WEEKLY_FEED = "weekly"
OPT_OUT_FEED = "suppression"

# Campaign audience sources, in priority order.
VISIT_SOURCE = "visit_based"
PURCHASED_FEEDS = ("ip_matched", "lookalike")


def filter_feeds(feeds: DataFrame, *feed_names: str) -> DataFrame:
    """Return the rows that belong to the named feeds."""
    return feeds.filter(col("feed").isin(*feed_names))


def without_opt_outs(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Drop the rows of opted-out devices. Null device IDs never match, so those rows are always kept."""
    return anti_join(df, filter_feeds(feeds, OPT_OUT_FEED), "device_id")


def filter_addressable(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep devices that may be profiled and targeted: those with a valid ID that have not opted out.

    Where possible, apply this after aggregating by device: the join is then small, and Spark still pushes
    the valid-ID predicate down to the scan.
    """
    return without_opt_outs(df.filter(is_valid_device_id()), feeds)


def union_audience_sources(visits: DataFrame, feeds: DataFrame) -> DataFrame:
    """Union the devices from visits and purchased feeds, tagged by ``source``, without deduplicating."""
    purchased = filter_feeds(feeds, *PURCHASED_FEEDS).select(
        "device_id", col("feed").alias("source")
    )
    return visits.select("device_id", lit(VISIT_SOURCE).alias("source")).unionByName(
        purchased
    )
