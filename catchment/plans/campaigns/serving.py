"""Helpers for the campaign table and the impression log, which has at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from catchment.functions.columns import ColumnOrName

ACTIVE_STATUS = "active"
REPORTED_CHANNELS = ("mobile", "desktop")


def filter_active_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the campaigns whose status is active."""
    return campaigns.filter(col("status") == ACTIVE_STATUS)


def deduplicate_impressions(
    impressions: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return one row per ``impression_id`` with the given columns. Assumes redelivered rows are exact duplicates."""
    return impressions.select("impression_id", *columns).distinct()


def channel_count_columns() -> list[Column]:
    """Return a row count aggregate for each reported channel, aliased as ``<channel>_impressions``."""
    return [
        count_if(col("channel") == name).alias(f"{name}_impressions")
        for name in REPORTED_CHANNELS
    ]
