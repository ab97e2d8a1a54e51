"""Streaming campaign jobs: hourly pacing and store visits that follow an ad impression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from catchment.functions.columns import floor_div
from catchment.functions.devices import is_valid_device_id
from catchment.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from catchment.operators.intervals import join_events_within
from catchment.operators.joins import semi_join
from catchment.plans.campaigns.serving import (
    filter_active_campaigns,
    channel_count_columns,
)
from catchment.sources.parquet import write_table
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable
from catchment.streaming.batches import BatchTable, batch_writer, run_available_now

EXPOSURE_SECONDS = SECONDS_PER_DAY
EXPOSED_VISIT_SCHEMA = """
    impression_id bigint, location_id bigint, visit_ts bigint, campaign_id bigint, device_id string,
    lag_seconds bigint"""

_EXPOSURE = ["campaign_id", "device_id"]


def pacing_writer(
    impressions: DataFrame, campaigns: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Build a writer that upserts the hourly campaign counts changed by each micro-batch.

    The streaming state holds the impression ids and the running counts.
    """
    hour = (floor_div("impression_ts", SECONDS_PER_HOUR) * SECONDS_PER_HOUR).alias(
        "hour_ts"
    )
    counts = (
        impressions.filter(isnotnull("impression_ts"))
        .select("impression_id", "campaign_id", hour, "channel")
        .dropDuplicates(["impression_id"])
        .groupBy(*table.key)
        .agg(count("*").alias("impressions"), *channel_count_columns())
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        # Materialize the batch first: a join with an empty campaigns table would skip it and its state update.
        with table.folder.staging() as staging:
            table.upsert(
                semi_join(
                    write_table(batch, staging / "counts"), campaigns, "campaign_id"
                )
            )

    return batch_writer(counts, table.folder, write_batch).outputMode("update")


def exposed_visits_writer(
    impressions: DataFrame, visits: DataFrame, table: BatchTable
) -> DataStreamWriter:
    """Build a writer that appends each pair of an impression and a visit up to a day later exactly once.

    Either event may arrive first. Both streams are deduplicated and joined in keyed state, by campaign, device and day.
    """

    def select_distinct_events(df: DataFrame, ts_col: str, id_col: str) -> DataFrame:
        valid_df = df.filter(
            is_valid_device_id() & isnotnull("campaign_id") & isnotnull(ts_col)
        )
        return valid_df.select(*_EXPOSURE, ts_col, id_col).distinct()

    ads = select_distinct_events(impressions, "impression_ts", "impression_id")
    visits = select_distinct_events(visits, "visit_ts", "location_id")
    pairs = join_events_within(
        ads, visits, _EXPOSURE, "impression_ts", "visit_ts", EXPOSURE_SECONDS
    )
    pairs = pairs.select(
        "impression_id", "location_id", "visit_ts", *_EXPOSURE, "lag_seconds"
    )
    return batch_writer(pairs, table.folder, table.append)


def stream_campaign_pacing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each active campaign's streamed impressions per hour and channel, deduplicating redeliveries."""
    tables = Tables(spark, data_dir)
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "campaign_pacing",
        key=["campaign_id", "hour_ts"],
    )
    run_available_now(
        pacing_writer(
            tables.stream("impressions"),
            filter_active_campaigns(tables["campaigns"]),
            table,
        )
    )
    return table.read()


def stream_exposed_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the impression and store-visit streams to report visits that follow an ad within a day."""
    tables = Tables(spark, data_dir)
    table = BatchTable(
        resolve_output_folder(spark, output_dir) / "exposed_visits",
        EXPOSED_VISIT_SCHEMA,
    )
    run_available_now(
        exposed_visits_writer(
            tables.stream("impressions"), tables.stream("store_visits"), table
        )
    )
    return table.read()
