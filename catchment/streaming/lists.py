"""Streaming sync of the upstream status feed into the stored location lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from catchment.plans.locations.lists import apply_status_messages, get_latest_messages
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable
from catchment.streaming.batches import batch_writer, run_available_now


def list_status_writer(
    updates: DataFrame, lists: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Initialize the table from ``lists`` if needed, and build a writer that upserts each micro-batch's updates.

    The streaming state holds the latest message per list, so an older message never overwrites a newer one.
    """
    table.start_from(lists.withColumn("status_ts", lit(None).cast("long")))

    def write_batch(messages: DataFrame, _: int) -> None:
        table.upsert(
            apply_status_messages(lists, messages).filter(isnotnull("feed_status"))
        )

    return batch_writer(
        get_latest_messages(updates), table.folder, write_batch
    ).outputMode("update")


def stream_list_status_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the upstream status feed to the stored lists incrementally, handling out-of-order messages."""
    tables = Tables(spark, data_dir)
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "live_location_lists",
        key=["list_id"],
    )
    run_available_now(
        list_status_writer(
            tables.stream("list_updates"), tables["location_lists"], table
        )
    )
    return table.read().select("list_id", "status", "status_ts")
