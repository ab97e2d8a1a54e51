"""Incremental, exactly-once loading of files from a staging folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from catchment.plans.exchange.loads import LoadTarget, parse_staged_lines
from catchment.sources.paths import SharedPath
from catchment.sources.tables import create_file_stream_reader
from catchment.streaming.batches import run_available_now, get_checkpoint_location


def staged_files_writer(staging_path: str, target: LoadTarget) -> DataStreamWriter:
    """Build a writer that appends each new file's valid lines to the count table and quarantines the rest.

    The checkpoint tracks processed files and the sink's metadata log tracks committed batches, so an
    interruption at any point neither loses nor duplicates a file.
    """
    return (
        parse_staged_lines(create_file_stream_reader(target.folder.spark), staging_path)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .options(
            path=str(target.folder),
            checkpointLocation=get_checkpoint_location(target.folder),
        )
    )


def load_new_files(
    spark: SparkSession, staging_path: str, target_path: str
) -> DataFrame:
    """Load the staged files that no earlier run has loaded, and return the count table."""
    target = LoadTarget(SharedPath(spark, target_path))
    run_available_now(staged_files_writer(staging_path, target))
    return target.loaded()
