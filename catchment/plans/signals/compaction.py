"""Compact the signal store, where each late-arriving batch adds a small file to its date partition."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from catchment.functions.columns import floor_div
from catchment.functions.times import SECONDS_PER_DAY
from catchment.operators.joins import lookup
from catchment.plans.signals.store import get_partitioned_signals
from catchment.sources.days import DatePartitionedTable
from catchment.sources.parquet import read_table
from catchment.sources.paths import SharedPath, map_in_parallel

DEFAULT_FILE_ROWS = 1_000_000

# The columns after grid_cell_id allow a heavily skewed cell to be split across several files.
_CLUSTERING_COLUMNS = ("grid_cell_id", "observation_ts", "device_id", "received_ts")
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def count_partition_files(store: DatePartitionedTable) -> dict[date | None, int]:
    """Return the number of data files in each date partition."""
    days = store.days()
    return dict(
        zip(
            days,
            map_in_parallel(lambda day: len(store.folder(day).data_entries()), days),
            strict=True,
        )
    )


def rewrite_partitions(
    store: DatePartitionedTable, target_file_counts: Mapping[date | None, int]
) -> None:
    """Rewrite each given partition into at most its target number of files, range-partitioned and sorted by cell.

    Schemas are merged so that no column is lost. A partition gets a success marker only if it already had one.
    """
    schema = store.root.spark.read.parquet(
        *(str(store.folder(day)) for day in target_file_counts), mergeSchema=True
    ).schema

    def rewrite_partition(day: date | None) -> None:
        folder = store.folder(day)
        df = read_table(folder, schema).repartitionByRange(
            target_file_counts[day], *_CLUSTERING_COLUMNS
        )
        writer = df.sortWithinPartitions(*_CLUSTERING_COLUMNS).write.option(
            _SUCCESS_MARKER_CONF, folder.is_complete()
        )
        with folder.replacement() as staging_path:
            writer.parquet(str(staging_path))

    map_in_parallel(rewrite_partition, target_file_counts)


def compact_signal_store(
    spark: SparkSession, store_path: str, file_rows: int = DEFAULT_FILE_ROWS
) -> DataFrame:
    """Compact partitions with more files than needed at ``file_rows`` rows per file, and return stats for all partitions.

    Other partitions are left untouched, so a rerun rewrites nothing. Each partition is staged and then swapped in
    whole: an interrupted run keeps its finished partitions, and no rows are lost or duplicated. Concurrent writes
    to the store are not supported.
    """
    store = get_partitioned_signals(SharedPath(spark, store_path))
    if file_rows < 1:
        raise ValueError(f"a file cannot be limited to {file_rows} rows")
    if not store.root.exists():
        raise FileNotFoundError(f"{store.root} holds no signal store")
    store.recover()

    files_before = count_partition_files(store)
    target_file_counts = {
        day: -(-num_rows // file_rows)
        for day, num_rows in store.read().groupBy(store.column).count().collect()
    }
    if to_compact := {
        day: num_files
        for day, num_files in target_file_counts.items()
        if files_before[day] > num_files
    }:
        rewrite_partitions(store, to_compact)

    file_counts = [
        (day, files_before[day], num_files)
        for day, num_files in count_partition_files(store).items()
    ]
    file_counts_df = spark.createDataFrame(
        file_counts, f"{store.column} date, files_before bigint, files_after bigint"
    )
    return lookup(
        _compute_partition_stats(store), file_counts_df, store.column, nulls_match=True
    )


def _compute_partition_stats(store: DatePartitionedTable) -> DataFrame:
    by_day = store.read().groupBy(store.column)
    return by_day.agg(
        count("*").alias("signals"),
        count_distinct(floor_div("received_ts", SECONDS_PER_DAY)).alias("arrival_days"),
        count_distinct("grid_cell_id").alias("cells"),
    )
