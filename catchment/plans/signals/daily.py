"""Daily job that aggregates raw observations in ``dt=<day>`` partitions into metrics per grid cell."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from catchment.sources.days import DatePartitionedTable, days_between
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables

DEFAULT_RUN_DATE = date(2020, 1, 15)
DEFAULT_FIRST_DAY = date(2019, 12, 23)
DEFAULT_LAST_DAY = date(2020, 2, 9)

METRICS_FOLDER = "daily_cell_metrics"

# A backfill publishes in batches of this many days, which limits the work lost if it is interrupted.
DAYS_PER_JOB = 64

_RAW_SCHEMA = "device_id string, grid_cell_id bigint, observation_ts bigint, dt date"
_METRICS_SCHEMA = """
    grid_cell_id bigint, unique_devices bigint, total_signals bigint, first_seen bigint, last_seen bigint,
    dt date"""


def compute_cell_metrics(signals: DataFrame, date_col: str) -> DataFrame:
    """Compute distinct devices, signal count and first and last timestamp per day and cell ID, including invalid IDs."""
    return signals.groupBy(date_col, "grid_cell_id").agg(
        count_distinct("device_id").alias("unique_devices"),
        count("*").alias("total_signals"),
        F.min("observation_ts").alias("first_seen"),
        F.max("observation_ts").alias("last_seen"),
    )


def run_day(
    spark: SparkSession, run_date: date, input_path: str, output_path: str
) -> DataFrame:
    """Return the cell metrics for one raw partition, publishing them unless that day is already complete."""
    return run_days(spark, run_date, run_date, input_path, output_path).drop(
        "observation_date"
    )


def run_days(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    input_path: str,
    output_path: str,
) -> DataFrame:
    """Publish the cell metrics for a range of raw partitions, and return the metrics for the whole range.

    A missing raw partition raises an error, so that a day is never marked complete before its data arrives.
    """
    raw_table = DatePartitionedTable(SharedPath(spark, input_path), _RAW_SCHEMA)

    def read_days(days: Sequence[date]) -> DataFrame:
        if missing := set(days) - set(raw_table.days()):
            raise FileNotFoundError(f"{raw_table.folder(min(missing))} has not arrived")
        return raw_table.read(days)

    return _publish_pending_partitions(
        read_days, days_between(first_day, last_day), SharedPath(spark, output_path)
    )


def write_raw_partitions(
    signals: DataFrame, days: Sequence[date], input_path: str
) -> None:
    """Write the given days' signals to raw date partitions, for collectors that deliver one unpartitioned table."""
    raw_table = DatePartitionedTable(
        SharedPath(signals.sparkSession, input_path), _RAW_SCHEMA
    )
    if pending := raw_table.pending(days):
        raw_table.publish(_select_signals_for_days(signals, pending))


def daily_cell_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    input_path: str | None = None,
) -> DataFrame:
    """Aggregate one day's observations per grid cell, and publish the partition if it is not empty.

    Reads from the day's partition under ``input_path`` if given, otherwise from the signal table.
    """
    if input_path:
        return run_day(
            spark,
            run_date,
            input_path,
            str(resolve_output_folder(spark, output_dir) / METRICS_FOLDER),
        )
    return daily_cell_backfill(spark, data_dir, run_date, run_date, output_dir).drop(
        "observation_date"
    )


def daily_cell_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill daily cell metrics from the signal table, skipping completed days so an interrupted run can resume.

    A day without signals gets no success marker, so a later run processes it once its data arrives.
    """
    read_days = partial(
        _select_signals_for_days, Tables(spark, data_dir)["device_signals"]
    )
    metrics_path = resolve_output_folder(spark, output_dir) / METRICS_FOLDER
    return _publish_pending_partitions(
        read_days, days_between(first_day, last_day), metrics_path
    )


def _publish_pending_partitions(
    read_days: Callable[[Sequence[date]], DataFrame],
    days: Sequence[date],
    metrics_path: SharedPath,
) -> DataFrame:
    """Write metrics for the days that have rows but no success marker, overwriting any partial output."""
    metrics_table = DatePartitionedTable(metrics_path, _METRICS_SCHEMA)
    for batch in batched(metrics_table.pending(days), DAYS_PER_JOB):
        metrics_table.publish(
            compute_cell_metrics(read_days(batch), "dt"), sort_by=["grid_cell_id"]
        )
    return (
        metrics_table.read(metrics_table.completed(days))
        .select(col("dt").alias("observation_date"), "*")
        .drop("dt")
    )


def _select_signals_for_days(signals: DataFrame, days: Sequence[date]) -> DataFrame:
    return signals.filter(col("observation_date").isin(*days)).withColumnRenamed(
        "observation_date", "dt"
    )
