"""Streaming signal jobs: ingestion into date partitions and incremental daily cell metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from catchment.functions.grid import is_valid_cell
from catchment.functions.times import SECONDS_PER_DAY, ingestion_delay_seconds
from catchment.plans.signals.store import SIGNAL_KEY, get_partitioned_signals
from catchment.sources.days import DatePartitionedTable
from catchment.sources.layouts import REJECT_REASON, get_valid_rows, get_rejected_rows
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import SCHEMAS, Tables
from catchment.sources.versions import VersionedTable
from catchment.streaming.batches import (
    BatchTable,
    append_to_date_partitions,
    batch_writer,
    run_available_now,
)

MAX_INGEST_DELAY_SECONDS = 7 * SECONDS_PER_DAY


def validate_signals(signals: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first validation rule that a row fails, or null if the row is valid."""
    rules = {
        "no device": col("device_id") != "",
        "invalid cell": is_valid_cell(),
        "no time or date": isnotnull("observation_ts") & isnotnull("observation_date"),
        "received before observed": ingestion_delay_seconds() >= 0,
        "too late": ingestion_delay_seconds() <= MAX_INGEST_DELAY_SECONDS,
    }
    reasons = [
        when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()
    ]
    return signals.withColumn(REJECT_REASON, coalesce(*reasons))


def signal_quarantine_table(folder: SharedPath) -> BatchTable:
    """Return the quarantine table, which holds the rows rejected during ingestion and their reject reasons."""
    return BatchTable(
        folder / "quarantined_signals",
        f"{SCHEMAS['device_signals']}, {REJECT_REASON} string",
    )


def ingested_signals_table(folder: SharedPath) -> DatePartitionedTable:
    """Return the table of ingested signals, partitioned by ``observation_date``."""
    return get_partitioned_signals(folder / "live_signals")


def ingest_writer(signals: DataFrame, folder: SharedPath) -> DataStreamWriter:
    """Build a writer that appends deduplicated valid signals to date partitions and quarantines invalid rows.

    Previously written rows are never read back.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            signal_quarantine_table(folder).append(get_rejected_rows(batch), batch_id)
            append_to_date_partitions(
                get_valid_rows(batch), batch_id, ingested_signals_table(folder)
            )
        finally:
            batch.unpersist()

    validated = validate_signals(signals)
    deduplicated = get_valid_rows(validated).dropDuplicates(list(SIGNAL_KEY))
    combined = get_rejected_rows(validated).unionByName(
        deduplicated, allowMissingColumns=True
    )
    return batch_writer(combined, ingested_signals_table(folder).root, write_batch)


def cell_metrics_writer(signals: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Build a writer that upserts the daily cell metrics changed by each micro-batch.

    The streaming state holds the metrics and the distinct devices for each date and cell.
    """
    dated_signals = signals.filter(isnotnull("observation_date"))
    distinct_devices = (
        dated_signals.filter(isnotnull("device_id"))
        .select(*table.key, "device_id")
        .distinct()
    )
    observations = dated_signals.select(
        *table.key, "observation_ts", lit(True).alias("is_signal")
    )
    metrics = (
        observations.unionByName(distinct_devices, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(
            count("device_id").alias("unique_devices"),
            count("is_signal").alias("total_signals"),
            F.min("observation_ts").alias("first_seen"),
            F.max("observation_ts").alias("last_seen"),
        )
    )
    return batch_writer(
        metrics, table.folder, lambda batch, _: table.upsert(batch)
    ).outputMode("update")


def stream_signal_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the signal stream into date partitions, dropping duplicates and quarantining invalid rows."""
    folder = resolve_output_folder(spark, output_dir)
    run_available_now(
        ingest_writer(Tables(spark, data_dir).stream("device_signals"), folder)
    )
    return ingested_signals_table(folder).read().select(*SIGNAL_KEY)


def stream_daily_cell_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily metrics per cell incrementally, correcting earlier dates when late data arrives."""
    folder = resolve_output_folder(spark, output_dir) / "live_cell_metrics"
    table = VersionedTable(
        folder,
        key=["observation_date", "grid_cell_id"],
        day="unix_date(observation_date)",
    )
    run_available_now(
        cell_metrics_writer(Tables(spark, data_dir).stream("device_signals"), table)
    )
    return table.read()
