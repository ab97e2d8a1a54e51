"""Streaming visit detection from device signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from catchment.functions.times import SECONDS_PER_DAY, ingestion_delay_seconds
from catchment.operators.intervals import sessionize
from catchment.operators.joins import anti_join, semi_join
from catchment.plans.visits.matching import (
    get_earliest_matches,
    match_signals,
    filter_primary_signals,
)
from catchment.plans.visits.traffic import (
    VISIT_GAP_SECONDS,
    VISIT_KEY,
    matches_to_spans,
)
from catchment.sources.parquet import write_table
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable
from catchment.streaming.batches import batch_writer, run_available_now

MAX_DWELL_DELAY_SECONDS = 2 * SECONDS_PER_DAY

_MATCHED_COLUMNS = ("device_id", "grid_cell_id", "observation_ts", "source_type")


def first_visit_table(folder: SharedPath) -> VersionedTable:
    """Return the table that keeps the earliest visit per device and location, regardless of arrival order."""
    return VersionedTable(
        folder / "live_first_visits",
        VISIT_KEY,
        precedence="observation_ts NULLS LAST, grid_cell_id",
    )


def dwell_visit_table(folder: SharedPath) -> VersionedTable:
    """Return the dwell-visit table, partitioned by the day of each visit's current ``end_ts``."""
    key = [*VISIT_KEY, "start_ts", "end_ts"]
    return VersionedTable(
        folder / "live_dwell_visits", key, day=f"floor(end_ts / {SECONDS_PER_DAY}BD)"
    )


def first_visits_writer(
    signals: DataFrame, locations: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's first visits into a ``first_visit_table``.

    The stream is stateless. Matching runs inside the micro-batch, where Spark can split a skewed cell.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        table.upsert(get_earliest_matches(match_signals(batch, locations)))

    valid_signals = filter_primary_signals(signals).filter(isnotnull("device_id"))
    return batch_writer(
        valid_signals.select(*_MATCHED_COLUMNS), table.folder, write_batch
    )


def merge_visits(
    table: VersionedTable, new_visits: DataFrame, gap_seconds: int
) -> None:
    """Merge a micro-batch's visits into the table, combining stored visits that the new signals connect.

    Only stored visits that end at or after the earliest new start minus ``gap_seconds`` can be affected, so earlier
    partitions are not read. A merged visit ends no earlier than the visits it supersedes, so it is written before
    they are deleted. The merge is idempotent.
    """
    if not table.exists():
        table.replace(new_visits)
        return
    with table.folder.staging() as staging:
        new_visits = write_table(new_visits, staging)
        (min_start_ts,) = new_visits.agg(F.min("start_ts")).first()
        if min_start_ts is None:
            return
        cutoff_ts = min_start_ts - gap_seconds
        candidates = semi_join(
            table.read(cutoff_ts // SECONDS_PER_DAY).filter(col("end_ts") >= cutoff_ts),
            new_visits,
            VISIT_KEY,
        )
        merged = sessionize(candidates.unionByName(new_visits), VISIT_KEY, gap_seconds)
        superseded = anti_join(candidates, merged, table.key).withColumn(
            "is_absorbed", lit(True)
        )
        table.upsert(
            merged.withColumn("is_absorbed", lit(False)).unionByName(superseded),
            delete_flag="is_absorbed",
        )


def dwell_visits_writer(
    signals: DataFrame,
    locations: DataFrame,
    table: VersionedTable,
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> DataStreamWriter:
    """Build a writer that maintains visits, including open ones, from signals delayed by at most two days."""

    def write_batch(batch: DataFrame, _: int) -> None:
        merge_visits(
            table,
            sessionize(
                matches_to_spans(match_signals(batch, locations)),
                VISIT_KEY,
                gap_seconds,
            ),
            gap_seconds,
        )

    on_time_signals = filter_primary_signals(signals).filter(
        ingestion_delay_seconds().between(0, MAX_DWELL_DELAY_SECONDS)
    )
    return batch_writer(
        on_time_signals.select(*_MATCHED_COLUMNS), table.folder, write_batch
    )


def stream_first_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the first visit per device and location from the signal stream."""
    tables = Tables(spark, data_dir)
    table = first_visit_table(resolve_output_folder(spark, output_dir))
    run_available_now(
        first_visits_writer(
            tables.stream("device_signals"), tables["target_locations"], table
        )
    )
    return table.read()


def stream_dwell_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect visits and their dwell time from the signal stream. A late signal may merge two visits."""
    tables = Tables(spark, data_dir)
    table = dwell_visit_table(resolve_output_folder(spark, output_dir))
    run_available_now(
        dwell_visits_writer(
            tables.stream("device_signals"), tables["target_locations"], table
        )
    )
    return table.read().withColumn("dwell_seconds", col("end_ts") - col("start_ts"))
