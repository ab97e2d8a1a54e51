"""Signal storage: a deduplicated, date-partitioned store and an external catalog table over the raw files."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from catchment.operators.day_tasks import TASK, profile_daily_skew, deal_by_day
from catchment.operators.joins import lookup, semi_join
from catchment.sources.catalog import declare_external_table
from catchment.sources.days import DatePartitionedTable
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import SCHEMAS, Tables

# Deduplication key: rows that match on these columns are the same signal, regardless of when they were received.
SIGNAL_KEY = (
    "device_id",
    "grid_cell_id",
    "observation_ts",
    "source_type",
    "ip_address",
    "observation_date",
    "campaign_id",
)

# 2020-01-16 00:00:00 UTC, in epoch seconds.
DEFAULT_CLOSING_TS = 1_579_132_800

OBSERVATION_SCHEMA = """
    device_id string, grid_cell_id bigint, observation_ts bigint, source_type string, ip_address string"""


def get_partitioned_signals(root: SharedPath) -> DatePartitionedTable:
    """Return the signal table at ``root``, partitioned by ``observation_date``."""
    return DatePartitionedTable(root, SCHEMAS["device_signals"], "observation_date")


def get_signal_store(output_folder: SharedPath) -> DatePartitionedTable:
    """Return the signal store under an output folder."""
    return get_partitioned_signals(output_folder / "signals")


def merge_signals(store: DatePartitionedTable, incoming: DataFrame) -> None:
    """Deduplicate incoming signals, keeping the earliest ``received_ts``, and append those not yet stored.

    Only the affected date partitions are read, and writes are append-only. An interrupted merge therefore
    loses no data, and a rerun is idempotent: it inserts only the rows that are still missing.
    """
    store.recover()
    incoming = incoming.select(*SIGNAL_KEY, "received_ts")
    rows_per_day, skewed_days = profile_daily_skew(incoming, store.column, SIGNAL_KEY)
    if skewed_days:
        # All duplicates of a signal go to one task below. Partial aggregation reduces hot keys before the shuffle.
        by_signal = incoming.filter(store.is_on(skewed_days)).groupBy(*SIGNAL_KEY)
        deduplicated = materialize(
            by_signal.agg(F.min("received_ts").alias("received_ts"))
        )
        incoming = incoming.filter(~store.is_on(skewed_days)).unionByName(deduplicated)
        rows_per_day.update(deduplicated.groupBy(store.column).count().collect())

    # Semi-join on the key hash to find stored rows that may have been resent; with few late rows, this avoids a shuffle.
    affected_days = rows_per_day.keys() & store.days()
    key_hash = xxhash64(*SIGNAL_KEY).alias("digest")
    late_hashes = materialize(
        incoming.filter(store.is_on(affected_days)).select(key_hash)
    )
    candidates = semi_join(
        store.read(affected_days).select("*", key_hash), late_hashes, "digest"
    )
    stored_keys = candidates.select(*SIGNAL_KEY, lit(True).alias("is_stored"))

    # One shuffle deduplicates within the batch and against the store, and also sets the output file layout.
    combined = deal_by_day(
        incoming.unionByName(stored_keys, allowMissingColumns=True),
        store.column,
        SIGNAL_KEY,
        rows_per_day,
    )
    # The date comes first so the writer can reuse the window's sort. Timestamps are cheaper to compare than device IDs.
    dedup_window = Window.partitionBy(
        *dict.fromkeys([store.column, "observation_ts", *SIGNAL_KEY, TASK])
    )
    row_num = row_number().over(
        dedup_window.orderBy(asc_nulls_last("is_stored"), asc_nulls_last("received_ts"))
    )
    new_signals = combined.withColumn("copy", row_num).filter(
        (col("copy") == 1) & isnull("is_stored")
    )
    store.append(new_signals.select(*SIGNAL_KEY, "received_ts"), rebalance=False)


def late_signal_merge(
    spark: SparkSession,
    data_dir: str,
    closing_ts: int = DEFAULT_CLOSING_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge late-arriving signals into the store and report existing, added and total rows per day.

    If the store does not exist yet, it is first bootstrapped from the signals received before ``closing_ts``.
    """
    incoming = Tables(spark, data_dir)["device_signals"]
    store = get_signal_store(resolve_output_folder(spark, output_dir))
    if not store.root.is_complete():
        merge_signals(store, incoming.filter(col("received_ts") < closing_ts))
        store.root.mark_complete()
        incoming = incoming.filter(col("received_ts") >= closing_ts)
    counts_before = materialize(
        store.read().groupBy(store.column).agg(count("*").alias("rows_before"))
    )
    merge_signals(store, incoming)
    counts_after = (
        store.read().groupBy(store.column).agg(count("*").alias("rows_after"))
    )
    daily_counts = lookup(
        counts_after, counts_before, store.column, "left", nulls_match=True
    ).fillna(0)
    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    return daily_counts.select(store.column, "rows_before", rows_added, "rows_after")


def external_observation_table(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> DataFrame:
    """Register the five-column external observation table over the signal files and return its rows.

    The default name ends in a hash of the location, so one session can serve multiple data directories.
    """
    location = Tables(spark, data_dir).path("device_signals")
    path_hash = hashlib.sha256(location.qualified().encode()).hexdigest()[:12]
    return declare_external_table(
        table_name or f"device_observations_{path_hash}", OBSERVATION_SCHEMA, location
    )
