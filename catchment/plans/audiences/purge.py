"""Purge the data of devices that have opted out."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from catchment.operators.joins import lookup, semi_join
from catchment.plans.audiences.feeds import OPT_OUT_FEED, filter_feeds, without_opt_outs
from catchment.sources.parquet import read_table, write_table
from catchment.sources.paths import SUPERSEDED_FOLDER, SharedPath
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables

DEVICE_TABLES = ("device_signals", "impressions", "store_visits")
AUDIT_TABLE = "purge_audit.parquet"


class IncompletePurgeError(RuntimeError):
    """Raised when a purged copy still contains an opted-out device or is missing rows it should have kept."""


class ErasurePendingError(IncompletePurgeError):
    """Raised when the purged copies are published but older copies in ``folders`` still contain opted-out devices."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"erasure is complete only once these earlier copies are deleted: {', '.join(folders)}"
        )
        self.folders = folders


def audit_purge(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], feeds: DataFrame
) -> DataFrame:
    """Return purge counts per table, with ``is_verified`` true if the counts reconcile and no opt-outs remain."""
    tagged_dfs = [
        df.select(
            lit(name).alias("table_name"), lit(is_after).alias("is_after"), "device_id"
        )
        for is_after, tables in ((False, before), (True, after))
        for name, df in tables.items()
    ]
    device_row_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "is_after", "device_id")
        .count()
    )
    opt_outs = (
        filter_feeds(feeds, OPT_OUT_FEED)
        .select("device_id", lit(True).alias("opted_out"))
        .distinct()
    )
    # An empty table produces no counts but still needs a row in the audit.
    table_names = feeds.sparkSession.range(1).select(
        explode(lit(list(before))).alias("table_name")
    )
    is_after = col("is_after")
    opted_out = col("opted_out")
    metric_conditions = {
        "rows_before": ~is_after,
        "rows_removed": ~is_after & opted_out,
        "rows_after": is_after,
        "rows_missed": is_after & opted_out,
    }
    counts_reconcile = col("rows_after") == col("rows_before") - col("rows_removed")
    return (
        lookup(device_row_counts, opt_outs, "device_id", "left")
        .unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in metric_conditions.items()
            ),
            count_if(metric_conditions["rows_removed"]).alias("devices_removed"),
        )
        .withColumn("is_verified", counts_reconcile & (col("rows_missed") == 0))
        .drop("rows_missed")
    )


def purge_tables(
    tables: Mapping[str, DataFrame], feeds: DataFrame, target: SharedPath
) -> DataFrame:
    """Write copies of the tables without opted-out devices and return the audit table stored alongside them.

    The staged files are read back and verified before any are published to ``target``. Superseded copies are
    scanned too. Jobs never delete a previous run's files, so if those contain an opted-out device, every run
    raises ``ErasurePendingError`` until their owner deletes them.
    """
    with target.replacement() as staging_dir:
        purged_tables = {
            name: write_table(
                without_opt_outs(df, feeds), staging_dir / f"{name}.parquet"
            )
            for name, df in tables.items()
        }
        audit = write_table(
            audit_purge(tables, purged_tables, feeds), staging_dir / AUDIT_TABLE
        )
        if failure := audit.filter(~col("is_verified")).first():
            raise IncompletePurgeError(
                f"the purged copy of {failure.table_name} failed its check"
            )
    superseded_paths = (target.parent / SUPERSEDED_FOLDER).children(f"{target.name}-")
    if unpurged_paths := [
        str(path)
        for path in superseded_paths
        if _contains_opted_out_devices(path, feeds)
    ]:
        raise ErasurePendingError(unpurged_paths)
    return read_table(target / AUDIT_TABLE, audit.schema).drop("is_verified")


def suppression_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copies_dir: str | None = None,
) -> DataFrame:
    """Write the signals, impressions and visits without opted-out devices and return an audit of the removals.

    To apply the opt-outs in ``data_dir`` to other copies of these tables, such as the ``purged`` folder of a
    previous run, pass their location as ``copies_dir``.
    """
    source_tables = Tables(spark, copies_dir or data_dir)
    feeds = Tables(spark, data_dir)["audience_feeds"]
    target = resolve_output_folder(spark, output_dir) / "purged"
    target.recover()
    return purge_tables(
        {name: source_tables[name] for name in DEVICE_TABLES}, feeds, target
    )


def _contains_opted_out_devices(path: SharedPath, feeds: DataFrame) -> bool:
    devices = path.spark.read.schema("device_id string").parquet(
        str(path), recursiveFileLookup=True
    )
    return not semi_join(
        devices, filter_feeds(feeds, OPT_OUT_FEED), "device_id"
    ).isEmpty()
