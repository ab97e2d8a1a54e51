"""Sync location lists with the upstream feed and find those that need reprocessing.

Jobs that update the list table store it under ``output_dir``. The first run initializes it from the
lists in ``data_dir``, and later runs update the stored table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, when

from catchment.functions.columns import floor_div, nulls_last_key, strict_greatest
from catchment.functions.times import SECONDS_PER_DAY
from catchment.operators.joins import anti_join, lookup, semi_join
from catchment.operators.ordering import with_lag
from catchment.plans.locations.cell_map import (
    DEFAULT_REBUILD_LIST,
    build_cell_map,
    get_cell_map_table,
    get_mapped_points,
    rebuild_list_cells,
)
from catchment.sources.parquet import replace_table
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable

READY_STATUS = "OK"
PROCESS_STEP_LENGTH = 100

# Defaults for null dates. They are a day apart so that a list with no dates counts as stale.
DEFAULT_LOAD_DATE = date(2000, 1, 1)
DEFAULT_LAST_UPDATE = date(2000, 1, 2)


def get_list_table(folder: SharedPath) -> VersionedTable:
    """Return the list table in an output folder."""
    return VersionedTable(folder / "location_lists", key=["list_id"])


def add_process_step_column(table: VersionedTable) -> None:
    """Add the ``process_step`` column to the list table if it is missing."""
    table.add_text_column("process_step", PROCESS_STEP_LENGTH)


def filter_status_messages(updates: DataFrame) -> DataFrame:
    """Return the feed rows with a non-null list ID and status."""
    return updates.filter(col("origin") == "feed").dropna(subset=["list_id", "status"])


def get_latest_messages(updates: DataFrame) -> DataFrame:
    """Return each list's latest ``feed_status`` and ``status_ts``. Null timestamps rank last; the lowest status breaks ties."""
    # Bitwise NOT reverses the timestamp order and, unlike negation, cannot overflow.
    latest = F.min(nulls_last_key(bitwise_not("sent_ts"), "status", "sent_ts"))
    by_list = filter_status_messages(updates).groupBy("list_id")
    return by_list.agg(
        latest["status"].alias("feed_status"), latest["sent_ts"].alias("status_ts")
    )


def apply_status_messages(lists: DataFrame, messages: DataFrame) -> DataFrame:
    """Set each list's status from its latest message, adding ``previous_status`` and ``changed``.

    The feed treats null and empty statuses as equal, so neither overwrites the other.
    """
    is_changed = col("feed_status") != coalesce("status", lit(""))
    status_columns = {
        "previous_status": col("status"),
        "status": when(is_changed, col("feed_status")).otherwise(col("status")),
        "changed": coalesce(is_changed, lit(False)),
    }
    return lists.join(messages, "list_id", "left").withColumns(status_columns)


def sync_statuses(
    table: VersionedTable, initial_lists: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply the feed to the list table, upserting only changed rows, and return the result for every list."""
    table_exists = table.exists()
    lists = table.read() if table_exists else initial_lists
    synced = apply_status_messages(lists, get_latest_messages(updates))
    table.upsert(
        (synced.filter("changed") if table_exists else synced).select(*lists.columns)
    )
    return synced


def find_stale_lists(lists: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ready lists updated since their last load, with one row per snapshot that shows them as stale.

    A null load date falls back to the snapshot's. An update counts only if both list and snapshot have ``last_update``.
    """
    snapshots = updates.filter(col("origin") == "snapshot").select(
        "list_id",
        col("load_date").alias("snapshot_load_date"),
        col("last_update").alias("snapshot_last_update"),
    )
    load_date = coalesce("load_date", "snapshot_load_date")
    last_update = strict_greatest(col("last_update"), col("snapshot_last_update"))
    ready_lists = lists.filter(col("status") == READY_STATUS).select(
        "list_id", "load_date", "last_update"
    )
    # Avoid a left join: a list may have any number of snapshots, and Spark cannot split skew on the right side.
    with_snapshot = lookup(snapshots, ready_lists, "list_id")
    without_snapshot = anti_join(ready_lists, snapshots, "list_id")
    return without_snapshot.unionByName(with_snapshot, allowMissingColumns=True).filter(
        coalesce(load_date, lit(DEFAULT_LOAD_DATE))
        < coalesce(last_update, load_date, lit(DEFAULT_LAST_UPDATE))
    )


def find_unmapped_lists(
    lists: DataFrame, locations: DataFrame, cell_map: DataFrame
) -> DataFrame:
    """Return the lists with at least one location, of any status, that has no matching ``point_id`` in the cell map."""
    points = locations.select("list_id", col("location_id").alias("point_id"))
    return semi_join(
        lists,
        points.join(cell_map.select("point_id").distinct(), "point_id", "left_anti"),
        "list_id",
    )


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse each list's consecutive messages with the same status into periods, each valid until the next begins."""
    sent_ts = col("sent_ts")
    day = floor_div(sent_ts, SECONDS_PER_DAY)
    messages = filter_status_messages(updates).filter(sent_ts.isNotNull())
    statuses = messages.groupBy("list_id", "sent_ts").agg(
        F.min("status").alias("status")
    )
    statuses = with_lag(
        statuses, ["list_id"], sent_ts.asc(), day, "status", "status_before"
    )
    changes = statuses.filter(~col("status").eqNullSafe(col("status_before")))
    periods = with_lag(
        changes, ["list_id"], sent_ts.desc(), day, "sent_ts", "valid_to_ts"
    )
    return periods.select(
        "list_id", sent_ts.alias("valid_from_ts"), "valid_to_ts", "status"
    )


def list_status_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored list statuses from the upstream feed, writing only changed rows."""
    tables = Tables(spark, data_dir)
    list_table = get_list_table(resolve_output_folder(spark, output_dir))
    synced = sync_statuses(list_table, tables["location_lists"], tables["list_updates"])
    return synced.select("list_id", "previous_status", "status", "changed")


def stale_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lists updated since their last load, which need reprocessing."""
    tables = Tables(spark, data_dir)
    return find_stale_lists(tables["location_lists"], tables["list_updates"])


def unmapped_lists(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Find the lists that have a point with no cells in the cell map.

    Uses the map that ``cell_map_refresh`` maintains under ``map_dir`` if given, or builds one from the last mapped positions.
    """
    tables = Tables(spark, data_dir)
    locations = tables["target_locations"]
    cells = (
        get_cell_map_table(SharedPath(spark, map_dir)).read()
        if map_dir
        else build_cell_map(get_mapped_points(locations))
    )
    return find_unmapped_lists(tables["location_lists"], locations, cells)


def list_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the out-of-order status feed into validity periods per list."""
    return build_status_periods(Tables(spark, data_dir)["list_updates"])


def location_list_maintenance(
    spark: SparkSession,
    data_dir: str,
    rebuild_list_id: int = DEFAULT_REBUILD_LIST,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync list status, report stale and unmapped lists, rebuild one list's cells and add ``process_step``.

    Lists are checked against the cell map in ``output_dir`` if it exists, otherwise against the last mapped positions.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    locations = tables["target_locations"]
    updates = tables["list_updates"]
    list_table = get_list_table(folder)
    sync_statuses(list_table, tables["location_lists"], updates)
    add_process_step_column(list_table)
    rebuild_list_cells(locations, rebuild_list_id, folder)

    lists = list_table.read()
    cell_map = get_cell_map_table(folder)
    reports = {
        "stale": find_stale_lists(lists, updates),
        "unmapped": find_unmapped_lists(
            lists,
            locations,
            cell_map.read() if cell_map.exists() else get_mapped_points(locations),
        ),
    }
    for report_name, report in reports.items():
        flagged_ids = (
            replace_table(report, folder / f"{report_name}_lists")
            .select("list_id")
            .distinct()
        )
        lists = lists.join(
            flagged_ids.withColumn(f"is_{report_name}", lit(True)), "list_id", "left"
        ).fillna(False)
    return lists.select(
        "list_id",
        "status",
        "load_date",
        "last_update",
        "is_stale",
        "is_unmapped",
        "process_step",
    )
