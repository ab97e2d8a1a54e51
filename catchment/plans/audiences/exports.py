"""Customer audience exports: the full weekly export and the delta since the previous one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from catchment.plans.audiences.feeds import without_opt_outs
from catchment.sources.days import today
from catchment.sources.delimited import (
    CSV,
    read_export,
    write_part_files,
    write_single_file,
)
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables

DEFAULT_EXPORT_DATE = date(2020, 1, 15)
DEFAULT_PREVIOUS_DATE = date(2020, 1, 8)

EXPORT_COLUMNS = ("device_id", "segment", "region", "score")
EXPORT_FILE = "audience_export.csv.gz"

_MEMBERSHIP_KEYS = ["device_id", "segment"]
_DELTA_FOLDERS = {"add": "additions", "remove": "removals"}


def filter_by_export_date(feeds: DataFrame, export_date: date) -> DataFrame:
    """Return the feed rows for the given export date."""
    return feeds.filter(col("export_date") == export_date)


def write_audience_file(audience: DataFrame, target: SharedPath) -> DataFrame:
    """Overwrite the ``target`` folder with the audience export file and return the rows read back from it."""
    export_df = audience.select(*EXPORT_COLUMNS)
    with target.replacement() as staging_dir:
        write_single_file(export_df, staging_dir / EXPORT_FILE, CSV)
    return read_export(target / EXPORT_FILE, export_df.schema, CSV)


def export_audience(
    feeds: DataFrame, folder: SharedPath, export_date: date | None = None
) -> DataFrame:
    """Overwrite the export file for ``export_date`` (default: today) and return its rows."""
    export_date = export_date or today()
    return write_audience_file(
        filter_by_export_date(feeds, export_date),
        folder / "exports" / export_date.isoformat(),
    )


def compute_membership_changes(
    feeds: DataFrame, previous_date: date, export_date: date
) -> DataFrame:
    """Return the memberships to ``add`` or ``remove`` since the previous export; opted-out devices are removed."""
    previous = filter_by_export_date(feeds, previous_date).withColumn(
        "is_current", lit(False)
    )
    current = without_opt_outs(
        filter_by_export_date(feeds, export_date), feeds
    ).withColumn("is_current", lit(True))
    change_type = when(bool_and("is_current"), "add").when(
        ~bool_or("is_current"), "remove"
    )
    return (
        previous.unionByName(current)
        .groupBy(*_MEMBERSHIP_KEYS)
        .agg(change_type.alias("change_type"))
        .dropna()
    )


def export_changes(changes: DataFrame, target: SharedPath) -> DataFrame:
    """Overwrite the additions and removals in ``target`` together and return the changes written."""
    changes = materialize(changes)
    with target.replacement() as staging_dir:
        for change_type, subfolder in _DELTA_FOLDERS.items():
            write_part_files(
                changes.filter(col("change_type") == change_type).select(
                    *_MEMBERSHIP_KEYS
                ),
                staging_dir / subfolder,
                CSV,
            )
    return changes


def audience_export_csv(
    spark: SparkSession,
    data_dir: str,
    export_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the scored audience for ``export_date`` (default: today) as a single gzip CSV file with a header."""
    return export_audience(
        Tables(spark, data_dir)["audience_feeds"],
        resolve_output_folder(spark, output_dir),
        export_date,
    )


def january_audience_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the audience for 15 January 2020, the middle of the default flight."""
    return audience_export_csv(spark, data_dir, DEFAULT_EXPORT_DATE, output_dir)


def audience_delta_export(
    spark: SparkSession,
    data_dir: str,
    previous_date: date = DEFAULT_PREVIOUS_DATE,
    export_date: date = DEFAULT_EXPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write only the additions and removals between two exports, as gzip CSV files with headers."""
    changes = compute_membership_changes(
        Tables(spark, data_dir)["audience_feeds"], previous_date, export_date
    )
    return export_changes(
        changes,
        resolve_output_folder(spark, output_dir)
        / "delta_exports"
        / export_date.isoformat(),
    )
