"""Session catalog helpers for registering external Parquet tables and stored job outputs."""

import re

from pyspark.sql import DataFrame

from catchment.sources.days import DatePartitionedTable
from catchment.sources.paths import SharedPath
from catchment.sources.versions import VersionedTable


def declare_external_table(name: str, schema: str, location: SharedPath) -> DataFrame:
    """Create an external table over existing files if it does not exist, and return it as a DataFrame.

    Columns are resolved by name, and those missing from the schema are ignored. The files are never copied or
    modified, and dropping the table does not delete them. Raises if the table exists with a different location.
    """
    spark = location.spark
    if spark.catalog.tableExists(name):
        details_df = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
        )
        location_row = details_df.filter("col_name = 'Location'").first()
        if (
            location_row is None
            or SharedPath(spark, location_row.data_type).qualified()
            != location.qualified()
        ):
            raise ValueError(f"{name} already exists and does not stand for {location}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet LOCATION :location",
            args={"name": name, "location": location.qualified()},
        )
    return spark.table(name)


def read_stored_tables(output_folder: SharedPath) -> dict[str, DataFrame]:
    """Read every table in an output folder, keyed by table name, without moving or writing any files.

    Table names come from folder names, with underscores replacing characters that need quoting in SQL. A nested
    table is prefixed with its parent folder: ``purged/impressions.parquet`` becomes ``purged_impressions``.
    """
    if not output_folder.exists():
        raise FileNotFoundError(f"{output_folder} holds no stored results")
    folders = {}
    for folder in [*output_folder.data_entries(), *output_folder.stranded_entries()]:
        if not folder.is_file():
            nested_tables = [
                entry for entry in folder.data_entries() if _is_table_folder(entry)
            ]
            folders |= {
                f"{folder.name}_{entry.name}": entry for entry in nested_tables
            } or {folder.name: folder}
    tables = {
        re.sub(r"\W", "_", name.removesuffix(".parquet")): _read_parquet_if_present(
            folder
        )
        for name, folder in folders.items()
    }
    return {name: df for name, df in tables.items() if df is not None}


def register_stored_views(output_folder: SharedPath) -> None:
    """Register a temp view over the current state of each table returned by ``read_stored_tables``."""
    for name, df in read_stored_tables(output_folder).items():
        df.createOrReplaceTempView(f"`{name}`")


def _read_parquet_if_present(folder: SharedPath) -> DataFrame | None:
    if table := VersionedTable.stored_in(folder) or DatePartitionedTable.stored_in(
        folder
    ):
        return table.read()
    return (
        folder.spark.read.parquet(str(folder)) if _has_parquet_files(folder) else None
    )


def _is_table_folder(entry: SharedPath) -> bool:
    return re.fullmatch(r"\w+\.parquet", entry.name) is not None and not entry.is_file()


def _has_parquet_files(folder: SharedPath) -> bool:
    """Check for Parquet files directly in a folder or in its partitions, which rules out export and model folders."""
    return any(
        (
            _has_parquet_files(entry)
            if "=" in entry.name
            else entry.name.endswith(".parquet") and entry.is_file()
        )
        for entry in folder.children()
    )
