"""Export query results as gzip-compressed TSV files for downstream systems.

A query is a DataFrame or a SQL string. SQL may reference session tables and tables stored under ``stored_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from catchment.plans.exchange.stored_queries import query_stored_results
from catchment.sources.delimited import (
    DEFAULT_CHUNK_RECORDS,
    HEADERLESS_TSV,
    TSV,
    read_export,
    write_chunks,
    write_part_files,
)
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables

SIGNAL_EXPORT_COLUMNS = (
    "device_id",
    "grid_cell_id",
    "observation_ts",
    "source_type",
    "ip_address",
    "observation_date",
)
SIGNAL_CHUNK_RECORDS = 25_000
MAILING_EXPORT_COLUMNS = (
    "record_id",
    "zip5",
    "zip4",
    "zip2",
    "state",
    "city",
    "address_1",
    "address_2",
)


def export_chunks(
    spark: SparkSession,
    query: DataFrame | str,
    target: str,
    chunk_records: int = DEFAULT_CHUNK_RECORDS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Export a query as numbered chunks, each with a header row, and read the exported data back."""
    df, folder = _validate_export_request(spark, query, target, stored_dir)
    write_chunks(df, folder, TSV, chunk_records)
    return read_export(folder, df.schema, TSV)


def export_headerless(
    spark: SparkSession,
    query: DataFrame | str,
    target: str,
    stored_dir: str | None = None,
) -> DataFrame:
    """Export a query without a header row and read it back. A failure leaves the previous export intact."""
    df, folder = _validate_export_request(spark, query, target, stored_dir)
    write_part_files(df, folder, HEADERLESS_TSV)
    return read_export(folder, df.schema, HEADERLESS_TSV)


def chunked_tsv_export(
    spark: SparkSession,
    data_dir: str,
    chunk_records: int = SIGNAL_CHUNK_RECORDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all signals as numbered gzip-compressed TSV chunks, each with a header row."""
    signals = Tables(spark, data_dir)["device_signals"].select(*SIGNAL_EXPORT_COLUMNS)
    return export_chunks(
        spark,
        signals,
        str(resolve_output_folder(spark, output_dir) / "signal_chunks"),
        chunk_records,
    )


def headerless_tsv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the addresses of all mailing records as gzip-compressed TSV without a header row."""
    records = Tables(spark, data_dir)["household_records"].select(
        *MAILING_EXPORT_COLUMNS
    )
    return export_headerless(
        spark, records, str(resolve_output_folder(spark, output_dir) / "mailing_export")
    )


def _validate_export_request(
    spark: SparkSession, query: DataFrame | str, target: str, stored_dir: str | None
) -> tuple[DataFrame, SharedPath]:
    if query is None or (isinstance(query, str) and not query.strip()) or not target:
        raise ValueError("an export needs both a query and a target")
    if isinstance(query, str):
        query = (
            query_stored_results(spark, query, stored_dir)
            if stored_dir
            else spark.sql(query)
        )
    return query, SharedPath(spark, target)
