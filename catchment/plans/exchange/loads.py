"""Load observation counts into typed tables. Invalid rows are quarantined and never fail a load."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from catchment.sources.layouts import (
    REJECT_REASON,
    Field,
    RecordLayout,
    get_valid_rows,
    get_rejected_rows,
)
from catchment.sources.parquet import read_table, replace_table
from catchment.sources.paths import SharedPath, generate_unique_name
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable

# Schema of the count table. The fields of a staged line map to it by position.
COUNT_LAYOUT = RecordLayout(
    (
        Field("device_id", "string", max_length=100),
        Field("campaign_id", "bigint"),
        Field("event_date", "date"),
        Field("metadata", "string", max_length=50),
        Field("record_count", "bigint"),
    )
)
COUNT_KEY = ("device_id", "campaign_id", "event_date", "metadata")

DEFAULT_TRANSFER_DATE = date(2020, 1, 15)

# Deduplication order: when lines share a key, the latest by these columns is kept.
_LINE_ORDER_COLUMNS = ("landed_date", "file_id", "line_no")


@dataclass(frozen=True)
class LoadTarget:
    """The count table and its quarantine, stored as the two ``outcome`` partitions of one folder.

    A single write populates both, so files are parsed once and an interruption cannot leave them out of sync.
    Use a target for either bulk loads or the incremental load, not both.
    """

    folder: SharedPath

    def loaded(self) -> DataFrame:
        """Return the accepted rows with their ``source_file``."""
        return self._read("loaded").select(*COUNT_LAYOUT.names, "source_file")

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their source file and reject reason."""
        return self._read("quarantined").select(
            "source_file", "line_text", REJECT_REASON
        )

    def _read(self, outcome: str) -> DataFrame:
        schema = f"{COUNT_LAYOUT.schema}, source_file string, line_text string, {REJECT_REASON} string"
        return read_table(self.folder, f"{schema}, outcome string").filter(
            col("outcome") == outcome
        )


def parse_staged_lines(
    reader: DataFrameReader | DataStreamReader, staging_path: str
) -> DataFrame:
    """Parse all gzip or plain text files under ``staging_path`` into rows for a ``LoadTarget``."""
    lines = reader.text(staging_path, recursiveFileLookup=True).select(
        col("value").alias("line_text"), col("_metadata.file_path").alias("source_file")
    )
    # Gzip is not splittable, so one task reads each file. Rebalance to parallelize parsing and writing.
    parsed = COUNT_LAYOUT.parse(lines.hint("rebalance"), "line_text")
    is_valid = isnull(REJECT_REASON)
    return parsed.withColumns(
        {
            "line_text": when(~is_valid, col("line_text")),
            "outcome": when(is_valid, "loaded").otherwise("quarantined"),
        }
    )


def load_staged_files(
    spark: SparkSession, staging_path: str, target_path: str
) -> DataFrame:
    """Append the valid lines of all staged files to the count table and quarantine the rest.

    Each load writes one partition that is committed only when complete, so an interrupted load is safe to retry.
    """
    target = LoadTarget(SharedPath(spark, target_path))
    with (
        target.folder / f"load={generate_unique_name('files')}"
    ).replacement() as temp_path:
        parse_staged_lines(spark.read, staging_path).write.partitionBy(
            "outcome"
        ).parquet(str(temp_path))
    return target.loaded()


def summarize_load_outcomes(lines: DataFrame) -> DataFrame:
    """Count valid and rejected lines per file, with the first rejected line number and the load status."""
    is_rejected = isnotnull(REJECT_REASON)
    status = (
        when(col("rows_rejected") == 0, "LOADED")
        .when(col("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return (
        COUNT_LAYOUT.parse(lines, "line_text")
        .groupBy("file_id")
        .agg(
            count("*").alias("rows_parsed"),
            count_if(~is_rejected).alias("rows_loaded"),
            count_if(is_rejected).alias("rows_rejected"),
            F.min(when(is_rejected, col("line_no"))).alias("first_error_line"),
        )
        .withColumn("load_status", status)
    )


def summarize_reject_reasons(lines: DataFrame) -> DataFrame:
    """Count rejected lines per file and reason, with the first such line as an example."""
    return (
        get_rejected_rows(COUNT_LAYOUT.parse(lines, "line_text"))
        .groupBy("file_id", REJECT_REASON)
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
            min_by("line_text", "line_no").alias("first_line_text"),
        )
    )


def upsert_counts(lines: DataFrame, folder: SharedPath) -> DataFrame:
    """Upsert a batch of staged lines into the count and quarantine tables, and return the current counts.

    Each stored count records its source line, so upserts are idempotent, order-independent and do not read existing
    counts. Both tables are partitioned by day, and only the partitions present in the batch are modified.
    """
    latest_first = ", ".join(f"{column} DESC" for column in _LINE_ORDER_COLUMNS)
    counts = VersionedTable(
        folder / "current_counts", COUNT_KEY, "unix_date(event_date)", latest_first
    )
    quarantine = VersionedTable(
        folder / "rejected_lines", _LINE_ORDER_COLUMNS, "unix_date(landed_date)"
    )
    parsed = COUNT_LAYOUT.parse(lines, "line_text")
    quarantine.upsert(get_rejected_rows(parsed).select(*lines.columns, REJECT_REASON))

    latest_line = F.max(struct(*_LINE_ORDER_COLUMNS, "record_count")).alias("last")
    counts.upsert(
        get_valid_rows(parsed)
        .groupBy(*COUNT_KEY)
        .agg(latest_line)
        .select(*COUNT_KEY, "last.*")
    )
    return counts.read()


def split_into_file_batches(lines: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split lines into batches of whole files using equal-width ``file_id`` ranges."""
    min_id, max_id = lines.agg(F.min("file_id"), F.max("file_id")).first()
    if min_id is None:
        return [lines]
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        lines.filter(col("file_id").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def aggregate_daily_counts(signals: DataFrame, day: date) -> DataFrame:
    """Count one day's signals per device, campaign and source, using the count table's schema."""
    daily_signals = signals.filter(col("observation_date") == day)
    return daily_signals.groupBy(
        "device_id",
        "campaign_id",
        col("observation_date").alias("event_date"),
        col("source_type").alias("metadata"),
    ).agg(count("*").alias("record_count"))


def transfer_counts(
    spark: SparkSession, query: DataFrame | str, target_path: str
) -> DataFrame:
    """Overwrite a count table with a query's five columns, mapped by position and clustered by device.

    Rows that violate the schema are never truncated: they go to ``<target>_rejected`` with their original values.
    """
    target = SharedPath(spark, target_path)
    validated = materialize(
        COUNT_LAYOUT.conform(spark.sql(query) if isinstance(query, str) else query)
    )
    rejected = (
        get_rejected_rows(validated)
        .drop(*COUNT_LAYOUT.names)
        .toDF(*COUNT_LAYOUT.names, REJECT_REASON)
    )
    replace_table(rejected, target.parent / f"{target.name}_rejected")
    return replace_table(
        get_valid_rows(validated).select(*COUNT_LAYOUT.names),
        target,
        cluster_by=COUNT_KEY,
    )


def daily_observation_transfer(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_TRANSFER_DATE,
    target_table: str = "daily_observations",
    output_dir: str | None = None,
) -> DataFrame:
    """Transfer one day's counts per device, campaign and source into a staging table, rejecting invalid rows."""
    counts = aggregate_daily_counts(Tables(spark, data_dir)["device_signals"], day)
    return transfer_counts(
        spark, counts, str(resolve_output_folder(spark, output_dir) / target_table)
    )


def staged_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded and rejected line counts and the first error line for each staged file."""
    return summarize_load_outcomes(Tables(spark, data_dir)["staged_lines"])


def staged_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged file's reject reasons for its sender, with an example line per reason."""
    return summarize_reject_reasons(Tables(spark, data_dir)["staged_lines"])


def staged_counts_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged files in batches so that re-sent and corrected lines replace earlier ones."""
    folder = resolve_output_folder(spark, output_dir)
    for batch in split_into_file_batches(
        Tables(spark, data_dir)["staged_lines"], batches
    ):
        counts = upsert_counts(batch, folder)
    return counts.select(*COUNT_LAYOUT.names, "file_id")
