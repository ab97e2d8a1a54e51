"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from catchment.sources.parquet import read_table
from catchment.sources.paths import SharedPath

# Limits the input bytes per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 * 2**30

SCHEMAS = {
    "device_signals": """
        device_id string, grid_cell_id bigint, observation_ts bigint, source_type string,
        ip_address string, observation_date date, campaign_id bigint, received_ts bigint""",
    "target_locations": """
        location_id bigint, list_id bigint, status int, lat double, lon double, location_name string,
        store_code string, address_1 string, address_2 string, city string, state string, zip string,
        region_id bigint, region_name string, mapped_lat double, mapped_lon double""",
    "location_lists": "list_id bigint, list_name string, status string, load_date date, last_update date",
    "list_updates": """
        list_id bigint, origin string, status string, load_date date, last_update date, sent_ts bigint""",
    "campaigns": """
        campaign_id bigint, campaign_name string, status string, start_date date, end_date date,
        list_id bigint""",
    "impressions": """
        impression_id bigint, campaign_id bigint, device_id string, channel string,
        impression_date date, impression_ts bigint, lat double, lon double""",
    "store_visits": "campaign_id bigint, device_id string, location_id bigint, visit_ts bigint",
    "audience_feeds": """
        device_id string, feed string, segment string, region string, score double, week_start date,
        export_date date""",
    "household_records": """
        record_id bigint, zip5 string, zip4 string, zip2 string, postal_code_ext string,
        household_id bigint, parcel_id bigint, state string, city string, address_1 string,
        address_2 string""",
    "household_links": "postal_code_ext string, household_id bigint, link_source string",
    "parcels": "parcel_id bigint, household_id bigint, lat double, lon double",
    "staged_lines": "file_id bigint, line_no bigint, line_text string, landed_date date",
    "device_signups": "signup_id bigint, device_id string, postal_code_ext string, signup_ts bigint",
}


@dataclass(frozen=True)
class Tables:
    """A data folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.path(name), SCHEMAS[name])

    def path(self, name: str) -> SharedPath:
        """Return the path of a table."""
        return SharedPath(self.spark, self.data_dir) / f"{name}.parquet"

    def register_views(self) -> None:
        """Register each table present in the data folder as a temp view of the same name."""
        for name in SCHEMAS:
            if self.path(name).exists():
                self[name].createOrReplaceTempView(name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that processes each file once, in arrival order."""
        path = self.path(name)
        # The file source only accepts folders and glob patterns, so a single file is passed as a glob.
        source = path.parent / f"{{{path.name}}}" if path.is_file() else path
        return (
            create_file_stream_reader(self.spark)
            .schema(SCHEMAS[name])
            .parquet(str(source))
        )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for all unprocessed files. By default Spark skips files over a week older than the newest."""
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=MAX_BATCH_BYTES
    )
