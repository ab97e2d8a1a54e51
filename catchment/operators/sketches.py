"""Salted aggregation for mergeable sketches, so that no task has to merge a sketch from every input split."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

MAX_SALT_BUCKETS = 1_024


def group_by_salted_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group by the keys and a salt based on the input partition. Merge each key's partial sketches afterwards."""
    num_buckets = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALT_BUCKETS
    )
    return df.withColumn("_lane", spark_partition_id() % num_buckets).groupBy(
        *keys, "_lane"
    )
