"""Co-locate equal keys and cluster rows for a write partitioned by day, in a single shuffle.

Shuffling by key scatters each day across all tasks, while shuffling by day sends a high-volume day to a single task.
Instead, the days are sorted and split into equal-sized tasks, and the hash of a row's key sets its offset within its day.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from catchment.operators.joins import lookup

TASK = "_task"

# Small batches use fewer tasks than there are shuffle partitions, to avoid writing many small files.
MIN_TASK_ROWS = 100_000


def profile_daily_skew(
    df: DataFrame, day: str, key: Sequence[str]
) -> tuple[dict[date | None, int], list[date | None]]:
    """Return the row count per day and the days on which a hot key would overload its task.

    A hot key is detected as a hash bucket that exceeds its share of the day by more than a quarter of a task's rows.
    """
    num_buckets = _get_shuffle_partitions(df)
    bucket_counts = df.groupBy(day, pmod(xxhash64(*key), num_buckets)).count()
    daily_stats = (
        bucket_counts.groupBy(day).agg(F.sum("count"), F.max("count")).collect()
    )
    daily_counts = {day_value: count for day_value, count, _ in daily_stats}
    skew_tolerance = _target_rows_per_task(df, daily_counts) / 4
    return daily_counts, [
        day_value
        for day_value, count, max_bucket_size in daily_stats
        if max_bucket_size > count / num_buckets + skew_tolerance
    ]


def deal_by_day(
    df: DataFrame, day: str, key: Sequence[str], daily_counts: Mapping[date | None, int]
) -> DataFrame:
    """Repartition by a new ``TASK`` column, so that a window over ``TASK``, the day and the key needs no shuffle.

    ``daily_counts`` only balances the tasks: rows it does not cover are still co-located by day and key.
    """
    days = sorted(daily_counts, key=lambda day_value: day_value or date.min)
    counts = [daily_counts[day_value] for day_value in days]
    rows_per_task = _target_rows_per_task(df, daily_counts)
    schema = pa.schema({day: pa.date32(), "_rows": pa.int64(), "_end": pa.int64()})
    day_offsets = df.sparkSession.createDataFrame(
        pa.table([days, counts, list(accumulate(counts))], schema=schema)
    )
    row_offset = col("_end") - col("_rows") + pmod(xxhash64(*key), col("_rows"))
    return (
        lookup(df, day_offsets, day, "left", nulls_match=True)
        .select(*df.columns, (row_offset / rows_per_task).cast("int").alias(TASK))
        .repartitionById(max(-(-sum(counts) // rows_per_task), 1), TASK)
    )


def _target_rows_per_task(
    df: DataFrame, daily_counts: Mapping[date | None, int]
) -> int:
    return max(
        -(-sum(daily_counts.values()) // _get_shuffle_partitions(df)), MIN_TASK_ROWS
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
