"""Sessionization and time range joins on epoch seconds.

Joining on the device alone and then filtering by time is quadratic for a high-volume device. These operators
add a time bucket to the key and pre-aggregate each bucket before any window or join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    last,
    least,
    lit,
    pmod,
    struct,
    when,
)

from catchment.functions.columns import floor_div
from catchment.functions.times import seconds_between
from catchment.operators.joins import lookup


def sessionize(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's intervals (``start_ts``, ``end_ts``) that are at most ``max_gap`` seconds apart.

    The ``sums`` columns are summed per session. Intervals that start in the same ``max_gap``-second bucket
    always share a session and are pre-aggregated, so the window sorts only one row per bucket.
    """
    aggregations = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    ]
    aggregations += [F.sum(name).alias(name) for name in sums]
    time_window = Window.partitionBy(*keys).orderBy("start_ts")
    previous_max_end = F.max("end_ts").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor_div("start_ts", max_gap))
        .agg(*aggregations)
        .withColumn("_reached", previous_max_end)
        .withColumn(
            "_session",
            count_if(seconds_between("_reached", "start_ts") > max_gap).over(
                time_window
            ),
        )
        .groupBy(*keys, "_session")
        .agg(*aggregations)
        .drop("_session")
    )


def join_events_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    seconds: int,
) -> DataFrame:
    """Join each left event to the right events with the same key 0 to ``seconds`` later, adding ``lag_seconds``."""
    bucket = floor_div(right_ts, seconds)
    right_bucketed = right.withColumn("_stretch", explode(array(bucket - 1, bucket)))
    return (
        left.withColumn("_stretch", floor_div(left_ts, seconds))
        .join(right_bucketed, [*keys, "_stretch"])
        .withColumn("lag_seconds", seconds_between(left_ts, right_ts))
        .filter(col("lag_seconds").between(0, seconds))
        .drop("_stretch")
    )


def with_event_nearby(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_ts: str,
    event_ts: str,
    seconds: int,
) -> DataFrame:
    """Add ``event_nearby``: whether an event with the same key occurs at most ``seconds`` before or after the row.

    This depends only on whether the row's time bucket contains an event, the last event of the previous
    bucket and the first event of the next, so each row joins to a single summary.
    """
    bucket_offset = col("_side")
    ts = col(event_ts)
    bucket_summaries = (
        events.withColumn("_side", explode(lit([-1, 0, 1])))
        .groupBy(*keys, (floor_div(ts, seconds) - bucket_offset).alias("_stretch"))
        .agg(
            F.max(when(bucket_offset < 0, ts)).alias("_before"),
            bool_or(bucket_offset == 0).alias("_inside"),
            F.min(when(bucket_offset > 0, ts)).alias("_after"),
        )
    )
    gap = least(seconds_between("_before", row_ts), seconds_between(row_ts, "_after"))
    is_nearby = coalesce(col("_inside") | (gap <= seconds), lit(False))
    bucketed = df.withColumn("_stretch", floor_div(row_ts, seconds))
    return lookup(bucketed, bucket_summaries, [*keys, "_stretch"], "left").select(
        *df.columns, is_nearby.alias("event_nearby")
    )


def with_recent_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_ts: str,
    event_ts: str,
    seconds: int,
) -> DataFrame:
    """As-of join each row to its key's events from ``seconds`` before the row's timestamp up to that timestamp.

    Adds the event count, ``recent_events``, and ``latest_event``, a struct of the non-key columns of
    ``events``. Timestamp ties resolve to the largest struct. Timestamps and keys must not be null.

    Time buckets are as long as the lookback, so a row's range covers the tail of one bucket and the head
    of the next. Each row adds a probe to both, and running totals resolve all probes in a bucket in one
    sorted pass over at most three entries per second. Rows are never joined to individual events.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, event_ts)]
    events_per_second = events.groupBy(
        *keys, col(event_ts).alias("_ts"), lit(0).alias("_kind")
    ).agg(
        F.count("*").alias("_events"),
        F.max(struct(event_ts, *payload_cols)).alias("_latest"),
    )
    # Within a second, tail probes sort before the events and head probes after them.
    probes = (
        df.select(*keys, col(row_ts).alias("_ts"))
        .distinct()
        .withColumn("_kind", explode(lit([-1, 1])))
    )
    is_tail = col("_kind") < 0

    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy("_second", "_kind")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum(coalesce("_events", lit(0)))
    latest = last("_latest", ignorenulls=True)
    probe_results = (
        events_per_second.unionByName(probes, allowMissingColumns=True)
        .withColumn("_stretch", floor_div("_ts", seconds) - is_tail.cast("long"))
        .withColumn("_second", pmod("_ts", lit(seconds)))
        .withColumns(
            {
                "_events": when(
                    is_tail, count.over(full_window) - count.over(running_window)
                ).otherwise(count.over(running_window)),
                "_latest": when(is_tail, latest.over(full_window)).otherwise(
                    latest.over(running_window)
                ),
            }
        )
        .filter(col("_kind") != 0)
        .groupBy(*keys, col("_ts").alias(row_ts))
        .agg(
            F.sum("_events").alias("recent_events"),
            F.max(when(col("_events") > 0, col("_latest"))).alias("latest_event"),
        )
    )
    return lookup(df, probe_results, [*keys, row_ts])
