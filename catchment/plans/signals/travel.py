"""Impossible travel detection, which identifies shared device IDs and spoofed locations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from catchment.functions.columns import floor_div
from catchment.functions.devices import is_valid_device_id
from catchment.functions.grid import Cell, is_valid_cell
from catchment.functions.times import SECONDS_PER_DAY, seconds_between
from catchment.sources.tables import Tables

# A hop is impossible if its distance exceeds the positioning error and its speed exceeds that of an airliner.
MIN_HOP_M = 1_000.0
MAX_SPEED_M_PER_S = 300.0

# Tracks are segmented by day, or by minute for invalid IDs, which many devices share.
_SHARED_ID_SEGMENT_SECONDS = 60


def impossible_hops(
    signals: DataFrame, max_speed: float = MAX_SPEED_M_PER_S
) -> DataFrame:
    """Return the hop count, impossible hop count and longest impossible hop of each device that has one.

    A hop is the move between two consecutive points. The IDs being detected can be heavily skewed, so the
    only shuffle of the raw signals splits tracks into time segments. Hops are counted within each segment
    first, then between the segment summaries.
    """
    points = (
        signals.filter(is_valid_cell())
        .select("device_id", "observation_ts", "grid_cell_id")
        .dropna()
    )
    day, minute = (
        floor_div("observation_ts", seconds)
        for seconds in (SECONDS_PER_DAY, _SHARED_ID_SEGMENT_SECONDS)
    )
    segments = points.withColumns(
        {
            "stretch": when(is_valid_device_id(), day).otherwise(minute),
            **dict.fromkeys(["start_ts", "end_ts"], col("observation_ts")),
            **dict.fromkeys(["start_cell", "end_cell"], col("grid_cell_id")),
            **dict.fromkeys(["hops", "impossible_hops", "longest_m"], lit(0)),
        }
    )
    segment_summaries = _merge_track_segments(
        segments, ["device_id", "stretch"], max_speed
    )
    tracks = _merge_track_segments(segment_summaries, ["device_id"], max_speed)
    return tracks.filter(col("impossible_hops") > 0).select(
        "device_id", "hops", "impossible_hops", "longest_m"
    )


def impossible_travel(
    spark: SparkSession, data_dir: str, max_speed: float = MAX_SPEED_M_PER_S
) -> DataFrame:
    """Flag device IDs that move impossibly fast, which suggests a shared ID or spoofed locations."""
    return impossible_hops(Tables(spark, data_dir)["device_signals"], max_speed)


def _merge_track_segments(
    segments: DataFrame, keys: list[str], max_speed: float
) -> DataFrame:
    """Merge track segments into one row per key, adding the hops between segments to their existing totals."""
    track_window = Window.partitionBy(*keys).orderBy(
        "start_ts", "start_cell", "end_ts", "end_cell"
    )
    distance_m = expr(
        Cell.decode("from_cell").centre().metres_to(Cell.decode("start_cell").centre())
    )
    max_distance_m = greatest(
        seconds_between("from_ts", "start_ts") * float(max_speed), lit(MIN_HOP_M)
    )
    is_hop = (col("from_ts") != col("start_ts")) | (
        col("from_cell") != col("start_cell")
    )
    return (
        segments.withColumns(
            {
                "from_ts": lag("end_ts").over(track_window),
                "from_cell": lag("end_cell").over(track_window),
                "step": row_number().over(track_window),
            }
        )
        .withColumn("impossible_m", when(distance_m > max_distance_m, distance_m))
        .groupBy(*keys)
        .agg(
            *(min_by(name, "step").alias(name) for name in ("start_ts", "start_cell")),
            *(max_by(name, "step").alias(name) for name in ("end_ts", "end_cell")),
            (F.sum("hops") + count_if(is_hop)).alias("hops"),
            (F.sum("impossible_hops") + count("impossible_m")).alias("impossible_hops"),
            F.max(greatest("longest_m", "impossible_m")).alias("longest_m"),
        )
    )
