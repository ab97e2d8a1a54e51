"""Curriculum-based data mixing, with source weights that vary over the course of training.

The integral of a source's weight determines its share of the budget, and the integral up to a given time is its
cumulative demand. Each source's documents are shuffled, and that order repeats every epoch. A document is scheduled
at the time when its source's demand reaches the document's midpoint offset in that order. Its position is the total
demand of all sources at that time, so sorting by position interleaves the sources according to their weights
throughout training.

Offsets are computed as prefix sums over many buckets of the shuffled order, so skewed sources are not a bottleneck.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

from catchment.llm.documents import bind_once, pack_columns, unpack_columns, word_count
from catchment.sources.scratch import materialize

# Sources are collected and planned individually on the driver, so their number is capped.
MAX_SOURCES = 100_000

Source = str | None
# A source's weights at evenly spaced times from the start to the end of training, linearly interpolated.
Schedule = Sequence[float]

_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class Curriculum:
    """Configuration for a data mixture.

    ``schedules`` receives the corpus's sources, sorted by code point with null last, and returns their schedules;
    sources without a schedule are excluded. The total budget, ``budget`` times the corpus size, is allocated in
    proportion to each source's mean weight. A source is capped at ``max_epochs`` times its own size, and the excess
    is redistributed to the other sources by weight.
    """

    schedules: Callable[[list[Source]], Mapping[Source, Schedule]]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def plan_curriculum(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None = None,
    text_hash: Column | None = None,
) -> DataFrame:
    """Add each row's ``size`` and ``positions``, and its source's ``source_size`` and ``target``.

    ``positions`` has one element for each time the row is sampled. Sizes and positions are in words, unless ``size``
    provides token counts. Documents are never split, so a source misses its target by at most half a document.
    A null source is treated like any other. A row whose size is null or 0 gets size 0 and is never sampled. Duplicate
    rows count as separate documents, and IDs may be null. The result is deterministic regardless of partitioning.

    If both ``size`` and ``text_hash`` are given, the same plan is produced without needing the ``text`` column.
    """
    spark = docs.sparkSession
    n_buckets = _BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text_hash = xxhash64("text") if text_hash is None else text_hash
    shuffle_key = shiftrightunsigned(
        xxhash64(lit(curriculum.seed), "doc_id", text_hash), 1
    )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    packed_df = pack_columns(docs, source=col("source"), size=size, draw=shuffle_key)
    packed_df = packed_df.withColumn(
        "bucket", expr(f"draw div {2**63 // n_buckets + 1}")
    )

    buckets_df = materialize(
        packed_df.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    )
    sources_df, total_rates = _plan_sources(
        spark, _collect_source_sizes(buckets_df), curriculum
    )

    def join_source_plan(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(sources_df), col("source").eqNullSafe(col("name"))
        )
        return joined_df.withColumn(
            "stretch", col("number") * n_buckets + col("bucket")
        )

    starts_df = join_source_plan(buckets_df).select(
        "stretch", _preceding_size_sum("number", "bucket").alias("start")
    )
    offsets_df = (
        join_source_plan(packed_df)
        .join(starts_df, "stretch")
        .withColumn("ahead", _preceding_size_sum("stretch", "draw", "size"))
    )
    midpoint = col("start") + col("ahead") + col("size") / 2
    demands = array(
        *(
            midpoint + epoch * col("source_size")
            for epoch in range(math.ceil(curriculum.max_epochs))
        )
    )
    sampled_demands = F.filter(
        demands, lambda demand: (demand < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_demands, lambda demand: _training_position(demand, total_rates)
    )
    return unpack_columns(
        offsets_df.withColumn("positions", positions),
        "size",
        "source_size",
        "target",
        "positions",
    )


def mix_by_curriculum(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return the training sequence: one row per sampled document and ``epoch``, globally sorted by ``position``."""
    plan_df = plan_curriculum(docs, curriculum, size).drop("epoch", "position")
    exploded_df = plan_df.select(
        "*", posexplode("positions").alias("epoch", "position")
    ).drop("positions")
    return exploded_df.orderBy("position", "source", "doc_id")


def allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess over a limit among the uncapped sources."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_limit := targets > limits).any():
            break
        targets[exceeds_limit], is_active = (
            limits[exceeds_limit],
            is_active & ~exceeds_limit,
        )
    return targets


def _collect_source_sizes(buckets_df: DataFrame) -> dict[Source, int]:
    sizes = buckets_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"a curriculum has at most {MAX_SOURCES} sources; give groups of them one name"
        )
    return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))


def _plan_sources(
    spark: SparkSession, sizes: Mapping[Source, int], curriculum: Curriculum
) -> tuple[DataFrame, np.ndarray]:
    """Return each source's target, rates and cumulative demands on a shared time grid, plus the total rates."""
    schedule_by_source = curriculum.schedules(list(sizes))
    schedules = [schedule_by_source.get(source, [0]) for source in sizes]
    if curriculum.max_epochs <= 0 or any(min(schedule) < 0 for schedule in schedules):
        raise ValueError("max_epochs must be positive and no weight may be negative")
    time_grid = np.linspace(
        0, 1, math.lcm(*(max(len(schedule) - 1, 1) for schedule in schedules)) + 1
    )
    weights = [
        np.interp(time_grid, np.linspace(0, 1, len(schedule)), schedule)
        for schedule in schedules
    ]
    weights = np.reshape(weights, (len(sizes), len(time_grid)))

    total_weights = _cumulative_integral(weights)[:, -1]
    source_sizes = np.array(list(sizes.values()), np.int64)
    targets = allocate_budget(
        curriculum.budget * source_sizes.sum(),
        total_weights,
        curriculum.max_epochs * source_sizes,
    )
    rates = (
        weights
        * np.divide(
            targets, total_weights, out=np.zeros(len(sizes)), where=total_weights > 0
        )[:, None]
    )
    curves = {"rates": rates, "demands": _cumulative_integral(rates)}
    columns = {"name": pa.array(sizes, pa.string()), "number": np.arange(len(sizes))}
    columns |= {"source_size": source_sizes, "target": targets}
    columns |= {
        name: pa.array(curve.tolist(), pa.list_(pa.float64()))
        for name, curve in curves.items()
    }
    return spark.createDataFrame(pa.table(columns)), rates.sum(axis=0)


def _cumulative_integral(rates: np.ndarray) -> np.ndarray:
    """Cumulatively integrate a piecewise linear rate using the trapezoidal rule with unit spacing."""
    return np.cumulative_sum(
        (rates[..., :-1] + rates[..., 1:]) / 2, axis=-1, include_initial=True
    )


def _preceding_size_sum(partition_col: str, *order_cols: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _training_position(demand: Column, total_rates: np.ndarray) -> Column:
    """Return the total demand of all sources at the time when the row's source reaches ``demand``."""
    rates, demands = col("rates"), col("demands")
    all_rates = lit(total_rates.tolist())
    all_demands = lit(_cumulative_integral(total_rates).tolist())

    def position_in_segment(segment: Column) -> Column:
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        remaining = demand - demands[segment]
        # Solve rate * t + slope * t**2 / 2 = remaining for t, in a form that also holds when the slope is zero.
        elapsed = (
            2
            * remaining
            / (rate + sqrt(greatest(rate * rate + 2 * slope * remaining, lit(0.0))))
        )
        half_slope = (all_rates[segment + 1] - all_rates[segment]) / 2
        return bind_once(
            elapsed,
            lambda t: all_demands[segment] + (all_rates[segment] + half_slope * t) * t,
        )

    return bind_once(
        F.size(F.filter(demands, lambda boundary: boundary < demand)) - 1,
        position_in_segment,
    )
