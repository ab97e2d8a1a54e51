"""Row numbers, quantiles and lag for groups that are too large for one task.

A window sorts each group in a single task. These operators range-partition each group by its sort order,
process the partitions independently, and combine only a summary or the two boundary rows of each.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from catchment.operators.joins import lookup
from catchment.sources.scratch import materialize

RANGE_PARTITION_COL = "_slice"

# The low 33 bits of monotonically_increasing_id() are the row's offset within its partition.
_IDS_PER_PARTITION = 2**33


def ascending(order: Sequence[str]) -> list[Column]:
    """Return ascending sort keys with nulls last, instead of Spark's default of nulls first."""
    return [asc_nulls_last(name) for name in order]


def with_range_partition_id(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order``, nulls last, and add the partition ID as ``RANGE_PARTITION_COL``.

    Ties are broken by source partition, so partitions stay roughly equal in size even with many duplicates.
    The bounds are sampled and differ between runs: use the result once, or materialize it.
    """
    with_source_partition = rows.withColumn(RANGE_PARTITION_COL, spark_partition_id())
    return with_source_partition.repartitionByRange(
        *ascending(order), RANGE_PARTITION_COL
    ).withColumn(RANGE_PARTITION_COL, spark_partition_id())


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Add ``name``: a consecutive row number over the whole table by ``order``. Collects one count per partition."""
    indexed = _with_partition_offsets(rows, order)
    partition_sizes = dict(indexed.groupBy(RANGE_PARTITION_COL).count().collect())
    partition_starts = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    return indexed.select(
        *rows.columns,
        (get(lit(list(partition_starts)), RANGE_PARTITION_COL) + col("_place")).alias(
            name
        )
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: the consecutive, 1-based row number within each group by ``order``, nulls last.

    The input is read twice, first to sample the range bounds, so materialize it if it is expensive to compute.
    """
    indexed = _with_partition_offsets(rows, [*keys, *order])
    partition_stats = indexed.groupBy(*keys, RANGE_PARTITION_COL).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(RANGE_PARTITION_COL)
    ) - col("_rows")
    offsets = partition_stats.select(
        *keys,
        RANGE_PARTITION_COL,
        (preceding_count + 1 - col("_first")).alias("_shift")
    )
    with_offsets = lookup(
        indexed, materialize(offsets), [*keys, RANGE_PARTITION_COL], nulls_match=True
    )
    return with_offsets.select(
        *rows.columns, (col("_place") + col("_shift")).alias(name)
    )


def sort_and_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number rows like ``number_rows`` and also sort them for writing, using a single shuffle for both.

    The result is read from sorted files with disjoint ranges, which a write under ``single_file_per_task`` preserves.
    Each partition is numbered from 1, and its first group is then offset by that group's row count in earlier
    partitions. Collects one summary per partition.
    """
    group_key = struct(*keys)
    indexed = _with_partition_offsets(
        rows, [*keys, *order], _number=_row_number_in_run(group_key)
    )
    boundaries = indexed.groupBy(RANGE_PARTITION_COL).agg(
        min_by(group_key, "_place").alias("first_group"),
        max_by(group_key, "_place").alias("last_group"),
        max_by("_number", "_place").alias("last_number"),
    )
    summaries = sorted(
        boundaries.collect(), key=lambda summary: summary[RANGE_PARTITION_COL]
    )
    offsets = [0] * (summaries[-1][RANGE_PARTITION_COL] + 1 if summaries else 1)
    for previous, current in pairwise(summaries):
        if previous.last_group == current.first_group:
            carried_offset = (
                offsets[previous[RANGE_PARTITION_COL]]
                if previous.first_group == previous.last_group
                else 0
            )
            offsets[current[RANGE_PARTITION_COL]] = (
                carried_offset + previous.last_number
            )
    in_first_group = col("_number") == col("_place") + 1
    offset = when(in_first_group, get(lit(offsets), RANGE_PARTITION_COL)).otherwise(0)
    return indexed.select(*rows.columns, (col("_number") + offset).alias(name))


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``count`` and, for each named quantile, its ceil(count * quantile)-th smallest value.

    Unlike Spark's exact percentiles, this never holds a group in memory. Values must not be null.
    """
    values = materialize(rows.select(*keys, value_col))
    ranked = lookup(
        number_rows(values, keys, [value_col], "_rank"),
        values.groupBy(*keys).count(),
        keys,
        nulls_match=True,
    )
    target_ranks = {
        name: ceil(col("count") * q.numerator / q.denominator)
        for name, q in quantiles.items()
    }
    aggregations = [
        F.max(when(col("_rank") == rank, col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return ranked.groupBy(*keys, "count").agg(*aggregations)


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    bucket_by: Column,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the previous row's ``value_col`` within the group, or null for the group's first row.

    ``order`` must be unique within a group, and each ``bucket_by`` value must cover a contiguous range of it,
    such as the date of a timestamp.
    """
    bucket_window = Window.partitionBy(*keys, bucket_by).orderBy(order)
    is_interior = lag(lit(True)).over(bucket_window) & lead(lit(True)).over(
        bucket_window
    )
    lagged = rows.withColumns(
        {
            name: lag(value_col).over(bucket_window),
            RANGE_PARTITION_COL: when(is_interior, bucket_by),
        }
    )
    # Interior rows stay in their bucket; the first and last rows of all buckets share one small window partition.
    boundary_window = Window.partitionBy(*keys, RANGE_PARTITION_COL).orderBy(order)
    is_bucket_start = lag(bucket_by).over(boundary_window) != bucket_by
    return lagged.withColumn(
        name,
        when(is_bucket_start, lag(value_col).over(boundary_window)).otherwise(
            col(name)
        ),
    ).drop(RANGE_PARTITION_COL)


def _with_partition_offsets(
    rows: DataFrame, order: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Sort, add the partition ID, 0-based offset ``_place`` and ``extra_cols``, and materialize to keep them stable."""
    ordered = with_range_partition_id(rows, order).sortWithinPartitions(
        *ascending(order)
    )
    return materialize(
        ordered.withColumns(
            {"_place": monotonically_increasing_id() % _IDS_PER_PARTITION, **extra_cols}
        )
    )


def _row_number_in_run(group_key: Column) -> Column:
    """Number each run of equal key structs within a partition from 1, avoiding the extra shuffle of a window."""

    @arrow_udf("long")
    def number_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_group, last_number = None, 0
        for batch in batches:
            codes = [
                key.dictionary_encode(null_encoding="encode").indices.to_numpy()
                for key in batch.flatten()
            ]
            is_run_start = np.append(
                batch[0].as_py() != last_group, np.diff(codes).any(axis=0)
            )
            indices = np.arange(len(batch))
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_run_start, indices, -last_number))
            )
            last_group = batch[-1].as_py()
            last_number = row_numbers[-1]
            yield pa.array(row_numbers)

    return number_runs.asNondeterministic()(group_key)
