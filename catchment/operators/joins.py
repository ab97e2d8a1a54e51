"""Skew-tolerant equi-joins.

Adaptive query execution splits a skewed join partition only if both inputs come directly from a shuffle
and nothing downstream relies on the join's partitioning. A typical lookup, facts joined to a table
aggregated by the join key, meets neither condition, because Spark reuses the aggregation's partitioning.
These joins compare temporary copies of the keys, so they neither reuse nor propagate a partitioning.

No broadcast hints are used: Spark broadcasts a side automatically if it is below the size threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, xxhash64

JoinKeys = str | Sequence[str]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table``, adding its non-key columns. Null keys match only if ``nulls_match`` is set."""
    keys = _to_key_list(on)
    # greatest(key, key) copies the key without the optimizer tracing it back to its source, as it would an alias.
    left_keys, right_keys = (
        {f"_{side}_{key}": greatest(key, key) for key in keys}
        for side in ("left", "right")
    )
    equality_op = "<=>" if nulls_match else "="
    join_condition = expr(
        " AND ".join(
            f"`{a}` {equality_op} `{b}`"
            for a, b in zip(left_keys, right_keys, strict=True)
        )
    )
    return (
        rows.withColumns(left_keys)
        .join(table.withColumns(right_keys).drop(*keys), join_condition, how)
        .drop(*left_keys, *right_keys)
    )


def semi_join(
    rows: DataFrame, others: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in ``others``, deduplicating its keys before any shuffle."""
    return lookup(
        rows,
        others.select(*_to_key_list(on)).distinct(),
        on,
        "left_semi",
        nulls_match=nulls_match,
    )


def anti_join(
    rows: DataFrame, others: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not occur in ``others``, deduplicating its keys before any shuffle."""
    return lookup(
        rows,
        others.select(*_to_key_list(on)).distinct(),
        on,
        "left_anti",
        nulls_match=nulls_match,
    )


def repartition_across_cores(rows: DataFrame, *cols: str) -> DataFrame:
    """Repartition across all cores by columns that identify a row, ahead of a step with high fan-out.

    Spark sizes tasks by input bytes, so a small input with a large output would otherwise run in one task.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Partition by a hash: given the raw columns, Spark would skip this shuffle after a groupBy on them.
    return rows.repartition(num_partitions, xxhash64(*cols))


def _to_key_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
