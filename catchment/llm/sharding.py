"""Sharding by jump consistent hashing.

A document's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. When a
shard is added, each document either stays put or moves to the new shard, and only a proportional share moves. See
Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from catchment.llm.batches import distribute_library
from catchment.llm.documents import pack_columns, unpack_columns
from catchment.operators.ordering import number_rows
from catchment.sources.paths import SharedPath

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id for each unsigned 64-bit key, which is its last jump target below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        targets = (
            (shards[active_indices] + 1) * (2**31 / ((keys >> np.uint64(33)) + 1))
        ).astype(np.int64)
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def with_shards(
    docs: DataFrame, n_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a column ``name`` with each row's shard id, from 0 to ``n_shards`` - 1, without a shuffle.

    Rows with equal keys share a shard, as do all rows with a null key. The text does not affect the assignment.
    """
    return docs.withColumn(name, _compute_shard_id(docs, n_shards, key))


def get_reshard_moves(
    docs: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when the shard count grows to ``new_n_shards``."""
    assignments_df = docs.withColumns(
        {
            "shard": _compute_shard_id(docs, n_shards, key),
            "grown_shard": _compute_shard_id(docs, new_n_shards, key),
        }
    )
    return assignments_df.filter(col("shard") != col("grown_shard"))


def with_slots(sharded_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slot``, the zero-based, gapless row number within each ``shard``, sorted by ``order_by``.

    Nulls sort last and ties get consecutive slots. Numbering is distributed across tasks, so shards can be any size.
    """
    sort_cols = {f"rank_{i}": col(name) for i, name in enumerate(order_by)}
    numbered_df = number_rows(
        pack_columns(sharded_df, shard=col("shard"), **sort_cols),
        ["shard"],
        list(sort_cols),
        "slot",
    )
    return unpack_columns(
        numbered_df.withColumn("slot", col("slot") - 1), "shard", "slot"
    )


def storage_order_key() -> Column:
    """Return a sort key that orders rows by position in their numbered part files, falling back to partition order."""
    part_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*\z", 1).try_cast(
        "long"
    )
    return array(part_number, input_file_block_start(), monotonically_increasing_id())


def write_shards(slotted_df: DataFrame, target: SharedPath) -> None:
    """Overwrite ``target`` with one ``shard=<number>`` partition directory per shard, with each file sorted by slot."""
    with target.replacement() as staging_path:
        slotted_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(str(staging_path))


def _compute_shard_id(docs: DataFrame, n_shards: int, key: str) -> Column:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    distribute_library(docs.sparkSession)

    @arrow_udf("int")
    def assign_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return assign_shard(xxhash64(key))
