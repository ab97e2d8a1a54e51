"""Tests that jump consistent hashing balances shards and minimizes data movement when resharding."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from catchment.llm.sharding import (
    jump_hash,
    get_reshard_moves,
    storage_order_key,
    with_shards,
    with_slots,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import get_file_mtimes


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 40, 100_000])
def test_vectorized_jump_hash_matches_reference(dice, n_shards):
    keys = [0, 2**64 - 1, *(dice.getrandbits(64) for _ in range(2_000))]
    expected = [reference_jump_hash(key, n_shards) for key in keys]
    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == expected


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shard(spark):
    docs_df = spark.range(82_000).toDF("doc_id")
    shard_sizes = dict(with_shards(docs_df, 40).groupBy("shard").count().collect())
    assert shard_sizes == pytest.approx(dict.fromkeys(range(40), 2_050), rel=0.1)
    assert dict(
        get_reshard_moves(docs_df, 40, 41).groupBy("grown_shard").count().collect()
    ) == pytest.approx({40: 2_000}, rel=0.1)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark, many_slices, folder):
    docs_df = documents(
        spark, [(key, "text") for key in [None, 7] * 200 + list(range(300))]
    )
    write_shards(with_slots(with_shards(docs_df, 3), ["doc_id"]), folder)
    shards = [
        pq.read_table(str(shard)).to_pydict() for shard in folder.children("shard=")
    ]
    assert [sorted(shard["slot"]) for shard in shards] == [
        list(range(len(shard["slot"]))) for shard in shards
    ]
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in get_file_mtimes(folder)
        if file.suffix == ".parquet"
    ]
    assert slots_per_file == list(map(sorted, slots_per_file))
    assert sum(len(shard["slot"]) for shard in shards) == 700
    assert sum(len(set(shard["doc_id"])) for shard in shards) == 301


def test_storage_order_key_restores_sort_order(spark, many_slices, folder):
    spark.range(5_000).repartition(4).orderBy("id").write.parquet(str(folder))
    ordered_df = (
        spark.read.parquet(str(folder))
        .withColumn("place", storage_order_key())
        .orderBy("place")
    )
    assert [row.id for row in ordered_df.collect()] == list(range(5_000))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        with_shards(documents(spark, []), 0)
