"""Tests that compaction writes few files clustered by cell and never loses or duplicates rows, even if interrupted."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from catchment.plans.signals.compaction import compact_signal_store
from catchment.plans.signals.store import merge_signals, get_signal_store
from catchment.sources.paths import OUTGOING_FOLDER, SharedPath
from tests.support import to_multiset, get_file_mtimes, create_df

BUSY, QUIET = date(2020, 1, 15), date(2020, 1, 16)


def signals(spark, day, cells, arrival_day=0):
    rows = [
        {"grid_cell_id": cell, "observation_ts": index}
        for index, cell in enumerate(cells)
    ]
    common_fields = {"observation_date": day, "received_ts": arrival_day * 86_400}
    return create_df(spark, "device_signals", [row | common_fields for row in rows])


@pytest.fixture
def store(spark, folder):
    """Create a store with four files for BUSY (half the rows in one cell), four for the null date and one for QUIET."""
    signal_store = get_signal_store(folder)
    for arrival_day in range(4):
        busy_df = signals(
            spark, BUSY, [*range(arrival_day, 100, 4), *[50] * 25], arrival_day
        )
        signal_store.append(busy_df.union(signals(spark, None, [None])))
    signal_store.append(signals(spark, QUIET, [3, 2, 1]))
    return signal_store


def test_compacts_and_clusters_only_fragmented_partitions(spark, store):
    expected_rows = to_multiset(store.read())
    quiet_mtimes = get_file_mtimes(store.folder(QUIET))
    report = compact_signal_store(spark, str(store.root), file_rows=70)
    assert to_multiset(report) == to_multiset(
        [(BUSY, 200, 4, 100, 4, 3), (QUIET, 3, 1, 3, 1, 1), (None, 4, 1, 0, 4, 1)]
    )
    assert to_multiset(store.read()) == expected_rows
    assert spark.read.parquet(str(store.root)).count() == 207
    assert get_file_mtimes(store.folder(QUIET)) == quiet_mtimes
    assert not store.folder(BUSY).is_complete()

    file_tables = [
        pq.ParquetFile(str(file)).read() for file in store.folder(BUSY).data_entries()
    ]
    assert max(map(len, file_tables)) < 80
    assert all(
        a <= b
        for a, b in pairwise(
            cell for table in file_tables for cell in table["grid_cell_id"].to_pylist()
        )
    )

    compacted_mtimes = get_file_mtimes(store.root)
    compact_signal_store(spark, str(store.root), file_rows=70)
    assert get_file_mtimes(store.root) == compacted_mtimes


def test_preserves_added_columns_and_completion_markers(spark, store):
    store.append(signals(spark, QUIET, [4]).withColumn("accuracy_m", lit(12)))
    store.folder(QUIET).mark_complete()
    compact_signal_store(spark, str(store.root))
    compacted_df = spark.read.parquet(str(store.folder(QUIET))).select(
        "grid_cell_id", "accuracy_m"
    )
    assert to_multiset(compacted_df) == to_multiset(
        [(1, None), (2, None), (3, None), (4, 12)]
    )
    assert store.folder(QUIET).is_complete()


def test_failed_swap_restores_original_files(spark, store, monkeypatch):
    original_mtimes = get_file_mtimes(store.root)
    original_move_to = SharedPath.move_to

    def fail_on_staging_move(source, target):
        if "_staging" in str(source):
            raise OSError("the store is unreachable")
        original_move_to(source, target)

    monkeypatch.setattr(SharedPath, "move_to", fail_on_staging_move)
    with pytest.raises(OSError, match="unreachable"):
        compact_signal_store(spark, str(store.root))
    assert get_file_mtimes(store.root) == original_mtimes


@pytest.mark.parametrize("next_job", ["compaction", "merge", "append"])
def test_recovers_partition_after_interrupted_swap(spark, store, next_job):
    original_rows = to_multiset(store.read())
    late_df = signals(spark, BUSY, [777])
    store.folder(BUSY).move_to(store.root / OUTGOING_FOLDER / store.folder(BUSY).name)
    assert to_multiset(store.read()) == original_rows
    if next_job == "merge":
        merge_signals(store, late_df.union(signals(spark, BUSY, [0])))
    elif next_job == "append":
        store.append(late_df)
    compact_signal_store(spark, str(store.root))
    assert to_multiset(store.read()) == (
        original_rows
        if next_job == "compaction"
        else original_rows + to_multiset(late_df.select(store.read().columns))
    )


def test_rejects_missing_store_and_zero_rows_per_file(spark, folder):
    with pytest.raises(FileNotFoundError):
        compact_signal_store(spark, str(folder))
    with pytest.raises(ValueError, match="0 rows"):
        compact_signal_store(spark, str(folder), file_rows=0)
