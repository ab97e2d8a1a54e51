"""Test that the signal merge shuffles once, balances its tasks and still writes few files."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from catchment.operators import day_tasks
from catchment.plans.signals import store as merging
from catchment.plans.signals.compaction import count_partition_files
from catchment.plans.signals.store import merge_signals, get_signal_store
from tests.support import to_multiset, get_file_mtimes, create_df, get_physical_plan

MONDAY = date(2020, 1, 13)
TUESDAY = date(2020, 1, 14)
WEDNESDAY = date(2020, 1, 15)


@pytest.fixture
def store(folder, monkeypatch):
    monkeypatch.setattr(day_tasks, "MIN_TASK_ROWS", 10)
    return get_signal_store(folder)


def signals(spark, rows):
    """Build a signals DataFrame with only device_id, observation_date and received_ts populated."""
    return create_df(
        spark,
        "device_signals",
        [
            (device, None, None, None, None, day, None, received_ts)
            for device, day, received_ts in rows
        ],
    )


def read_stored_signals(store):
    return to_multiset(
        store.read().select("device_id", "observation_date", "received_ts")
    )


def test_write_plan_has_one_shuffle_and_one_sort(spark, store, monkeypatch, capsys):
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def capture_plan(writer, *columns):
        plans.append(get_physical_plan(writer._df, capsys))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    merge_signals(store, signals(spark, [("a", MONDAY, 1), ("b", TUESDAY, 1)]))
    (plan,) = plans
    assert plan.count(" Exchange ") == plan.count(" Sort ") == 1


def test_looks_up_only_incoming_rows_for_existing_partitions(spark, store, monkeypatch):
    merge_signals(store, signals(spark, [("a", MONDAY, 1), ("a", None, 1)]))
    lookup_counts = []
    original_semi_join = merging.semi_join
    monkeypatch.setattr(
        merging,
        "semi_join",
        lambda *args: lookup_counts.append(args[1].count())
        or original_semi_join(*args),
    )
    merge_signals(
        store,
        signals(spark, [("a", day, 2) for day in (MONDAY, None, TUESDAY, WEDNESDAY)]),
    )
    assert lookup_counts == [2]
    assert read_stored_signals(store) == to_multiset(
        [("a", MONDAY, 1), ("a", None, 1), ("a", TUESDAY, 2), ("a", WEDNESDAY, 2)]
    )


def test_deduplication_is_null_safe_and_prefers_stored_then_earliest_row(spark, store):
    merge_signals(store, signals(spark, []))
    assert store.days() == []
    first_batch = [
        (None, None, None),
        (None, None, 7),
        (None, None, 5),
        ("", None, None),
        ("", None, None),
        ("", MONDAY, 3),
    ]
    merge_signals(store, signals(spark, first_batch))
    mtimes = get_file_mtimes(store.root)
    for batch in (
        [],
        first_batch,
        [(None, None, 1), ("", None, 1), ("", MONDAY, None)],
    ):
        merge_signals(store, signals(spark, batch))
    assert read_stored_signals(store) == to_multiset(
        [(None, None, 5), ("", None, None), ("", MONDAY, 3)]
    )
    assert get_file_mtimes(store.root) == mtimes


def test_large_partition_is_split_evenly_and_small_ones_get_one_file(spark, store):
    row_counts = {MONDAY: 20, TUESDAY: 4_000, WEDNESDAY: 20, None: 20}
    merge_signals(
        store,
        signals(
            spark,
            [
                (str(n), day, 1)
                for day, count in row_counts.items()
                for n in range(count)
            ],
        ),
    )
    assert count_partition_files(store) == {
        MONDAY: 1,
        TUESDAY: 8,
        WEDNESDAY: 1,
        None: 1,
    }
    assert (
        max(
            pq.read_metadata(str(file)).num_rows
            for file in store.folder(TUESDAY).data_entries()
        )
        < 600
    )


@pytest.mark.parametrize("hot_day", [MONDAY, None])
def test_hot_key_does_not_skew_tasks(spark, store, monkeypatch, hot_day):
    rows_per_task = Counter()

    def record_task_sizes(*args):
        assigned_df = day_tasks.deal_by_day(*args)
        rows_per_task.update(to_multiset(assigned_df.select(day_tasks.TASK)))
        return assigned_df

    monkeypatch.setattr(merging, "deal_by_day", record_task_sizes)
    unique_rows = [
        (str(n), day, 1) for day in (MONDAY, TUESDAY, None) for n in range(800)
    ]
    merge_signals(
        store,
        signals(
            spark,
            unique_rows
            + [("hot", hot_day, received_ts) for received_ts in range(600, 0, -1)],
        ),
    )
    assert read_stored_signals(store) == to_multiset(
        [*unique_rows, ("hot", hot_day, 1)]
    )
    assert max(rows_per_task.values()) < 375
