"""Tests that streaming output is independent of batch boundaries, arrival order, restarts and replays."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from catchment.session import settings
from catchment.sources import tables as input_tables
from catchment.streaming import campaigns, duckdb_sql, signals, visits
from catchment.streaming.batches import batch_writer
from catchment.streaming.campaigns import stream_campaign_pacing, stream_exposed_visits
from catchment.streaming.lists import stream_list_status_sync
from catchment.streaming.signals import (
    signal_quarantine_table,
    stream_daily_cell_metrics,
    stream_signal_ingest,
)
from catchment.streaming.visits import stream_dwell_visits, stream_first_visits
from tests.edge_tables import DAY, START_TS, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_cell_code,
    delete_last_commit,
    write_tables,
)

STREAMED_TABLES = {
    stream_signal_ingest: ["device_signals"],
    stream_daily_cell_metrics: ["device_signals"],
    stream_first_visits: ["device_signals"],
    stream_dwell_visits: ["device_signals"],
    stream_campaign_pacing: ["impressions"],
    stream_exposed_visits: ["impressions", "store_visits"],
    stream_list_status_sync: ["list_updates"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_output_matches_reference_sql_after_each_restart(spark, tmp_path, folder, job):
    tables = generate_edge_case_tables(seed=8)
    streamed_tables = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data_dir = write_tables(tmp_path, **tables)
    for run_index in range(3):
        write_tables(
            data_dir,
            **{name: rows[run_index::3] for name, rows in streamed_tables.items()},
        )
        assert_matches_sql(
            job(spark, data_dir, str(folder)),
            getattr(duckdb_sql, job.__name__.upper()),
            data_dir,
        )
        if run_index == 1:
            delete_last_commit(folder)


def signal(ts, **overrides):
    defaults = {
        "device_id": "a",
        "grid_cell_id": get_cell_code(40, -75),
        "source_type": "primary",
    }
    return (
        defaults
        | {
            "observation_ts": ts,
            "received_ts": START_TS + DAY,
            "observation_date": ts // DAY,
        }
        | overrides
    )


def test_late_signal_merges_two_existing_visits(spark, tmp_path, folder):
    def ingest_and_get_visits(*offsets):
        write_tables(
            tmp_path, device_signals=[signal(START_TS + offset) for offset in offsets]
        )
        return to_multiset(
            stream_dwell_visits(spark, str(tmp_path), str(folder)).select(
                "start_ts", "dwell_seconds"
            )
        )

    write_tables(
        tmp_path,
        target_locations=[{"location_id": 1, "status": 0, "lat": 40.0, "lon": -75.0}],
    )
    assert ingest_and_get_visits(0, 3_600, 3_700) == to_multiset(
        [(START_TS, 0), (START_TS + 3_600, 100)]
    )
    assert ingest_and_get_visits(1_800) == to_multiset([(START_TS, 3_700)])


def test_visit_extends_across_midnight(spark, tmp_path, folder):
    write_tables(
        tmp_path,
        target_locations=[{"location_id": 1, "status": 0, "lat": 40.0, "lon": -75.0}],
    )
    for offset in (-900, 900):
        data_dir = write_tables(tmp_path, device_signals=[signal(START_TS + offset)])
        result_df = stream_dwell_visits(spark, data_dir, str(folder))
    assert to_multiset(result_df.select("start_ts", "dwell_seconds")) == to_multiset(
        [(START_TS - 900, 1_800)]
    )


@pytest.mark.parametrize(
    "job", list(STREAMED_TABLES)[:-1], ids=lambda job: job.__name__
)
def test_stored_rows_read_per_batch_stay_bounded(
    spark, tmp_path, folder, monkeypatch, job
):
    rows_read = [0]
    read_parquet = DataFrameReader.parquet

    def counting_reader(reader, *paths):
        df = read_parquet(reader, *paths)
        rows_read[-1] += sum(
            pq.read_metadata(file).num_rows
            for file in df.inputFiles()
            if str(folder) in file
        )
        return df

    def counting_writer(stream, table, write):
        return batch_writer(
            stream, table, lambda *batch_args: (write(*batch_args), rows_read.append(0))
        )

    monkeypatch.setattr(DataFrameReader, "parquet", counting_reader)
    for module in (campaigns, signals, visits):
        monkeypatch.setattr(module, "batch_writer", counting_writer)
    monkeypatch.setattr(input_tables, "MAX_BATCH_BYTES", 1)
    location = {"location_id": 1, "status": 0, "lat": 40.0, "lon": -75.0}
    data_dir = write_tables(
        tmp_path,
        target_locations=[location],
        campaigns=[{"campaign_id": 1, "status": "active"}],
    )
    # Dwell visits stay open for late signals, so only that stream needs event time to advance to bound its reads.
    step = DAY if job is stream_dwell_visits else 60
    for ts in range(START_TS, START_TS + 20 * step, step):
        devices = {ts + n: f"device {ts + n}" for n in range(10)}
        write_tables(
            data_dir,
            device_signals=[
                signal(ts, device_id=device, received_ts=ts)
                for device in devices.values()
            ],
            impressions=[
                (impression_id, 1, device, "tv", None, ts, None, None)
                for impression_id, device in devices.items()
            ],
            store_visits=[(1, device, 1, ts) for device in devices.values()],
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_matches_sql(
            job(spark, data_dir, str(folder)),
            getattr(duckdb_sql, job.__name__.upper()),
            data_dir,
        )
    *rows_per_batch, _ = rows_read
    assert len(rows_per_batch) == 20
    # Ignore the largest count, since one batch in sixteen compacts the change sets.
    assert sorted(rows_per_batch)[-2] <= max(rows_per_batch[:3]) <= 30


def test_late_impression_matches_visit_across_week_boundary(spark, tmp_path, folder):
    week_end = 2_611 * 7 * DAY
    impression = {
        "impression_id": 1,
        "campaign_id": 1,
        "device_id": "a",
        "impression_ts": week_end - 1,
    }
    write_tables(tmp_path, impressions=[], store_visits=[(1, "a", None, week_end + 1)])
    assert stream_exposed_visits(spark, str(tmp_path), str(folder)).isEmpty()
    write_tables(tmp_path, impressions=[impression, impression])
    assert to_multiset(
        stream_exposed_visits(spark, str(tmp_path), str(folder))
    ) == to_multiset([(1, None, week_end + 1, 1, "a", 2)])


def test_ingest_quarantines_each_invalid_row_once_with_reject_reason(
    spark, tmp_path, folder
):
    rows_by_reason = {
        "no device": signal(START_TS, device_id=""),
        "invalid cell": signal(START_TS, grid_cell_id=None),
        "no time or date": signal(START_TS, observation_date=None),
        "received before observed": signal(START_TS + DAY + 1),
        "too late": signal(START_TS - 6 * DAY - 1),
    }
    data_dir = write_tables(
        tmp_path, device_signals=[*rows_by_reason.values(), signal(START_TS - 6 * DAY)]
    )
    stream_signal_ingest(spark, data_dir, str(folder))
    delete_last_commit(folder)
    assert stream_signal_ingest(spark, data_dir, str(folder)).count() == 1
    assert to_multiset(
        signal_quarantine_table(folder).read().select("reject_reason")
    ) == to_multiset(zip(rows_by_reason))
