"""Test persisted job outputs, idempotent reruns and recovery from interrupted runs."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from catchment.plans.audiences import purge
from catchment.plans.campaigns.performance import monthly_performance_report
from catchment.plans.households import graph
from catchment.plans.households.duckdb_sql import HOUSEHOLD_ID_MERGE, NEW_HOUSEHOLDS
from catchment.plans.locations.cell_map import (
    build_cell_map,
    cell_map_refresh,
    get_current_points,
    grid_cell_map_rebuild,
)
from catchment.plans.locations.duckdb_sql import GRID_CELL_MAP_REBUILD, SYNCED_LISTS
from catchment.plans.locations.lists import (
    list_status_sync,
    get_list_table,
    location_list_maintenance,
    unmapped_lists,
)
from catchment.plans.signals.daily import (
    daily_cell_backfill,
    daily_cell_metrics,
    write_raw_partitions,
    run_day,
    run_days,
)
from catchment.plans.signals.store import (
    external_observation_table,
    late_signal_merge,
    merge_signals,
    get_signal_store,
)
from catchment.plans.visits.delivery import campaign_audience, campaign_delivery
from catchment.plans.visits.duckdb_sql import CAMPAIGN_AUDIENCE
from catchment.plans.visits.matching import Flight
from catchment.sources.days import days_between, today
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable
from tests.edge_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_file_mtimes,
    create_df,
    uncommitted_task_folder,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = days_between(
    date(2020, 1, 13), date(2020, 1, 16)
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), **generate_edge_case_tables(seed=9)
    )


def stored(path):
    return path.spark.read.parquet(str(path))


def make_signal_rows(*rows):
    """Build signal rows in cell 1 from (device_id, observation_date, received_ts) tuples."""
    return [
        (device, 1, 5, None, None, day, None, received_ts)
        for device, day, received_ts in rows
    ]


def signals(spark, *rows):
    return create_df(spark, "device_signals", make_signal_rows(*rows))


def test_delivery_overwrites_audience_and_sorts_report(spark, data_dir, folder):
    campaign_audience(spark, data_dir, Flight((1528,), MONDAY, THURSDAY), str(folder))
    report = campaign_delivery(spark, data_dir, output_dir=str(folder)).collect()
    assert_matches_sql(
        stored(folder / "campaign_audience"), CAMPAIGN_AUDIENCE, data_dir
    )
    sort_keys = [[(name is None, name) for name in row[:2]] for row in report]
    assert sort_keys == sorted(sort_keys)


def test_performance_report_is_idempotent_per_report_date(spark, data_dir, folder):
    for run_date in (MONDAY, TUESDAY, TUESDAY):
        campaign_count = monthly_performance_report(
            spark, data_dir, run_date, str(folder)
        ).count()
    table_path = folder / "monthly_performance"
    assert to_multiset(
        stored(table_path).groupBy("report_date").count()
    ) == to_multiset([(MONDAY, campaign_count), (TUESDAY, campaign_count)])
    assert monthly_performance_report(spark, data_dir).first().report_date == today()


def test_backfill_skips_complete_partitions_and_recomputes_incomplete_ones(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "metrics"
    signals_df = signals(spark, ("a", MONDAY, 0), ("a", TUESDAY, 0), ("b", TUESDAY, 0))
    write_raw_partitions(signals_df, [MONDAY, TUESDAY, WEDNESDAY], str(raw_dir))
    (raw_dir / f"dt={WEDNESDAY}").mkdir()
    assert to_multiset(
        run_day(spark, MONDAY, str(raw_dir), str(output_dir))
    ) == to_multiset([(1, 1, 1, 5, 5)])
    monday_mtimes = get_file_mtimes(output_dir / f"dt={MONDAY}")

    # Simulate corrupt files: partial output from an interrupted run, and input that only an unnecessary read would hit.
    (output_dir / f"dt={TUESDAY}").mkdir()
    (output_dir / f"dt={TUESDAY}" / "part-0.parquet").write_text("half a file")
    (raw_dir / f"dt={MONDAY}" / "part-9.parquet").write_text("not Parquet")
    metrics_df = run_days(spark, MONDAY, WEDNESDAY, str(raw_dir), str(output_dir))
    assert to_multiset(metrics_df) == to_multiset(
        [(MONDAY, 1, 1, 1, 5, 5), (TUESDAY, 1, 2, 2, 5, 5)]
    )
    assert get_file_mtimes(output_dir / f"dt={MONDAY}") == monday_mtimes

    with pytest.raises(FileNotFoundError):
        run_day(spark, THURSDAY, str(raw_dir), str(output_dir))
    complete_partitions = sorted(
        marker.parent.name for marker in output_dir.glob("dt=*/_SUCCESS")
    )
    assert complete_partitions == [f"dt={day}" for day in (MONDAY, TUESDAY)]


def test_empty_day_is_reprocessed_once_its_signals_arrive(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path, device_signals=make_signal_rows(("a", MONDAY, 0)))
    assert daily_cell_metrics(spark, data_dir, TUESDAY, str(folder)).isEmpty()
    assert (
        daily_cell_backfill(spark, data_dir, MONDAY, WEDNESDAY, str(folder)).count()
        == 1
    )

    write_tables(
        data_dir,
        device_signals=make_signal_rows(
            ("a", TUESDAY, 0), ("b", TUESDAY, 0), ("a", WEDNESDAY, 0)
        ),
    )
    assert to_multiset(
        daily_cell_metrics(spark, data_dir, TUESDAY, str(folder))
    ) == to_multiset([(1, 2, 2, 5, 5)])
    assert (
        daily_cell_backfill(spark, data_dir, MONDAY, WEDNESDAY, str(folder)).count()
        == 3
    )
    assert [table.name for table in folder.children()] == ["daily_cell_metrics"]

    write_raw_partitions(
        signals(spark, ("c", THURSDAY, 0)), [THURSDAY], str(tmp_path / "raw")
    )
    assert (
        daily_cell_metrics(
            spark, data_dir, THURSDAY, str(folder), input_path=str(tmp_path / "raw")
        ).count()
        == 1
    )


def test_late_signal_merge_reports_rows_added_per_run(spark, tmp_path, folder):
    def run_merge(*rows):
        return to_multiset(
            late_signal_merge(
                spark,
                write_tables(tmp_path, device_signals=make_signal_rows(*rows)),
                10,
                str(folder),
            )
        )

    assert run_merge(
        ("a", MONDAY, 9), ("a", MONDAY, 11), ("b", MONDAY, 10)
    ) == to_multiset([(MONDAY, 1, 1, 2)])
    assert run_merge() == to_multiset([(MONDAY, 2, 0, 2)])
    assert run_merge(("c", MONDAY, 1), ("c", None, 12)) == to_multiset(
        [(MONDAY, 2, 1, 3), (None, 0, 1, 1)]
    )


def test_merge_writes_only_partitions_with_new_signals(spark, folder):
    store = get_signal_store(folder)
    merge_signals(
        store, signals(spark, ("a", MONDAY, 1), ("a", TUESDAY, 1), ("a", None, 1))
    )
    monday_mtimes = get_file_mtimes(store.folder(MONDAY))
    incoming_df = signals(
        spark,
        ("a", MONDAY, 2),
        ("b", TUESDAY, 2),
        ("b", TUESDAY, 3),
        ("a", None, 2),
        (None, None, 2),
    )
    for _ in range(2):
        merge_signals(store, incoming_df)
        assert to_multiset(
            store.read().select("device_id", "observation_date", "received_ts")
        ) == to_multiset(
            [
                ("a", MONDAY, 1),
                ("a", TUESDAY, 1),
                ("a", None, 1),
                ("b", TUESDAY, 2),
                (None, None, 2),
            ]
        )
    assert get_file_mtimes(store.folder(MONDAY)) == monday_mtimes


def test_uncommitted_files_from_killed_merge_add_no_duplicates(spark, folder):
    store = get_signal_store(folder)
    incoming_df = signals(spark, ("a", MONDAY, 1))
    incoming_df.write.partitionBy("observation_date").parquet(
        uncommitted_task_folder(store.root)
    )
    merge_signals(store, incoming_df)
    assert store.read().count() == 1


def test_external_table_never_modifies_data_files(spark, data_dir, sample_dir):
    mtimes = get_file_mtimes(data_dir)
    rows = to_multiset(external_observation_table(spark, data_dir, "observations"))
    assert (
        to_multiset(external_observation_table(spark, data_dir, "observations")) == rows
    )
    assert spark.catalog.getTable("observations").tableType == "EXTERNAL"
    with pytest.raises(ValueError, match="already exists"):
        external_observation_table(spark, sample_dir, "observations")
    spark.sql("DROP TABLE observations")
    assert get_file_mtimes(data_dir) == mtimes


def test_status_sync_rerun_applies_only_new_messages(spark, tmp_path, folder):
    def sync_and_get_changes():
        return to_multiset(
            list_status_sync(spark, data_dir, str(folder))
            .filter("changed")
            .select("list_id", "status")
        )

    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    assert sync_and_get_changes()
    mtimes = get_file_mtimes(folder)
    assert not sync_and_get_changes()
    assert get_file_mtimes(folder) == mtimes
    write_tables(data_dir, list_updates=[(3, "feed", "RETIRED", None, None, 2**62)])
    assert sync_and_get_changes() == to_multiset([(3, "RETIRED")])
    lists_sql = f"SELECT * EXCLUDE (previous_status, status_ts) FROM ({SYNCED_LISTS})"
    assert_matches_sql(get_list_table(folder).read(), lists_sql, data_dir)


def test_list_maintenance_writes_reports_and_is_idempotent(spark, data_dir, folder):
    grid_cell_map_rebuild(spark, data_dir, list_id=5627, output_dir=str(folder))
    first_run_rows = to_multiset(
        location_list_maintenance(spark, data_dir, output_dir=str(folder))
    )
    rerun_df = location_list_maintenance(spark, data_dir, output_dir=str(folder))
    assert to_multiset(rerun_df) == first_run_rows
    assert_matches_sql(
        stored(folder / "grid_cell_map_rebuild"), GRID_CELL_MAP_REBUILD, data_dir
    )
    for issue_type in ("stale", "unmapped"):
        reported_ids = to_multiset(
            stored(folder / f"{issue_type}_lists").select("list_id").distinct()
        )
        assert reported_ids
        assert reported_ids == to_multiset(
            rerun_df.filter(f"is_{issue_type}").select("list_id")
        )


def test_cell_map_refresh_matches_full_rebuild(spark, data_dir, folder):
    changes_df = cell_map_refresh(spark, data_dir, str(folder))
    assert to_multiset(changes_df.select("change_type").distinct()) == to_multiset(
        zip(["insert", "update", "delete"])
    )
    columns = ["point_id", "grid_cell_id", "distance_m"]
    expected_df = build_cell_map(
        get_current_points(Tables(spark, data_dir)["target_locations"])
    ).select(columns)
    assert to_multiset(
        VersionedTable(folder / "grid_cell_map", columns[:2]).read().select(columns)
    ) == to_multiset(expected_df)
    assert cell_map_refresh(spark, data_dir, str(folder)).isEmpty()


def test_cell_map_refresh_resolves_unmapped_list(spark, tmp_path, folder):
    point = {"location_id": 1, "list_id": 7, "lat": 40.0, "lon": -75.0}
    data_dir = write_tables(
        tmp_path,
        target_locations=[point],
        location_lists=[{"list_id": 7}],
        list_updates=[],
    )
    assert unmapped_lists(spark, data_dir).count() == 1
    cell_map_refresh(spark, data_dir, str(folder))
    assert unmapped_lists(spark, data_dir, map_dir=str(folder)).isEmpty()
    assert (
        not location_list_maintenance(spark, data_dir, output_dir=str(folder))
        .first()
        .is_unmapped
    )


def test_household_graph_build_writes_once_and_rejects_reruns(spark, data_dir, folder):
    graph.household_graph_build(spark, data_dir, str(folder))
    assert_matches_sql(stored(folder / "new_households"), NEW_HOUSEHOLDS, data_dir)
    tables = Tables(spark, data_dir)
    records_df = VersionedTable(folder / "household_records", ["record_id"]).read()
    enriched_cols = ["postal_code_ext", "household_id", "parcel_id"]
    assert to_multiset(records_df.drop(*enriched_cols)) == to_multiset(
        tables["household_records"].drop(*enriched_cols)
    )
    rematched_df = graph.match_parcels(
        graph.match_households(records_df, tables["household_links"]), tables["parcels"]
    )
    assert to_multiset(rematched_df.drop("id_origin")) == to_multiset(records_df)

    mtimes = get_file_mtimes(folder)
    for job in (graph.household_graph_build, graph.new_households):
        with pytest.raises(FileExistsError):
            job(spark, data_dir, str(folder))
    assert get_file_mtimes(folder) == mtimes


@pytest.mark.parametrize(
    "job", [graph.household_graph_build, graph.new_households, graph.household_id_merge]
)
def test_id_assignment_fails_without_existing_max_id(spark, tmp_path, job):
    links = [("key", None, "primary"), ("key", 5, "other")]
    data_dir = write_tables(
        tmp_path,
        household_links=links,
        household_records=[{"record_id": 1}],
        parcels=[],
    )
    with pytest.raises(ValueError, match="no household id"):
        job(spark, data_dir)


def test_household_id_merge_is_idempotent(spark, data_dir, folder):
    links_sql = f"""
        SELECT * FROM household_links WHERE link_source = 'supplementary'
        UNION ALL SELECT postal_code_ext, household_id, 'supplementary' FROM ({NEW_HOUSEHOLDS})"""
    ids_sql = f"SELECT record_id, household_id FROM ({HOUSEHOLD_ID_MERGE})"
    for _ in range(2):
        records_df = graph.household_id_merge(spark, data_dir, str(folder))
        assert_matches_sql(records_df.drop("id_origin"), ids_sql, data_dir)
        table = VersionedTable(
            folder / "supplementary_links", ["postal_code_ext", "household_id"]
        )
        assert_matches_sql(table.read(), links_sql, data_dir)
    assert records_df.filter("id_origin = 'new'").isEmpty()


def test_purge_rerun_removes_no_rows(spark, data_dir, folder):
    mtimes = get_file_mtimes(data_dir)
    first_run_rows = purge.suppression_purge(spark, data_dir, str(folder)).collect()
    rerun_df = purge.suppression_purge(
        spark, data_dir, str(folder), copies_dir=str(folder / "purged")
    )
    assert all(row.rows_removed > 0 for row in first_run_rows)
    assert to_multiset(rerun_df) == to_multiset(
        (row.table_name, row.rows_after, 0, row.rows_after, 0) for row in first_run_rows
    )
    assert get_file_mtimes(data_dir) == mtimes


def test_purge_fails_until_no_output_file_contains_device(spark, tmp_path, folder):
    def opt_out(device):
        write_tables(
            data_dir, audience_feeds=[{"device_id": device, "feed": "suppression"}]
        )
        purge.suppression_purge(spark, data_dir, str(folder))

    def read_stored_devices():
        files = [
            file for file in get_file_mtimes(folder) if file.name.endswith(".parquet")
        ]
        return {
            row.get("device_id")
            for file in files
            for row in pq.read_table(file).to_pylist()
        } - {None}

    data_dir = write_tables(
        tmp_path / "given",
        **dict.fromkeys(purge.DEVICE_TABLES, [{"device_id": d} for d in "abc"]),
    )
    input_mtimes = get_file_mtimes(data_dir)
    opt_out("a")
    assert read_stored_devices() == {"b", "c"}
    for _ in range(2):
        with pytest.raises(purge.ErasurePendingError) as exc_info:
            opt_out("b")
    (outdated_dir,) = [
        Path(name.removeprefix("file:")) for name in exc_info.value.folders
    ]
    assert outdated_dir.is_relative_to(tmp_path)
    shutil.rmtree(outdated_dir)
    opt_out("b")
    assert read_stored_devices() == {"c"}
    assert input_mtimes.items() <= get_file_mtimes(data_dir).items()


def test_incomplete_purge_is_not_published(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(purge, "without_opt_outs", lambda df, feeds_df: df)
    with pytest.raises(purge.IncompletePurgeError):
        purge.suppression_purge(spark, data_dir, str(folder))
    assert not list(Path(str(folder)).iterdir())
