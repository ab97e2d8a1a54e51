"""Test that reprocessing updates only the cells and load dates of stale and unmapped lists."""

from datetime import date

import pytest

from catchment.plans.locations.cell_map import cell_map_refresh, get_cell_map_table
from catchment.plans.locations.lists import add_process_step_column, get_list_table
from catchment.plans.locations.reprocessing import list_reprocessing
from catchment.sources.days import today
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable
from tests.support import to_multiset, get_file_mtimes, write_tables

LOADED = date(2020, 1, 1)
EDITED = date(2020, 1, 2)
RUN_DATE = date(2020, 2, 10)
STALE, UNMAPPED, MOVED, EMPTY = 1, 2, 3, 4


def make_point(location_id, list_id, lat, mapped_lat):
    positions = {"lat": lat, "lon": 10.0, "mapped_lat": mapped_lat, "mapped_lon": 10.0}
    return positions | {"location_id": location_id, "list_id": list_id}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        location_lists=[
            (list_id, None, "OK", LOADED, EDITED)
            for list_id in (STALE, UNMAPPED, MOVED, EMPTY)
        ],
        list_updates=[(STALE, "snapshot", None, None, EDITED, None)] * 2,
        target_locations=[
            make_point(11, STALE, 41.0, 40.0),
            make_point(12, STALE, None, 40.0),
            make_point(21, UNMAPPED, 40.0, None),
            make_point(31, MOVED, 41.0, 40.0),
        ],
    )


def read_mapped_positions(map_dir):
    return dict(
        get_cell_map_table(map_dir)
        .read()
        .select("point_id", "lat")
        .distinct()
        .collect()
    )


def test_updates_only_stale_and_unmapped_lists_and_rerun_writes_nothing(
    spark, data_dir, folder
):
    report_df = list_reprocessing(spark, data_dir, RUN_DATE, str(folder)).drop(
        "cells_before", "cells_after"
    )
    reprocessed_rows = [(STALE, True, RUN_DATE, 0, 1), (UNMAPPED, True, RUN_DATE, 1, 0)]
    assert to_multiset(report_df) == to_multiset(
        [*reprocessed_rows, (MOVED, False, LOADED, 0, 0), (EMPTY, False, LOADED, 0, 0)]
    )
    assert read_mapped_positions(folder) == {11: 41.0, 21: 40.0, 31: 40.0}

    mtimes = get_file_mtimes(folder)
    list_reprocessing(spark, data_dir, RUN_DATE, str(folder))
    assert get_file_mtimes(folder) == mtimes


def test_load_dates_are_unchanged_when_cell_map_upsert_fails(
    spark, data_dir, folder, monkeypatch
):
    original_upsert = VersionedTable.upsert

    def fail_cell_map_upsert(table, df, **kwargs):
        if table.folder.name == "grid_cell_map":
            raise OSError("the disk is full")
        original_upsert(table, df, **kwargs)

    monkeypatch.setattr(VersionedTable, "upsert", fail_cell_map_upsert)
    with pytest.raises(OSError, match="full"):
        list_reprocessing(spark, data_dir, RUN_DATE, str(folder))
    assert {row.load_date for row in get_list_table(folder).read().collect()} == {
        LOADED
    }


def test_reuses_existing_tables_and_defaults_run_date_to_today(spark, data_dir, folder):
    map_dir = folder / "maps"
    list_table = get_list_table(folder)
    cell_map_refresh(spark, data_dir, str(map_dir))
    list_table.start_from(Tables(spark, data_dir)["location_lists"])
    add_process_step_column(list_table)
    report_df = list_reprocessing(
        spark, data_dir, output_dir=str(folder), map_dir=str(map_dir)
    )
    assert to_multiset(
        report_df.filter("reprocessed").select("list_id", "load_date")
    ) == to_multiset([(STALE, today())])
    assert read_mapped_positions(map_dir) == {11: 41.0, 21: 40.0, 31: 41.0}
    assert "process_step" in list_table.read().columns
