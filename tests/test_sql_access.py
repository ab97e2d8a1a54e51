"""Test SQL access to stored job outputs and the parcel lookup table function."""

from datetime import date

import pytest

from catchment.plans.audiences.purge import suppression_purge
from catchment.plans.campaigns.performance import monthly_performance_report
from catchment.plans.exchange.exports import export_chunks, export_headerless
from catchment.plans.exchange.stored_queries import (
    query_stored_results,
    reported_campaigns,
)
from catchment.plans.households.parcel_sql import (
    parcel_traffic_in_sql,
    register_parcel_lookup,
)
from catchment.plans.locations.lists import (
    add_process_step_column,
    list_status_sync,
    get_list_table,
)
from catchment.session import settings
from catchment.sources.catalog import read_stored_tables
from catchment.sources.parquet import replace_table
from catchment.sources.paths import OUTGOING_FOLDER
from catchment.sources.tables import Tables
from tests.support import (
    approx_if_float,
    to_multiset,
    get_cell_code,
    get_file_mtimes,
    create_df,
    haversine_metres,
    get_physical_plan,
    write_tables,
)

NOVEMBER = date(2019, 11, 30)
DECEMBER = date(2019, 12, 31)
JANUARY = date(2020, 1, 31)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        location_lists=[{"list_id": 7, "status": "NEW"}],
        list_updates=[],
        campaigns=[
            (1, "early", "active", DECEMBER, None, 7),
            (2, "late", "active", JANUARY, None, 8),
        ],
        impressions=[{"impression_id": 1, "campaign_id": 1, "device_id": "a"}],
        store_visits=[],
        device_signals=[],
        audience_feeds=[],
    )


def test_new_session_sees_updates_appends_and_added_columns(spark, data_dir, folder):
    list_status_sync(spark, data_dir, str(folder))
    monthly_performance_report(spark, data_dir, DECEMBER, str(folder))
    new_session = spark.newSession()
    assert to_multiset(
        reported_campaigns(new_session, str(folder), data_dir)
    ) == to_multiset([(1, 1, DECEMBER, 1, 7, "NEW")])

    list_update = {"list_id": 7, "origin": "feed", "status": "OK"}
    impression = {"impression_id": 2, "campaign_id": 1}
    write_tables(data_dir, list_updates=[list_update], impressions=[impression])
    list_status_sync(spark, data_dir, str(folder))
    monthly_performance_report(spark, data_dir, JANUARY, str(folder))
    add_process_step_column(get_list_table(folder))
    mtimes = get_file_mtimes(folder)
    expected = [(1, 2, DECEMBER, 2, 7, "OK"), (2, 1, JANUARY, None, 8, None)]
    assert to_multiset(
        reported_campaigns(new_session, str(folder), data_dir)
    ) == to_multiset(expected)
    assert to_multiset(
        query_stored_results(
            new_session, "SELECT process_step FROM location_lists", str(folder)
        )
    ) == to_multiset([(None,)])
    assert get_file_mtimes(folder) == mtimes


def test_empty_report_table_preserves_schema(spark, data_dir, folder):
    list_status_sync(spark, data_dir, str(folder))
    monthly_performance_report(spark, data_dir, NOVEMBER, str(folder))
    assert reported_campaigns(spark.newSession(), str(folder), data_dir).isEmpty()


def test_discovers_nested_hyphenated_and_partially_replaced_tables(
    spark, data_dir, folder
):
    suppression_purge(spark, data_dir, str(folder))
    replace_table(spark.range(3), folder / "counts-2020")
    (folder / "counts-2020").move_to(folder / OUTGOING_FOLDER / "counts-2020")
    export_headerless(spark, "SELECT 1", str(folder / "outbox"))
    purged_table_counts = {
        "purged_device_signals": 0,
        "purged_impressions": 1,
        "purged_store_visits": 0,
        "purged_purge_audit": 3,
    }
    assert {
        name: df.count() for name, df in read_stored_tables(folder).items()
    } == purged_table_counts | {"counts_2020": 3}


@pytest.mark.parametrize("export", [export_chunks, export_headerless])
def test_exports_can_query_stored_tables(spark, data_dir, folder, export):
    list_status_sync(spark, data_dir, str(folder))
    query = "SELECT list_id, status FROM location_lists"
    target_dir = str(folder / "outbox")
    assert to_multiset(
        export(spark.newSession(), query, target_dir, stored_dir=str(folder))
    ) == to_multiset([(7, "NEW")])


@pytest.mark.parametrize(
    ("radius_m", "nearest_only"), [(100, True), (100, False), (40.5, False), (5, True)]
)
def test_parcel_lookup_finds_all_matches_at_poles_and_antimeridian(
    spark, capsys, radius_m, nearest_only
):
    centres = [
        (40.00005, -75.00005),
        (0.00005, 179.99995),
        (78.00005, -179.99995),
        (89.99995, 0.00005),
    ]
    offsets = [
        (-0.0002, 0.0002),
        (-0.0002, 0.0002),
        (-0.0005, -0.0005),
        (0, 0.003),
        (-0.0004, 170),
        (-0.002, 0),
    ]
    positions = [
        (lat + north, (lon + east + 180) % 360 - 180)
        for lat, lon in centres
        for north, east in offsets
    ]
    parcels = [(index % 5, None, *position) for index, position in enumerate(positions)]
    expected = {}
    for centre in centres:
        candidates = sorted(
            (haversine_metres(*centre, lat, lon), parcel_id)
            for parcel_id, _, lat, lon in parcels
        )
        for distance, parcel_id in candidates[: 1 if nearest_only else None]:
            if distance <= radius_m:
                expected.setdefault(
                    (get_cell_code(*centre), parcel_id), approx_if_float(distance)
                )

    register_parcel_lookup(
        "parcels_of", create_df(spark, "parcels", parcels), radius_m, nearest_only
    )
    codes = [*(get_cell_code(*centre) for centre in centres), None, -1, 2**63 - 1]
    cells_df = create_df(spark, "code bigint", [(code,) for code in codes * 2])
    result_df = spark.sql(
        "SELECT code, parcel_id, distance_m FROM {cells}, LATERAL parcels_of(code)",
        cells=cells_df,
    )
    rows = result_df.collect()
    assert {
        (code, parcel_id): distance for code, parcel_id, distance in rows
    } == expected
    assert len(rows) == 2 * len(expected)
    plan = get_physical_plan(result_df, capsys)
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan


@pytest.mark.parametrize("nearest_only", [True, False])
def test_parcel_lookup_shuffles_matches_once(spark, edge_dir, capsys, nearest_only):
    tables = Tables(spark, edge_dir)
    register_parcel_lookup("parcels_of", tables["parcels"], nearest_only=nearest_only)
    cells_df = tables["device_signals"].selectExpr("grid_cell_id AS code")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            spark.sql(
                "SELECT * FROM {cells}, LATERAL parcels_of(code)", cells=cells_df
            ),
            capsys,
        )
    assert plan.count("SortMergeJoin") == 2
    # One shuffle each for the distinct cells, the distinct positions, and both sides of the two joins.
    assert plan.count("Exchange") == 6


@pytest.mark.parametrize("nearest_only", [True, False])
def test_parcel_lookup_supports_literals_expressions_and_outer_joins(
    spark, nearest_only
):
    register_parcel_lookup(
        "parcels_of",
        create_df(spark, "parcels", [(1, None, 40.0, -75.0)]),
        nearest_only=nearest_only,
    )
    parcel_cell = get_cell_code(40, -75)
    assert to_multiset(
        spark.sql(f"SELECT parcel_id FROM parcels_of({parcel_cell})")
    ) == to_multiset([(1,)])
    assert spark.sql("SELECT * FROM parcels_of(NULL)").isEmpty()
    cells_df = create_df(
        spark, "cell bigint", [(parcel_cell,), (parcel_cell,), (5,), (None,)]
    )
    result_df = spark.sql(
        "SELECT cell, parcel_id FROM {cells} LEFT JOIN LATERAL parcels_of(cell + 1)",
        cells=cells_df,
    )
    assert to_multiset(result_df) == to_multiset(
        [(parcel_cell, 1), (parcel_cell, 1), (5, None), (None, None)]
    )


def test_parcel_traffic_handles_ties_duplicates_and_nulls(spark, tmp_path):
    centre = (40.00005, -75.00005)
    near = (40.0002, -75.0)
    far = (40.0006, -75.0)
    parcels = [
        (2, 1, *near),
        (2, 2, *near),
        (2, 1, *far),
        (3, 3, *near),
        (1, 4, *far),
        (4, 5, None, None),
    ]
    observations = [
        (device, get_cell_code(*centre)) for device in ("a", "a", "", None)
    ] + [("b", None), ("b", -1)]
    signals = [
        {"device_id": device, "grid_cell_id": cell, "source_type": "primary"}
        for device, cell in observations
    ]
    traffic_df = parcel_traffic_in_sql(
        spark, write_tables(tmp_path, parcels=parcels, device_signals=signals)
    )
    expected = [
        (1, 4, 0, 0, None),
        (2, 4, 4, 2, approx_if_float(haversine_metres(*centre, *near))),
        (3, 4, 0, 0, None),
    ]
    assert sorted(map(tuple, traffic_df.collect())) == expected
