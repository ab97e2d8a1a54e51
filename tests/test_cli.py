"""Tests for running jobs from the command line with typed options."""

from datetime import date

import pytest

from catchment.cli import build_parser, main
from catchment.plans.visits.matching import Flight
from catchment.sources.days import today
from tests.support import to_multiset, get_cell_code, read_gzip_text, write_tables


def test_options_are_parsed_as_job_parameter_types():
    parse_args = build_parser().parse_args
    flight = parse_args(
        ["first_visits", "--data-dir", "d", "--flight", "7,8:2020-03-01:2020-03-31"]
    ).flight
    assert flight == Flight((7, 8), date(2020, 3, 1), date(2020, 3, 31))
    assert (
        parse_args(
            ["weekly_segment_validation", "--data-dir", "d", "--week-start", "today"]
        ).week_start
        == today()
    )
    assert (
        parse_args(
            ["nearest_rival_location", "--data-dir", "d", "--radius-m", "250"]
        ).radius_m
        == 250.0
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["export_chunks", "--query", "SELECT 1"],
        ["daily_cell_metrics", "--data-dir", "d"],
        ["export_headerless", "--target", "somewhere"],
        [
            "weekly_segment_validation",
            "--data-dir",
            "d",
            "--week-start",
            "2020-01-13' OR true --",
        ],
    ],
)
def test_rejects_missing_and_malformed_options(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)


def test_save_option_writes_result_as_parquet(spark, sample_dir, folder):
    main(
        [
            "weekly_segment_validation",
            "--data-dir",
            sample_dir,
            "--week-start",
            "1999-01-04",
            "--save",
            str(folder),
        ]
    )
    assert to_multiset(spark.read.parquet(str(folder))) == to_multiset(
        [(0, 0, 0, 0, "Records: 0; seg_a: 0; seg_b: 0; seg_c: 0")]
    )


def test_export_query_can_use_registered_views_and_functions(sample_dir, folder):
    query = "SELECT count(*) > 0 AS has_rows, normalize_address('1 elm st.') AS address FROM campaigns"
    main(
        [
            "export_headerless",
            "--views",
            sample_dir,
            "--query",
            query,
            "--target",
            str(folder),
        ]
    )
    assert [read_gzip_text(part) for part in folder.children("part-")] == [
        "true\t1 ELM ST\n"
    ]


def test_delivery_date_defaults_to_today(spark, sample_dir, folder):
    for job in ("audience_export_csv", "monthly_performance_report"):
        main([job, "--data-dir", sample_dir, "--output-dir", str(folder)])
    assert (folder / f"exports/{today()}/audience_export.csv.gz").exists()
    assert (folder / f"monthly_performance/report_date={today()}").is_complete()


def test_query_can_reference_stored_tables_and_parcel_lookup(spark, tmp_path, folder):
    signal = {
        "device_id": "a",
        "grid_cell_id": get_cell_code(40, -75),
        "observation_date": date(2020, 1, 15),
    }
    data_dir = write_tables(
        tmp_path,
        location_lists=[{"list_id": 1, "status": "NEW"}],
        list_updates=[],
        device_signals=[signal],
        parcels=[(7, None, 40.0, -75.0)],
        audience_feeds=[],
    )
    for job in (
        "list_status_sync",
        "daily_cell_metrics",
        "audience_export_csv",
        "list_status_sync",
    ):
        main([job, "--data-dir", data_dir, "--output-dir", str(folder)])
        write_tables(
            data_dir, list_updates=[{"list_id": 1, "origin": "feed", "status": "OK"}]
        )
    query = """
        SELECT (SELECT status FROM location_lists) AS status, unique_devices, parcel_id
        FROM daily_cell_metrics JOIN cell_parcels USING (grid_cell_id)"""
    options = [
        "--views",
        data_dir,
        "--stored",
        str(folder),
        "--target",
        str(folder / "answer"),
    ]
    main(["export_headerless", "--query", query, *options])
    assert [read_gzip_text(part) for part in (folder / "answer").children("part-")] == [
        "OK\t1\t7\n"
    ]
