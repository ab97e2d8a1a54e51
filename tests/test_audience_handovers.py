"""Tests for audience deliveries to customers and ad platforms, using hand-computed expected results."""

import math
from datetime import date

import pytest

from catchment.plans.audiences.handover import (
    get_best_scores,
    campaign_audience_handover,
)
from catchment.plans.audiences.onboarding import mailing_list_onboarding
from catchment.plans.visits.matching import Flight
from catchment.sources.days import today
from tests.support import (
    to_multiset,
    get_cell_code,
    create_df,
    read_gzip_text,
    write_tables,
)

DAY = date(2020, 1, 15)
EXPORT_DAY = date(2020, 2, 5)
NOON = 12 * 3600


def weekly(device_id, segment, region, score, export_date=EXPORT_DAY):
    return device_id, "weekly", segment, region, score, None, export_date


def signal(device_id, lat, ts=0):
    base_fields = {"grid_cell_id": get_cell_code(lat, -75), "source_type": "primary"}
    return base_fields | {
        "device_id": device_id,
        "observation_ts": ts,
        "observation_date": DAY,
    }


def shop(location_id, list_id, lat):
    name_fields = {"location_name": f"shop {list_id}", "region_name": "east"}
    return name_fields | {
        "location_id": location_id,
        "list_id": list_id,
        "status": 0,
        "lat": lat,
        "lon": -75.0,
    }


@pytest.fixture
def campaign_dir(tmp_path):
    observations = [
        ("both", 40),
        ("both", 41),
        ("both", 42),
        ("one", 42),
        ("quiet", 40),
        ("", 40),
        ("elsewhere", 43),
    ]
    return write_tables(
        tmp_path,
        target_locations=[
            shop(1, 7, 40.0),
            shop(2, 7, 41.0),
            shop(3, 8, 42.0),
            shop(4, 9, 43.0),
        ],
        device_signals=[signal(*observation) for observation in observations * 2],
        audience_feeds=[
            weekly("both", "a", "north, far", 0.9),
            weekly("both", "a", "east", 0.5),
            weekly("both", "b", None, 0.25),
            weekly("one", "a", "east", 0.7, export_date=DAY),
            weekly("bought", None, "east", 0.7),
            weekly("stranger", "a", "east", 0.7),
            {"device_id": "bought", "feed": "lookalike"},
            {"device_id": "one", "feed": "ip_matched"},
            {"device_id": "quiet", "feed": "suppression"},
        ],
    )


def test_handover_writes_report_audience_and_csv_export(spark, campaign_dir, folder):
    audience_df = campaign_audience_handover(
        spark, campaign_dir, Flight((7, 8, 7), DAY, DAY), EXPORT_DAY, str(folder)
    )
    scored_rows = [("both", "a", "north, far", 0.9, 2), ("both", "b", None, 0.25, 2)]
    assert to_multiset(audience_df) == to_multiset(
        [*scored_rows, ("one", None, None, None, 1), ("bought", None, None, None, 0)]
    )

    report_df = spark.read.parquet(str(folder / "handover_report")).drop(
        "first_visit", "last_visit"
    )
    shop_rows = [("east", "SHOP 7", 3, 4), ("east", "SHOP 8", 2, 2)]
    assert to_multiset(report_df) == to_multiset(
        [*shop_rows, ("east", None, 4, 6), (None, None, 4, 6)]
    )

    header, *lines = read_gzip_text(
        folder / "handovers/2020-02-05/audience_export.csv.gz"
    ).splitlines()
    assert header == "device_id,segment,region,score"
    expected = [
        'both,a,"north, far",0.9',
        "both,b,NULL,0.25",
        "bought,NULL,NULL,NULL",
        "one,NULL,NULL,NULL",
    ]
    assert sorted(lines) == expected


def test_second_handover_overwrites_audience_and_same_day_export(
    spark, campaign_dir, folder
):
    for list_ids in ((7, 8), (9,)):
        campaign_audience_handover(
            spark, campaign_dir, Flight(list_ids, DAY, DAY), output_dir=str(folder)
        )
    expected_device_ids = ["bought", "elsewhere", "one"]
    assert (
        sorted(
            row.device_id
            for row in spark.read.parquet(str(folder / "scored_audience")).collect()
        )
        == expected_device_ids
    )
    (export_file,) = (folder / f"handovers/{today()}").data_entries()
    assert (
        sorted(
            line.split(",")[0] for line in read_gzip_text(export_file).splitlines()[1:]
        )
        == expected_device_ids
    )


def test_best_score_ranks_nan_first_null_last_and_breaks_ties_by_region(spark):
    candidates = {
        "nan": [("z", math.nan), ("a", math.inf), ("a", None)],
        "null": [("z", -math.inf), ("a", None)],
        "tie": [(None, 0.5), ("b", 0.5), ("", 0.5)],
        "unscored": [(None, None), ("c", None)],
    }
    rows = [
        weekly("d", segment, *row)
        for segment, region_scores in candidates.items()
        for row in region_scores
    ]
    best_rows = get_best_scores(
        create_df(spark, "audience_feeds", rows), EXPORT_DAY
    ).collect()
    expected = {
        "nan": ("z", "nan"),
        "null": ("z", "-inf"),
        "tie": ("", "0.5"),
        "unscored": ("c", "None"),
    }
    assert {row.segment: (row.region, str(row.score)) for row in best_rows} == expected


def test_onboarding_matches_residents_and_excludes_neighbours_guests_and_opt_outs(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path,
        household_records=[
            {"record_id": 1, "zip5": "12345", "zip4": "6789", "zip2": "01"},
            {"record_id": 2, "household_id": 10},
            {"record_id": 3, "parcel_id": 1},
            {"record_id": 4},
        ],
        household_links=[
            ("12345678901", 10, "primary"),
            ("12345678901", 5, "supplementary"),
        ],
        parcels=[(1, 10, 40.0, -75.0), (1, 10, 40.0, -75.0), (2, 5, 40.0005, -75.0)],
        device_signals=[
            *(signal("resident", 40, ts) for ts in (0, 1)),
            *[signal("resident", 40.0005)] * 3,
            signal("neighbour", 40.0005),
            signal("guest", 40, NOON),
            signal("quiet", 40),
        ],
        audience_feeds=[{"device_id": "quiet", "feed": "suppression"}],
    )
    assert to_multiset(
        mailing_list_onboarding(spark, data_dir, str(folder))
    ) == to_multiset([("resident", 1, 3, 1)])
    write_tables(
        data_dir, audience_feeds=[{"device_id": "resident", "feed": "suppression"}]
    )
    mailing_list_onboarding(spark, data_dir, str(folder))
    assert spark.read.parquet(str(folder / "onboarded_audience")).isEmpty()
