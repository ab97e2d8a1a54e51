"""Tests that run jobs on small synthetic inputs and compare against hand-calculated results."""

from datetime import date, timedelta

import pytest

from catchment.plans.audiences.segments import (
    segment_list_affinity,
    segment_weekly_churn,
    weekly_segment_drift,
)
from catchment.plans.audiences.targeting import (
    deliverable_audience,
    household_audience,
    ip_matched_audience,
)
from catchment.plans.campaigns.attribution import (
    all_campaigns_delivery,
    campaign_visit_lift,
)
from catchment.plans.campaigns.performance import (
    campaign_frequency,
    campaign_home_reach,
    campaign_reach_curve,
)
from catchment.plans.exchange.loads import staged_reject_reasons
from catchment.plans.households.audit import household_id_conflicts, postal_key_audit
from catchment.plans.households.graph import household_clusters
from catchment.plans.households.homes import device_ip_clusters
from catchment.plans.households.resolution import household_resolution_accuracy
from catchment.plans.locations.neighbours import duplicate_location_groups
from catchment.plans.signals.density import signal_hotspots
from catchment.plans.visits.delivery import first_visits, visit_distances
from catchment.plans.visits.matching import Flight
from catchment.plans.visits.traffic import location_footfall_trend, staff_and_residents
from catchment.sources.tables import SCHEMAS
from tests.edge_tables import DAY, ZERO_ID
from tests.support import to_multiset, get_cell_code, write_tables

NEW_YEAR = date(2020, 1, 1)
NEW_YEAR_TS = 1_577_836_800
SHOP, BRANCH, RIVAL, HOME, FLAT = [(40.00005 + n, -75.00005) for n in range(5)]
LOCATIONS = [
    {
        "location_id": location_id,
        "list_id": list_id,
        "status": 0,
        "lat": lat,
        "lon": lon,
    }
    for location_id, (list_id, (lat, lon)) in enumerate(
        [(5627, SHOP), (5627, BRANCH), (7, RIVAL)], start=1
    )
]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the three default locations and the given tables, leaving others empty."""

    def run_job(job, *job_args, **tables):
        input_tables = (
            dict.fromkeys(SCHEMAS, ()) | {"target_locations": LOCATIONS} | tables
        )
        return job(
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), **input_tables),
            *job_args,
        )

    return run_job


def day(offset):
    return NEW_YEAR + timedelta(offset)


def seen(device, coords, on=0, hour=12, **overrides):
    ts = NEW_YEAR_TS + on * DAY + int(hour * 3_600)
    signal = {
        "device_id": device,
        "grid_cell_id": get_cell_code(*coords),
        "source_type": "primary",
    }
    return signal | {"observation_ts": ts, "observation_date": day(on)} | overrides


def make_impression(impression_id, device, on=0, campaign_id=1):
    return {
        "impression_id": impression_id,
        "campaign_id": campaign_id,
        "device_id": device,
        "impression_date": day(on),
    }


def make_feed_rows(feed, devices, segment=None, week=0):
    return [
        {
            "device_id": device,
            "feed": feed,
            "segment": segment,
            "week_start": day(7 * week),
        }
        for device in devices
    ]


def test_drift_flags_large_changes_gaps_and_dropped_segments(run):
    weekly_devices = {
        "steady": ["abcde", "abcde", "abcdef", "abc"],
        "gone": ["ab", "ab"],
        "patchy": ["", "a", "", "a"],
    }
    feeds = [
        row
        for segment in weekly_devices
        for week, ids in enumerate(weekly_devices[segment])
        for row in make_feed_rows("weekly", ids, segment, week)
    ]
    assert to_multiset(
        run(weekly_segment_drift, audience_feeds=feeds * 2)
    ) == to_multiset(
        [
            ("steady", day(0), 5, None, None, False),
            ("steady", day(7), 5, 5, 0.0, False),
            ("steady", day(14), 6, 5, 0.2, False),
            ("steady", day(21), 3, 6, -0.5, True),
            ("gone", day(0), 2, None, None, False),
            ("gone", day(7), 2, 2, 0.0, False),
            ("gone", day(14), 0, 2, -1.0, True),
            ("gone", day(21), 0, 0, None, True),
            ("patchy", day(7), 1, None, None, False),
            ("patchy", day(14), 0, 1, -1.0, True),
            ("patchy", day(21), 1, 0, None, True),
        ]
    )


def test_flags_staff_and_residents_but_not_shoppers(run):
    visit_patterns = {
        "worker": (range(10), [9, 13, 17]),
        "resident": (range(8), [23, 27]),
        "daily shopper": (range(20), [12, 12.25]),
        "late shopper": (range(20), [22.5]),
        "monthly browser": (range(0, 240, 30), [10, 15]),
        "opted out": (range(10), [9, 17]),
        ZERO_ID: (range(10), [9, 17]),
    }
    signals = [
        seen(device, SHOP, day_offset, hour)
        for device, (days, hours) in visit_patterns.items()
        for day_offset in days
        for hour in hours
    ]
    result_df = run(
        staff_and_residents,
        device_signals=signals,
        audience_feeds=make_feed_rows("suppression", ["opted out"]),
    )
    assert to_multiset(result_df) == to_multiset(
        [("worker", 1, 10, 10, 0, "staff"), ("resident", 1, 8, 0, 8, "resident")]
    )


def test_visit_distance_three_cells_north_is_33_metres(run):
    signals = [
        seen("a", SHOP, grid_cell_id=get_cell_code(*SHOP, north)) for north in (0, 3, 9)
    ] + [seen("a", RIVAL)]
    distances = sorted(
        row.distance_m for row in run(visit_distances, device_signals=signals).collect()
    )
    assert distances == pytest.approx([0, 33.36], abs=0.01)


def test_flight_supports_multiple_location_lists(run):
    signals = [
        seen("a", SHOP),
        seen("a", RIVAL),
        seen("a", RIVAL, on=1),
        seen("late", RIVAL, on=9),
    ]
    visits_df = run(
        first_visits, Flight((5627, 7), day(0), day(8)), device_signals=signals
    )
    assert to_multiset(visits_df.select("device_id", "location_id")) == to_multiset(
        [("a", 1), ("a", 3)]
    )


def test_footfall_counts_distinct_devices_in_trailing_week(run):
    signals = [
        seen(device, SHOP, day_offset)
        for device, day_offset in [
            ("a", 0),
            ("a", 0),
            ("b", 0),
            ("a", 6),
            ("c", 7),
            ("", 7),
        ]
    ]
    assert to_multiset(
        run(location_footfall_trend, device_signals=signals)
    ) == to_multiset([(1, day(0), 2, 2, 2), (1, day(6), 1, 0, 2), (1, day(7), 1, 1, 2)])


def test_delivery_uses_each_campaigns_list_and_date_range(run):
    campaigns = [
        (1, "", "active", day(1), day(2), 5627),
        (2, "", "active", day(0), None, 7),
    ]
    campaigns += [
        (3, "", "active", day(0), None, 99),
        (4, "", "paused", day(0), None, 7),
    ]
    signals = [
        seen("a", SHOP, 1),
        seen("a", SHOP, 2),
        seen("a", BRANCH, 2),
        seen("b", SHOP, 3),
        seen("b", RIVAL, 90),
    ]
    result_df = run(all_campaigns_delivery, campaigns=campaigns, device_signals=signals)
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 2, 2), (2, 1, 1, 1), (3, 0, 0, 0)]
    )


def test_lift_is_ratio_of_exposed_to_unexposed_visit_rates(run):
    result_df = run(
        campaign_visit_lift,
        campaigns=[
            (1, "", "active", day(0), None, 5627),
            (2, "", "active", day(0), None, 5627),
        ],
        device_signals=[
            seen(device, SHOP if device in "ac" else HOME) for device in "abcdef"
        ],
        impressions=[
            make_impression(1, "a"),
            make_impression(2, "a"),
            make_impression(3, "b"),
            make_impression(4, "not in the panel"),
        ],
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 2, 1, 4, 1, 2.0), (2, 0, 0, 6, 2, None)]
    )


def test_cumulative_reach_increases_only_for_new_devices(run):
    impressions = [
        make_impression(1, "a"),
        make_impression(1, "a"),
        make_impression(2, "a"),
        make_impression(3, None),
        make_impression(4, "a", on=2),
        make_impression(5, "b", on=2),
    ]
    assert to_multiset(
        run(campaign_reach_curve, impressions=impressions)
    ) == to_multiset([(1, day(0), 3, 1, 1, 1), (1, day(2), 2, 2, 1, 2)])


def test_frequencies_of_ten_or_more_share_one_bucket(run):
    impressions = [
        make_impression(impression_id, device)
        for impression_id, device in enumerate([*"ab", *"c" * 10, *"d" * 13, ZERO_ID])
    ]
    assert to_multiset(
        run(campaign_frequency, impressions=impressions * 2)
    ) == to_multiset([(1, 1, 2, 2, 0.5), (1, 10, 2, 23, 0.5)])


def test_home_reach_aggregates_devices_and_impressions_by_home(run):
    night_signals = [
        seen(device, FLAT if device == "c" else HOME, day_offset, hour=2)
        for device in "abc"
        for day_offset in (0, 1)
    ]
    result_df = run(
        campaign_home_reach,
        device_signals=[*night_signals, seen("guest", HOME, hour=2)],
        parcels=[(1, None, *HOME), (2, None, *FLAT)],
        impressions=[
            make_impression(impression_id, device)
            for impression_id, device in enumerate([*"aabc", "guest"])
        ],
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, 3, 4, 3)])


def test_churn_is_relative_to_previous_week(run):
    feeds = (
        make_feed_rows("weekly", "abc", "s", 0)
        + make_feed_rows("weekly", "ccd", "s", 1)
        + make_feed_rows("weekly", "d", "s", 3)
    )
    assert to_multiset(run(segment_weekly_churn, audience_feeds=feeds)) == to_multiset(
        [("s", day(0), 3, 3, 0), ("s", day(7), 2, 1, 2), ("s", day(21), 1, 1, 0)]
    )


def test_affinity_is_ratio_of_visitor_share_to_population_share(run):
    feeds = make_feed_rows("weekly", "a", "few") + make_feed_rows(
        "weekly", "abcd", "all"
    )
    result_df = run(
        segment_list_affinity,
        audience_feeds=feeds,
        device_signals=[seen(device, SHOP) for device in "abz"],
    )
    assert to_multiset(result_df) == to_multiset(
        [(5627, "few", 1, 2.0), (5627, "all", 2, 1.0)]
    )


def test_deliverable_audience_deduplicates_devices_by_source_priority(run):
    feeds = (
        make_feed_rows("lookalike", [*"abcc", ZERO_ID])
        + make_feed_rows("ip_matched", "abx")
        + make_feed_rows("suppression", "x")
    )
    result_df = run(
        deliverable_audience,
        audience_feeds=feeds,
        device_signals=[seen("a", SHOP), seen("x", SHOP)],
    )
    assert to_multiset(result_df) == to_multiset(
        [("a", "visit_based", 3), ("b", "ip_matched", 2), ("c", "lookalike", 1)]
    )


def test_ip_matching_ignores_addresses_shared_by_many_devices(run):
    devices_by_ip = {
        "home": "abnx",
        "cabin": "an",
        "gateway": "a12345678",
        "elsewhere": "nz",
    }
    ip_signals = [
        seen(device, HOME, ip_address=address)
        for address, devices in devices_by_ip.items()
        for device in devices
    ]
    signals = [*ip_signals, seen("a", SHOP), seen("b", BRANCH)]
    result_df = run(
        ip_matched_audience,
        device_signals=signals,
        audience_feeds=make_feed_rows("suppression", "x"),
    )
    assert to_multiset(result_df) == to_multiset([("n", 2, 2)])


def test_household_audience_includes_all_households_on_visitor_parcel(run):
    night_signals = [
        seen(device, coords, hour=2)
        for device, coords in [("a", FLAT), ("b", FLAT), ("c", HOME)]
    ]
    parcels = [(1, 10, *HOME), (2, 20, *FLAT), (2, 21, *FLAT), (2, None, *FLAT)]
    result_df = run(
        household_audience,
        device_signals=[*night_signals, *(seen(d, SHOP) for d in "abz")],
        parcels=parcels,
    )
    assert to_multiset(result_df) == to_multiset([(20, 2), (21, 2)])


def test_resolution_accuracy_uses_latest_linked_signup(run):
    home_key, other_key = "1" * 11, "2" * 11
    signups = [
        ("a", other_key, None),
        ("a", home_key, 1),
        ("a", "unlinked", 2),
        ("b", home_key, 1),
        ("b", other_key, 2),
        ("z", home_key, 1),
    ]
    result_df = run(
        household_resolution_accuracy,
        device_signals=[
            seen(device, HOME, day_offset, hour=2)
            for device in "abc"
            for day_offset in range(3)
        ]
        + [seen("d", HOME, hour=2)],
        parcels=[(1, 10, *HOME)],
        household_links=[
            (home_key, 10, "primary"),
            (home_key, 10, "supplementary"),
            (other_key, 20, "primary"),
        ],
        device_signups=[
            (signup_id, *signup) for signup_id, signup in enumerate(signups)
        ],
    )
    assert to_multiset(result_df) == to_multiset(
        [(0.7, 3, 0.75, 2, 1, 0.5), (0.5, 1, 0.5, 0, 0, None)]
    )


def test_postal_key_audit_reports_first_failed_check(run):
    cases = [
        ({}, "01234567890", None),
        ({"zip5": "1234", "zip2": None}, None, "bad zip5"),
        ({"zip2": "x1"}, None, "bad zip2"),
        ({"postal_code_ext": "0123"}, "0123", "malformed key"),
        ({"postal_code_ext": "0" * 11}, "0" * 11, "filler key"),
        ({"postal_code_ext": "9" * 11}, "9" * 11, "differs from zip"),
    ]
    valid_record = {"zip5": "01234", "zip4": "5678", "zip2": "90"}
    records = [
        valid_record | case[0] | {"record_id": record_id}
        for record_id, case in enumerate(cases)
    ]
    result_df = run(postal_key_audit, household_records=records)
    assert to_multiset(result_df) == to_multiset(
        (record_id, *case[1:]) for record_id, case in enumerate(cases)
    )


def test_household_id_conflicts_only_when_no_link_matches(run):
    linked_key, unlinked_key = "1" * 11, "2" * 11
    key_id_pairs = [
        (linked_key, 5),
        (linked_key, 6),
        (linked_key, 9),
        (linked_key, None),
        (unlinked_key, 9),
    ]
    records = [
        {"record_id": n, "postal_code_ext": key, "household_id": household_id}
        for n, (key, household_id) in enumerate(key_id_pairs)
    ]
    links = [(linked_key, 6, "primary"), (linked_key, 5, "supplementary")]
    result_df = run(
        household_id_conflicts, household_records=records, household_links=links
    )
    assert to_multiset(result_df) == to_multiset([(2, linked_key, 9, 6, "primary")])


def test_counts_rejected_lines_by_reason_with_first_example(run):
    lines = [
        "a\t1\t2020-01-01\tweb\t5",
        "a\t1\t2020-02-30\tweb\t5",
        "short",
        "b\t1\tsoon\tweb\t5",
    ]
    result_df = run(
        staged_reject_reasons,
        staged_lines=[(1, n, line, day(0)) for n, line in enumerate(lines, start=1)],
    )
    assert to_multiset(result_df.drop("reject_reason")) == to_multiset(
        [(1, 2, 2, lines[1]), (1, 1, 3, "short")]
    )


def test_long_chain_of_postal_keys_forms_one_cluster(run):
    links = [
        (f"{key:011d}", key + step, "primary")
        for key in range(1, 200)
        for step in (0, 1)
    ]
    assert to_multiset(run(household_clusters, household_links=links)) == to_multiset(
        (n, 1, 200) for n in range(1, 201)
    )


def test_long_chain_of_shared_ips_forms_one_cluster(run):
    signals = [
        seen(f"d{n + step:03d}", HOME, ip_address=f"net {n}")
        for n in range(199)
        for step in (0, 1)
    ]
    assert to_multiset(run(device_ip_clusters, device_signals=signals)) == to_multiset(
        (f"d{n:03d}", "d000", 200) for n in range(200)
    )


def test_long_chain_of_dense_cells_forms_one_hotspot(run):
    signals = [
        seen(d, HOME, grid_cell_id=get_cell_code(0.00005, 0.00005, east=10 * n))
        for n in range(200)
        for d in "abcde"
    ]
    assert to_multiset(run(signal_hotspots, device_signals=signals)) == to_multiset(
        [(0, 0, 200, 5)]
    )


def test_long_chain_of_nearby_locations_forms_one_duplicate_group(run):
    kiosks = [
        {
            "location_id": n,
            "lat": 40 + n * 0.0002,
            "lon": -75.0,
            "location_name": "Kiosk",
        }
        for n in range(200)
    ]
    assert to_multiset(
        run(duplicate_location_groups, target_locations=kiosks)
    ) == to_multiset((n, 0, 200) for n in range(200))
