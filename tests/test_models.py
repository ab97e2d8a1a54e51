"""Tests that models are accurate on holdout data and free of data leakage."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from catchment.operators.classifier import Classifier
from catchment.plans.audiences.lookalikes import lookalike_scoring
from catchment.plans.campaigns.propensity import (
    build_exposure_history,
    build_propensity_features,
    visit_propensity,
)
from catchment.plans.duckdb_terms import ADDRESSABLE, KNOWN_DEVICE, MATCHES
from catchment.plans.households.resolution import device_household_resolution
from catchment.plans.visits.patterns import (
    cluster_profiles,
    footfall_forecast,
    forecast_week,
    build_hourly_profiles,
    location_traffic_clusters,
)
from catchment.session import settings
from catchment.sources.days import days_between
from catchment.sources.tables import Tables
from tests.edge_tables import DAY, START_TS, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_cell_code,
    create_df,
    fetch_sql_rows,
    write_tables,
)

HOLDOUT_EXPR = "right(device_id, 1) IN ('0', '1', '2', '3') AS held_out"


def area_under_curve(labels, scores):
    positives = np.sort(scores[labels])
    negatives = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)


def held_out(scored_df, label_col, score_col):
    holdout_table = scored_df.filter("held_out").toArrow()
    return holdout_table[label_col].to_numpy(), holdout_table[score_col].to_numpy()


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write the edge-case tables plus synthetic devices; those in the "fans" segment get more impressions and usually visit."""
    tables = generate_edge_case_tables()
    rng = random.Random(3)
    tables["target_locations"].append({"location_id": 900, "list_id": 5627})
    for n in range(3_000):
        device = f"planted-{n}"
        is_fan = rng.random() < 0.3
        tables["audience_feeds"].append(
            {
                "device_id": device,
                "feed": "weekly",
                "segment": "fans" if is_fan else None,
            }
        )
        for impression_index in range(4 if is_fan else 1):
            tables["impressions"].append(
                (
                    10_000 + 4 * n + impression_index,
                    1,
                    device,
                    None,
                    None,
                    START_TS,
                    None,
                    None,
                )
            )
        if rng.random() < (0.85 if is_fan else 0.05):
            tables["store_visits"].append((1, device, 900, START_TS + 9 * DAY))
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


@pytest.fixture(params=["large_sample_dir", "planted_dir"])
def learnable_dir(request):
    return request.getfixturevalue(request.param)


def test_lookalike_scores_rank_holdout_visitors_high(spark, learnable_dir):
    scored_df = lookalike_scoring(spark, learnable_dir)
    devices_sql = f"""
        SELECT DISTINCT device_id, EXISTS (
            FROM store_visits v JOIN target_locations USING (location_id)
            WHERE list_id = 5627 AND v.device_id = f.device_id) AS is_visitor, {HOLDOUT_EXPR}
        FROM audience_feeds f WHERE feed = 'weekly' AND {KNOWN_DEVICE}"""
    assert_matches_sql(
        scored_df.filter("score BETWEEN 0 AND 1").drop("score"),
        devices_sql,
        learnable_dir,
    )
    assert area_under_curve(*held_out(scored_df, "is_visitor", "score")) >= 0.68


def test_visit_propensity_is_accurate_and_calibrated(spark, learnable_dir):
    scored_df = visit_propensity(spark, learnable_dir)
    exposures_sql = f"""
        SELECT DISTINCT campaign_id, device_id, EXISTS (
            FROM store_visits v WHERE visit_ts >= 1579478400
                AND v.campaign_id = i.campaign_id AND v.device_id = i.device_id) AS visited, {HOLDOUT_EXPR}
        FROM impressions i WHERE impression_ts < 1579478400 AND campaign_id IS NOT NULL AND {KNOWN_DEVICE}"""
    assert_matches_sql(
        scored_df.filter("probability BETWEEN 0 AND 1").drop("probability"),
        exposures_sql,
        learnable_dir,
    )
    visited, probability = held_out(scored_df, "visited", "probability")
    assert area_under_curve(visited, probability) >= 0.74
    assert abs(probability.mean() - visited.mean()) <= 0.03


def test_propensity_features_ignore_events_after_cutoff(spark, sample_dir):
    def collect_features(impressions, visits):
        examples = build_propensity_features(
            build_exposure_history(impressions, visits, cutoff)
        )
        return to_multiset(
            examples.withColumn("campaign", col("campaign").cast("string")).drop(
                "visited"
            )
        )

    tables = Tables(spark, sample_dir)
    cutoff = 1_579_000_000
    impressions = tables["impressions"]
    visits = tables["store_visits"]
    assert collect_features(impressions, visits) == collect_features(
        impressions.filter(f"impression_ts < {cutoff}"),
        visits.filter(f"visit_ts < {cutoff}"),
    )


def test_holdout_labels_do_not_leak_into_training(spark, folder):
    model = Classifier("outcome", ["x"], "kinds")
    examples = spark.range(400).selectExpr(
        "string(id) AS device_id", "double(id % 7) AS x", "array(id % 3) AS kinds"
    )

    def train_and_score(label_expr):
        model.train(examples.withColumn("outcome", expr(label_expr)), folder)
        return dict(
            model.score(examples, folder, "score")
            .select("device_id", "score")
            .collect()
        )

    assert train_and_score("x > 3") == pytest.approx(
        train_and_score("if(right(device_id, 1) < '4', x <= 3, x > 3)")
    )


def test_traffic_clusters_are_compact_and_deterministic(spark, sample_dir):
    hours_sql = f"""
        SELECT location_id, list(observation_ts // 3600 % 24) FROM {MATCHES}
        WHERE observation_ts IS NOT NULL GROUP BY location_id"""
    hourly_counts = {
        location: np.bincount(hours, minlength=24)
        for location, hours in fetch_sql_rows(hours_sql, sample_dir)
    }
    rows = location_traffic_clusters(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (key, n.sum()) for key, n in hourly_counts.items() if n.sum() >= 20
    )

    clusters = defaultdict(list)
    for location, signal_count, cluster in rows:
        clusters[cluster].append(hourly_counts[location] / signal_count)

    def compute_inertia(profiles):
        return np.var(profiles, axis=0).sum() * len(profiles)

    assert clusters.keys() <= set(range(6))
    assert sum(map(compute_inertia, clusters.values())) <= 0.6 * compute_inertia(
        np.concatenate(list(clusters.values()))
    )
    partitioning_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partitioning_overrides):
        assert to_multiset(location_traffic_clusters(spark, sample_dir)) == to_multiset(
            rows
        )


@pytest.mark.parametrize("locations", [0, 1, 9])
def test_locations_with_same_hourly_profile_share_cluster(spark, locations):
    eligible_rows = [
        (n, n % 3 * 3_600 + day * DAY)
        for n in range(locations)
        for day in range(-10, 10 + n)
    ]
    below_threshold_rows = [(99, 0)] * 19 + [(99, None)]
    matches = create_df(
        spark,
        "location_id bigint, observation_ts bigint",
        eligible_rows + below_threshold_rows,
    )
    members = defaultdict(set)
    for location, signal_count, cluster in cluster_profiles(
        build_hourly_profiles(matches)
    ).collect():
        assert signal_count == 20 + location
        members[cluster].add(location)
    assert sorted(members.values(), key=min) == [
        set(range(hour, locations, 3)) for hour in range(min(locations, 3))
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample_dir):
    daily_visitors_sql = f"""
        SELECT location_id, observation_date, count(DISTINCT device_id) FROM {MATCHES}
        WHERE {KNOWN_DEVICE} AND observation_date IS NOT NULL GROUP BY ALL"""
    visitors = defaultdict(
        int,
        {
            (location, day): n
            for location, day, n in fetch_sql_rows(daily_visitors_sql, large_sample_dir)
        },
    )
    locations = {
        location
        for location, day in visitors
        if date(2019, 12, 23) <= day <= date(2020, 2, 2)
    }
    forecast_days = days_between(date(2020, 2, 3), date(2020, 2, 9))
    forecast = footfall_forecast(spark, large_sample_dir).collect()
    assert to_multiset(row[:2] for row in forecast) == to_multiset(
        (location, day) for location in locations for day in forecast_days
    )
    assert all(0 <= row.forecast_visitors < math.inf for row in forecast)

    actual = [visitors[location, day] for location, day, _ in forecast]
    last_week = [
        visitors[location, day - timedelta(7)] for location, day, _ in forecast
    ]
    assert math.dist(
        [row.forecast_visitors for row in forecast], actual
    ) <= 0.8 * math.dist(last_week, actual)


def test_forecast_learns_weekly_seasonality_and_ignores_future_data(spark):
    train_start = date(2020, 1, 1)
    train_end = date(2020, 1, 28)
    saturday_visits = [
        (1, day) for day in days_between(train_start, train_end) if day.weekday() == 5
    ] * 2_000
    visits = create_df(
        spark,
        "location_id bigint, observation_date date",
        [*saturday_visits, (2, train_end + timedelta(1))],
    )
    locations = create_df(
        spark, "location_id bigint, list_id bigint", [(1, None), (2, None)]
    )
    forecast = {
        row[:2]: row.forecast_visitors
        for row in forecast_week(visits, locations, train_start, train_end).collect()
    }
    forecast_days = days_between(train_end + timedelta(1), train_end + timedelta(7))
    assert forecast == pytest.approx(
        {(1, day): 2_000 if day.weekday() == 5 else 0 for day in forecast_days}, abs=20
    )


def test_resolves_devices_to_expected_households(spark, tmp_path):
    house = (40.0, -75.0)
    flats = (41.0, -75.0)
    field = (42.0, -75.0)

    def make_night_signals(device, position, num_nights, ip_address=None):
        row = {
            "device_id": device,
            "grid_cell_id": position and get_cell_code(*position),
            "ip_address": ip_address,
        }
        return [
            row | {"observation_ts": night * DAY} for night in range(num_nights)
        ] * 2

    # The device IDs and IP addresses are synthetic.
    signals = [
        *make_night_signals("phone", house, 9, "10.0.0.1"),
        *make_night_signals("tablet", None, 3, "10.0.0.1"),
        *make_night_signals("guest", house, 1),
        *make_night_signals("camper", house, 1)
        + make_night_signals("camper", field, 8),
        *make_night_signals("upstairs", flats, 9, "10.0.0.2")
        + make_night_signals("upstairs too", flats, 1, "10.0.0.2"),
        *make_night_signals("downstairs", flats, 4),
        *make_night_signals("nowhere", None, 5)
        + make_night_signals("objector", house, 5)
        + make_night_signals("", house, 5),
    ]
    data_dir = write_tables(
        tmp_path,
        device_signals=signals,
        parcels=[
            (1, 10, *house),
            (1, 11, *house),
            (2, 20, *flats),
            (2, 21, *flats),
            (3, None, *field),
        ],
        household_links=[
            ("house", 10, "primary"),
            ("house", 11, "supplementary"),
            ("flat", 21, "primary"),
        ],
        audience_feeds=[{"device_id": "objector", "feed": "suppression"}],
    )
    rows = device_household_resolution(spark, data_dir).collect()
    expected_in_house = dict.fromkeys(["phone", "tablet", "guest", "camper"], 10)
    expected_elsewhere = {
        "upstairs": 21,
        "upstairs too": 21,
        "downstairs": 20,
        "nowhere": None,
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (expected_in_house | expected_elsewhere).items()
    )
    confidence = {row.device_id: row.confidence for row in rows}
    assert (
        1
        > confidence["phone"]
        > confidence["tablet"]
        > confidence["guest"]
        > confidence["upstairs"]
        > confidence["camper"]
        > confidence["nowhere"]
        == 0
    )


def test_resolution_returns_one_row_per_addressable_device_and_only_valid_households(
    spark, edge_dir
):
    resolved = device_household_resolution(spark, edge_dir).collect()
    devices = fetch_sql_rows(
        f"SELECT DISTINCT device_id FROM device_signals WHERE {ADDRESSABLE}", edge_dir
    )
    assert to_multiset(
        row[:1] for row in resolved if 0 <= row.confidence < 1
    ) == to_multiset(devices)
    household_parcels = {
        (row.household_id, row.parcel_id) for row in resolved if row.confidence
    }
    assert household_parcels
    assert household_parcels <= set(
        fetch_sql_rows(
            "SELECT household_id, parcel_id FROM parcels WHERE household_id > 0",
            edge_dir,
        )
    )
