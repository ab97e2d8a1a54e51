"""Tests that query plans stay stable and task sizes stay bounded under data skew."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from catchment.operators.geofence import match_geofences
from catchment.operators.joins import anti_join, lookup
from catchment.operators.ordering import (
    RANGE_PARTITION_COL,
    with_range_partition_id,
    number_rows,
    sort_and_number,
)
from catchment.plans.campaigns.attribution import attribute_last_touch
from catchment.plans.households.parcel_sql import register_parcel_lookup
from catchment.plans.locations.neighbours import (
    group_duplicate_locations,
    find_nearest_competitors,
)
from catchment.plans.signals.duckdb_sql import IMPOSSIBLE_TRAVEL
from catchment.plans.signals.travel import impossible_travel
from catchment.plans.visits.delivery import first_visits, visit_matches
from catchment.plans.visits.duckdb_sql import VISIT_MATCHES
from catchment.plans.visits.matching import Flight
from catchment.session import SESSION_SETTINGS, settings
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_cell_code,
    create_df,
    get_physical_plan,
)

# Scale the thresholds down so that a few thousand rows trigger the same plans as billions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def large_data(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.mark.parametrize("join", [lookup, anti_join])
def test_join_with_aggregated_table_splits_skewed_partition(
    spark, large_data, capsys, join
):
    facts = spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 10 = 0, id, 1) AS k")
    aggregated_df = spark.range(500).groupBy((col("id") % 100).alias("k")).count()
    totals = join(facts, aggregated_df, "k").groupBy("k").agg(F.sum("id"))
    totals.collect()
    assert "skew=true" in get_physical_plan(totals, capsys)


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_chained_joins_on_same_key_each_split_skewed_partition(
    spark, large_data, capsys, how
):
    facts = spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 10 = 0, id, 1) AS k")
    keys = spark.range(100).toDF("k")
    joined = lookup(
        lookup(facts, keys, "k", how), lookup(keys, keys, "k", how), "k", "left"
    )
    joined.collect()
    assert get_physical_plan(joined, capsys).count("skew=true") == 2


def test_parcel_lookup_splits_skewed_tile_with_recommended_settings(
    spark, large_data, capsys
):
    lat_expr = "if(id % 100 = 0, id / 1000, 40D) AS lat"
    parcels = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS parcel_id", lat_expr, "-75D AS lon"
    )
    cells = spark.range(0, 2, 1, 2).select(
        (get_cell_code(40, -75) + col("id")).alias("code")
    )
    with settings(spark, SESSION_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        register_parcel_lookup("parcels_of", parcels, nearest_only=False)
        matches = spark.sql(
            "SELECT code, parcel_id FROM {cells}, LATERAL parcels_of(code)", cells=cells
        )
        assert len(matches.collect()) == 2 * 29_700
        assert re.search(r"skew=true.*_tile", get_physical_plan(matches, capsys))


def test_geofence_join_splits_skewed_cell(spark, large_data, capsys):
    signals = spark.range(0, 30_000, 1, 8).withColumn(
        "grid_cell_id", get_cell_code(40, -75) + col("id") % 2
    )
    matches = match_geofences(
        signals, create_df(spark, "lat double, lon double", [(40.0, -75.0)])
    )
    assert len(matches.collect()) == 30_000
    assert "skew=true" in get_physical_plan(matches, capsys)


@pytest.mark.parametrize("number", [number_rows, sort_and_number])
def test_duplicate_rows_are_split_across_range_partitions_and_numbered(
    spark, large_data, number
):
    duplicates_df = spark.range(0, 16_000, 1, 8).selectExpr(
        "id div 100000 AS k", "id div 100000 AS v"
    )
    partition_sizes = [
        size
        for _, size in with_range_partition_id(duplicates_df, ["k", "v"])
        .groupBy(RANGE_PARTITION_COL)
        .count()
        .collect()
    ]
    assert max(partition_sizes) <= 4_000
    assert to_multiset(
        number(duplicates_df, ["k"], ["v"], "n").select("n")
    ) == to_multiset(zip(range(1, 16_001)))


def test_visit_matches_keep_range_partitioning_when_written(
    spark, sample_dir, large_data
):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        stored_df = visit_matches(spark, sample_dir)
    assert_matches_sql(stored_df, VISIT_MATCHES, sample_dir)
    file_ranges = (
        stored_df.groupBy("_metadata.file_name")
        .agg(F.min("device_id"), F.max("device_id"))
        .dropna()
    )
    bounds = [
        bound
        for file_range in sorted(row[1:] for row in file_ranges.collect())
        for bound in file_range
    ]
    assert len(bounds) > 32
    assert bounds == sorted(bounds)


def test_impossible_travel_shuffles_signals_once_then_only_summaries(
    spark, edge_dir, many_slices, capsys
):
    assert (
        get_physical_plan(impossible_travel(spark, edge_dir), capsys).count("Exchange")
        == 2
    )
    assert_matches_sql(impossible_travel(spark, edge_dir), IMPOSSIBLE_TRAVEL, edge_dir)


def test_attribution_avoids_join_explosion_for_hot_device(spark):
    hot_device_df = spark.range(200_000).selectExpr(
        "id", "1L AS campaign_id", "'busy' AS device_id"
    )
    impressions = hot_device_df.selectExpr(
        "*", "id AS impression_id", "id AS impression_ts", "'tv' AS channel"
    )
    visits = hot_device_df.selectExpr(
        "campaign_id", "device_id", "1L AS location_id", "id AS visit_ts"
    )
    assert (
        attribute_last_touch(visits, impressions)
        .filter("touches = visit_ts + 1 AND impression_id = visit_ts")
        .count()
        == 200_000
    )


def test_neighbour_search_deduplicates_identical_positions(spark):
    locations = spark.range(100_000).selectExpr(
        "id AS location_id",
        "id AS list_id",
        "40D + id div 100000 AS lat",
        "-75D AS lon",
        "'Kiosk' AS location_name",
    )
    competitor_counts = (
        find_nearest_competitors(locations).groupBy("rivals", "rival_id").count()
    )
    assert to_multiset(competitor_counts) == to_multiset(
        [(99_999, 0, 99_999), (99_999, 1, 1)]
    )
    assert to_multiset(
        group_duplicate_locations(locations).groupBy("group_id", "group_size").count()
    ) == to_multiset([(0, 100_000, 100_000)])


def test_neighbour_search_avoids_all_pairs_join_for_dense_positions(spark):
    locations = spark.range(10_000).selectExpr(
        "id AS location_id",
        "id % 2 AS list_id",
        "40 + id div 200 * 4e-6 AS lat",
        "-75 + id % 200 * 4e-6 AS lon",
        "'Kiosk' AS location_name",
    )
    assert (
        find_nearest_competitors(locations)
        .filter("rivals = 5000 AND abs(rival_id - location_id) = 1")
        .count()
        == 10_000
    )
    assert to_multiset(
        group_duplicate_locations(locations).groupBy("group_id", "group_size").count()
    ) == to_multiset([(0, 10_000, 10_000)])


def test_flight_signal_scan_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, capsys
):
    first_visits(
        spark, sample_dir, Flight((1528,), date(2020, 1, 2), date(2020, 1, 3))
    ).explain("formatted")
    (scan,) = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "device_signals.parquet" in node
    ]
    for pushed_filter in (
        "EqualTo(source_type,primary)",
        "LessThanOrEqual(observation_date,2020-01-03)",
    ):
        assert pushed_filter in scan
    assert "ip_address" not in scan
