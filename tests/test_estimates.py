"""Tests that approximate and sampling jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, lit

from catchment.plans.audiences.segments import (
    approx_audience_overlap,
    build_audience_sketches,
    estimate_audience_overlaps,
)
from catchment.plans.audiences.targeting import (
    assign_experiment_arms,
    audience_holdout_split,
)
from catchment.plans.campaigns.performance import approx_rolling_reach
from catchment.plans.duckdb_terms import ADDRESSABLE, CELL_COL, CELL_ROW, VALID_CELL
from catchment.plans.households.duckdb_sql import OBSERVATION_PARCEL_LOOKUP
from catchment.plans.households.parcels import parcel_lookup_preview
from catchment.plans.signals.density import approx_area_devices, estimate_area_devices
from catchment.plans.signals.quality import (
    approx_arrival_delay,
    approx_heavy_addresses,
    estimate_delay_percentiles,
    find_heavy_hitter_ips,
)
from tests.support import (
    to_multiset,
    get_cell_code,
    get_file_mtimes,
    get_physical_plan,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(params=["large_sample_dir", "edge_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fraction_within_tolerance(estimates, exact_values, rel_tol, abs_tol):
    assert estimates.keys() == exact_values.keys()
    within_tolerance = [
        abs(estimates[key] - exact) <= max(rel_tol * exact, abs_tol)
        for key, exact in exact_values.items()
    ]
    return sum(within_tolerance) / len(within_tolerance)


def index_by_key(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_area_devices(spark, data_dir):
    exact_sql = f"""
        SELECT observation_date, floor({CELL_ROW} / 100), floor({CELL_COL} / 100), count(*), count(DISTINCT device_id)
        FROM device_signals WHERE {VALID_CELL} AND observation_date IS NOT NULL GROUP BY ALL"""
    estimates = index_by_key(approx_area_devices(spark, data_dir).collect())
    assert (
        fraction_within_tolerance(
            estimates, index_by_key(fetch_sql_rows(exact_sql, data_dir)), 0.05, 2
        )
        == 1
    )


def test_area_devices_at_high_cardinality(spark):
    signals = spark.range(1_000_000).selectExpr(
        "string(id) AS device_id",
        "id % 20 * 100 AS grid_cell_id",
        "DATE '2020-01-01' AS observation_date",
    )
    estimates = [row.approx_devices for row in estimate_area_devices(signals).collect()]
    assert len(estimates) == 20
    assert all(abs(estimate - 50_000) <= 2_500 for estimate in estimates)


def test_arrival_delay(spark, data_dir):
    exact_sql = """
        SELECT source_type, list_sort(list(received_ts - observation_ts)) FROM device_signals
        WHERE observation_ts IS NOT NULL GROUP BY source_type"""
    delays = dict(fetch_sql_rows(exact_sql, data_dir))
    rows = approx_arrival_delay(spark, data_dir).collect()
    assert {row.source_type: row.signals for row in rows} == {
        source: len(values) for source, values in delays.items()
    }
    for source, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(delays[source], estimate) + 1
            max_rank = bisect_right(delays[source], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.002 * count - 1
                <= quantile * count
                <= max_rank + 0.002 * count + 1
            )


def test_delay_percentiles_use_two_level_merge_for_many_partitions(spark, capsys):
    ranks = spark.range(0, 3_000_000, 1, 300)
    signals = ranks.selectExpr(
        "string(id div 3000000) AS source_type",
        "0L AS observation_ts",
        "id AS received_ts",
    )
    estimates = estimate_delay_percentiles(signals)
    assert estimates.collect() == [
        pytest.approx(("0", 3_000_000, 1_500_000, 2_700_000, 2_970_000), abs=6_000)
    ]
    assert get_physical_plan(estimates, capsys).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "job", [approx_arrival_delay, approx_heavy_addresses, approx_audience_overlap]
)
def test_empty_input_returns_no_estimates(spark, tmp_path, job):
    assert (
        job(
            spark, write_tables(tmp_path, device_signals=[], audience_feeds=[])
        ).collect()
        == []
    )


def assert_heavy_hitters(estimates, counts):
    total = sum(counts.values())
    assert {
        key for key, count in counts.items() if count > total / 1_000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= total / 2_000
        assert abs(estimate - counts[key]) <= total / 2_000 + 1


def test_heavy_hitter_ips(spark, data_dir):
    exact_sql = "SELECT ip_address, count(*) FROM device_signals WHERE ip_address IS NOT NULL GROUP BY ip_address"
    assert_heavy_hitters(
        dict(approx_heavy_addresses(spark, data_dir).collect()),
        dict(fetch_sql_rows(exact_sql, data_dir)),
    )


def test_heavy_hitter_ips_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(0, 600_000, 1, 300)
    signals = ids_df.selectExpr(
        "string(if(id % 2 = 0, floor(sqrt(id / 2)), -id)) AS ip_address"
    )
    counts = Counter(
        str(math.isqrt(n // 2) if n % 2 == 0 else -n) for n in range(600_000)
    )
    estimates = dict(find_heavy_hitter_ips(signals).collect())
    assert estimates
    assert_heavy_hitters(estimates, counts)


def assert_overlaps(estimates, audiences):
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        combinations(sorted(audiences), 2)
    )
    for a, b, approx_union, approx_intersection in estimates:
        union = len(audiences[a] | audiences[b])
        intersection = len(audiences[a] & audiences[b])
        assert 0 <= approx_intersection <= approx_union
        assert max(
            abs(approx_union - union), abs(approx_intersection - intersection)
        ) <= max(0.05 * union, 3)


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for device, feed, segment in fetch_sql_rows(
        "SELECT device_id, feed, segment FROM audience_feeds", data_dir
    ):
        if (
            device is not None
            and feed != "suppression"
            and (feed != "weekly" or segment is not None)
        ):
            audiences[f"weekly:{segment}" if feed == "weekly" else feed].add(device)
    assert_overlaps(approx_audience_overlap(spark, data_dir).collect(), audiences)


def test_audience_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    devices = spark.range(0, 300_000, 1, 300)
    multiples = devices.withColumn("step", explode(lit([2, 3, 50_000]))).filter(
        "id % step = 0"
    )
    feeds = multiples.selectExpr(
        "string(id) AS device_id", "'weekly' AS feed", "string(step) AS segment"
    )
    audiences = {
        f"weekly:{step}": set(range(0, 300_000, step)) for step in (2, 3, 50_000)
    }
    assert_overlaps(
        estimate_audience_overlaps(build_audience_sketches(feeds)).collect(), audiences
    )


def test_rolling_reach(spark, data_dir):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT campaign_id, impression_date, device_id FROM impressions WHERE device_id IS NOT NULL)
        SELECT campaign_id, days.impression_date, count(DISTINCT device_id)
        FROM (SELECT DISTINCT campaign_id, impression_date FROM seen) days JOIN seen USING (campaign_id)
        WHERE days.impression_date - seen.impression_date BETWEEN 0 AND 27 GROUP BY ALL"""
    estimates = index_by_key(approx_rolling_reach(spark, data_dir).collect())
    assert (
        fraction_within_tolerance(
            estimates, index_by_key(fetch_sql_rows(exact_sql, data_dir)), 0.05, 2
        )
        == 1
    )


def test_rolling_reach_is_incremental_and_includes_late_impressions(
    spark, tmp_path, folder
):
    start_date = date(2020, 1, 1)

    def compute_reach(batch_name, exposures):
        impressions = [
            {
                "campaign_id": 1,
                "device_id": device,
                "impression_date": start_date + timedelta(n),
            }
            for n, device in exposures
        ]
        reach_df = approx_rolling_reach(
            spark,
            write_tables(tmp_path / batch_name, impressions=impressions),
            str(folder),
        )
        return {
            (row.impression_date - start_date).days: row.approx_reach
            for row in reach_df.collect()
        }

    assert compute_reach("early", [(0, "a"), (0, "")]) == {0: 2}
    sketch_mtimes = get_file_mtimes(folder)
    assert compute_reach("later", [(27, "a"), (28, "b")]) == {0: 2, 27: 2, 28: 2}
    assert compute_reach(
        "whole", [(0, "a"), (0, ""), (27, "a"), (28, "b"), (28, "c")]
    ) == {0: 2, 27: 2, 28: 3}
    assert sketch_mtimes.items() <= get_file_mtimes(folder).items()
    assert compute_reach("late", [(0, f"device {n}") for n in range(98)]) == {
        0: 100,
        27: 100,
        28: 3,
    }


def test_control_group_is_deterministic_ten_percent_of_each_audience(spark, data_dir):
    split_df = audience_holdout_split(spark, data_dir)
    arms = dict(split_df.collect())
    audiences_sql = f"""
        SELECT list(DISTINCT device_id) FROM audience_feeds WHERE feed <> 'suppression' AND {ADDRESSABLE}
        GROUP BY GROUPING SETS ((), (feed), (segment))"""
    groups = [devices for (devices,) in fetch_sql_rows(audiences_sql, data_dir)]
    assert sorted(arms) == sorted(max(groups, key=len))
    for devices in groups:
        control_count = sum(arms[device] == "control" for device in devices)
        assert (
            abs(control_count - len(devices) / 10) <= 1.5 * math.sqrt(len(devices)) + 1
        )
    subset_df = split_df.filter("device_id > '8'").select("device_id").repartition(3)
    assert dict(assign_experiment_arms(subset_df).collect()).items() <= arms.items()


def test_preview_is_subset_of_full_lookup(spark, data_dir):
    preview = to_multiset(parcel_lookup_preview(spark, data_dir).drop("distance_m"))
    assert preview.total() == 100
    assert preview <= to_multiset(
        row[:3] for row in fetch_sql_rows(OBSERVATION_PARCEL_LOOKUP, data_dir)
    )


def test_preview_finds_sparse_matches(spark, tmp_path):
    cells = [get_cell_code(10, 10, east=n) for n in range(5_000)] + [
        get_cell_code(40, -75)
    ] * 2
    signals = [{"grid_cell_id": cell, "source_type": "primary"} for cell in cells]
    sparse_dir = write_tables(
        tmp_path, device_signals=signals, parcels=[(7, None, 40.0, -75.0)]
    )
    assert to_multiset(
        parcel_lookup_preview(spark, sparse_dir).select("parcel_id")
    ) == to_multiset([(7,), (7,)])
