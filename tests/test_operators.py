"""Compare each operator with a brute-force reference, using thresholds low enough to hit the large-data code paths."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, floor

from catchment.operators.components import label_clusters
from catchment.operators.crowds import build_proximity_edges
from catchment.operators.geofence import explode_geofence_cells, match_geofences
from catchment.operators.intervals import (
    join_events_within,
    sessionize,
    with_event_nearby,
    with_recent_events,
)
from catchment.operators.joins import anti_join, lookup, semi_join
from catchment.operators.ordering import (
    exact_quantiles,
    with_global_row_number,
    number_rows,
    sort_and_number,
    with_lag,
)
from catchment.operators.overlap import count_shared_members
from catchment.operators.proximity import find_pairs_within_radius
from catchment.operators.spelling import find_similar_texts
from catchment.plans.locations.neighbours import find_nearest_competitors
from catchment.session import settings
from tests.edge_tables import INVALID_POSITIONS, TOWN_COORDINATES
from tests.support import (
    approx_if_float,
    to_multiset,
    get_cell_code,
    create_df,
    haversine_metres,
)


@pytest.fixture
def dice():
    return random.Random(11)


def brute_force_geofence(lat, lon, reach):
    for north, east in product(range(-reach, reach + 1), repeat=2):
        row, col = math.floor(lat * 10_000) + north, math.floor(lon * 10_000) + east
        nearest = [
            min(max(coord, index / 10_000), (index + 1) / 10_000)
            for coord, index in ((lat, row), (lon, col))
        ]
        if -900_000 <= row < 900_000 and haversine_metres(lat, lon, *nearest) <= 91.44:
            yield get_cell_code(lat, lon, north, east)


def generate_random_positions(rng, spread_degrees, count):
    """Yield random positions around each town, widening the longitude spread towards the poles."""
    for (lat, lon), _ in product(TOWN_COORDINATES, range(count)):
        lon_offset = rng.uniform(-1, 1) * min(
            180, spread_degrees / math.cos(math.radians(lat))
        )
        yield min(
            max(lat + rng.uniform(-spread_degrees, spread_degrees), -90.0), 89.9999999
        ), (lon + lon_offset + 180) % 360 - 180


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_null_safe_join_is_opt_in(spark):
    df = create_df(spark, "k int", [(1,), (2,), (None,), (0,)])
    lookup_df = create_df(spark, "k int, v string", [(1, "one"), (None, "null")])
    assert to_multiset(lookup(df, lookup_df, "k", "left")) == to_multiset(
        [(1, "one"), (2, None), (None, None), (0, None)]
    )
    assert to_multiset(lookup(df, lookup_df, "k", nulls_match=True)) == to_multiset(
        [(1, "one"), (None, "null")]
    )
    assert to_multiset(semi_join(df, lookup_df.union(lookup_df), "k")) == to_multiset(
        [(1,)]
    )
    assert to_multiset(anti_join(df, lookup_df, "k")) == to_multiset(
        [(2,), (None,), (0,)]
    )


@pytest.mark.parametrize("reach", [3, 14, 40])
def test_geofences_at_poles_and_antimeridian(spark, reach):
    positions = [
        (n, *position)
        for n, position in enumerate(TOWN_COORDINATES + INVALID_POSITIONS)
    ]
    locations_df = create_df(spark, "id int, lat double, lon double", positions)
    expected = to_multiset(
        (n, cell)
        for n, town in enumerate(TOWN_COORDINATES)
        for cell in brute_force_geofence(*town, reach)
    )
    assert (
        to_multiset(
            explode_geofence_cells(locations_df, "id", reach=reach).select(
                "id", "grid_cell_id"
            )
        )
        == expected
    )

    nearby_cells = {
        (get_cell_code(*town, *offset),)
        for town in TOWN_COORDINATES
        for offset in product(range(-12, 13), range(-45, 46))
    }
    observed_df = create_df(spark, "grid_cell_id bigint", [*nearby_cells, (None,)])
    assert (
        to_multiset(
            match_geofences(observed_df, locations_df, reach=reach).select(
                "id", "grid_cell_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize("radius", [30.0, 5_000.0, 3_000_000.0])
def test_radius_search_finds_all_pairs_at_every_latitude(spark, dice, radius):
    points = [
        (n, *position)
        for n, position in enumerate(
            generate_random_positions(dice, radius / 50_000, 30)
        )
    ]
    left_df = create_df(spark, "a int, lat double, lon double", points)
    result_df = find_pairs_within_radius(
        left_df, left_df.toDF("b", "near_lat", "near_lon"), radius
    )
    distances = {
        (a[0], b[0]): haversine_metres(*a[1:], *b[1:])
        for a, b in product(points, repeat=2)
    }
    expected = {
        pair: distance for pair, distance in distances.items() if distance <= radius
    }
    assert len(points) * 2 < len(expected) < len(distances) / 2
    rows = result_df.collect()
    assert len(rows) == len(expected)
    assert {(row.a, row.b): row.distance_m for row in rows} == pytest.approx(expected)


@pytest.mark.parametrize("number", [number_rows, sort_and_number])
def test_row_numbers_are_consecutive_within_groups(spark, dice, many_slices, number):
    rows = [
        (
            dice.choice(["hot", "hot", "cold", None]),
            dice.choice([None, 0, dice.randrange(99)]),
        )
        for _ in range(900)
    ]
    counts, expected = Counter(), []
    for key, value in sorted(rows, key=lambda row: (row[1] is None, row[1])):
        counts[key] += 1
        expected.append((key, value, counts[key]))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        numbered_df = number(
            create_df(spark, "k string, v int", rows).repartition(5), ["k"], ["v"], "n"
        )
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_row_numbers_for_small_composite_key_groups_span_partitions_and_batches(
    spark, dice, many_slices
):
    groups = product([None, "", *"abcdef"], [None, *range(12)])
    expected = [
        (*group, row_number, row_number)
        for group in groups
        for row_number in range(1, dice.randrange(1, 9))
    ]
    df = create_df(
        spark, "k string, j int, v int", [row[:3] for row in expected]
    ).repartition(5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert to_multiset(sort_and_number(df, ["k", "j"], ["v"], "n")) == to_multiset(
            expected
        )


@pytest.mark.parametrize("count", [0, 900])
def test_global_row_numbers_are_consecutive(spark, dice, many_slices, count):
    values = [dice.choice([None, 0, dice.randrange(99)]) for _ in range(count)]
    numbered_df = with_global_row_number(
        create_df(spark, "v int", zip(values)).repartition(5),
        ["v"],
        "n",
        first=2**31 - 9,
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert to_multiset(numbered_df.select("n", "v")) == to_multiset(
        enumerate(sorted_values, start=2**31 - 9)
    )


def test_lag_crosses_bucket_boundaries(spark, dice):
    tracks = {
        key: [
            (ts, dice.choice([None, ts])) for ts in sorted(dice.sample(range(300), 60))
        ]
        for key in "ab"
    }
    df = create_df(
        spark,
        "k string, ts int, v int",
        [(key, *point) for key, track in tracks.items() for point in track],
    )
    expected = [
        (key, *curr, prev[1])
        for key, track in tracks.items()
        for prev, curr in pairwise([(0, None), *track])
    ]
    assert to_multiset(
        with_lag(df, ["k"], asc("ts"), floor(F.col("ts") / 15), "v", "before")
    ) == to_multiset(expected)


def test_exact_quantiles_do_not_interpolate(spark):
    df = create_df(
        spark,
        "k int, v int",
        [(size, value) for size in range(1, 12) for value in range(1, size + 1)],
    )
    result_df = exact_quantiles(
        df, ["k"], "v", {"half": Fraction(1, 2), "most": Fraction(4, 5)}
    )
    assert to_multiset(result_df) == to_multiset(
        (size, size, (size + 1) // 2, (4 * size + 4) // 5) for size in range(1, 12)
    )


@pytest.mark.parametrize("node_type", ["bigint", "string"])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, dice, node_type
):
    nodes = [
        2**62 + n if node_type == "bigint" else f"n{n}"
        for n in dice.sample(range(1_000), 500)
    ]
    chain = nodes[:300]
    star = nodes[300:480]
    isolated = nodes[480:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star * 2),
        (isolated[0], isolated[0]),
        (isolated[1], None),
    ]
    graph = create_df(spark, f"id {node_type}", zip(nodes)), create_df(
        spark, f"a {node_type}, b {node_type}", edges
    )
    labelled_df = label_clusters(*graph, "id")
    components = [chain, star, *zip(isolated)]
    assert to_multiset(labelled_df) == to_multiset(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


@pytest.mark.parametrize("max_clump", [1, 1_000])
def test_sparse_proximity_edges_give_same_components_as_all_pairs(
    spark, dice, max_clump
):
    points = [
        (n, n % 2, *position)
        for n, position in enumerate(generate_random_positions(dice, 0.001, 100))
    ]
    pairs_in_range = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and haversine_metres(*a[2:], *b[2:]) <= 30
    ]
    nodes_df = create_df(spark, "id int, kind int, lat double, lon double", points)
    result_df = label_clusters(
        nodes_df, build_proximity_edges(nodes_df, "id", 30.0, ["kind"], max_clump), "id"
    )
    assert to_multiset(result_df) == to_multiset(
        label_clusters(nodes_df, create_df(spark, "a int, b int", pairs_in_range), "id")
    )


@pytest.mark.parametrize("max_crowd", [40, 1_000])
def test_nearest_competitors_in_dense_areas_match_brute_force(spark, dice, max_crowd):
    positions = [
        *generate_random_positions(dice, 0.08, 60),
        *generate_random_positions(dice, 0.003, 120),
    ]
    rows = [
        (n, dice.choice([1] * 12 + [2, 3]), *position)
        for n, position in enumerate(positions + positions[::9])
    ]
    expected = {}
    for n, list_id, *coords in rows:
        candidates = [
            (haversine_metres(*coords, *other_coords), other_id)
            for other_id, other_list_id, *other_coords in rows
            if other_list_id != list_id
        ]
        competitors = [candidate for candidate in candidates if candidate[0] <= 5_000]
        expected[n] = (
            len(competitors),
            approx_if_float(min(competitors)[0]) if competitors else None,
        )
    locations_df = create_df(
        spark, "location_id int, list_id int, lat double, lon double", rows
    )
    actual = find_nearest_competitors(locations_df, 5_000.0, max_crowd).collect()
    assert {row.location_id: (row.rivals, row.distance_m) for row in actual} == expected


def test_sessionize_splits_only_when_gap_is_exceeded(spark):
    intervals = [(-25, -25), (-15, -15), (-4, 100), (20, 30), (110, 110), (121, 121)]
    df = create_df(
        spark,
        "k int, start_ts bigint, end_ts bigint, n int",
        [(1, *interval, 1) for interval in intervals],
    )
    assert to_multiset(sessionize(df, ["k"], 10, sums=["n"])) == to_multiset(
        [(1, -25, -15, 2), (1, -4, 110, 3), (1, 121, 121, 1)]
    )


def test_time_range_joins_match_brute_force(spark, dice):
    probes = [(dice.randrange(4), dice.randrange(-150, 150)) for _ in range(400)]
    events = [(dice.randrange(3), dice.randrange(-150, 150), n) for n in range(90)]
    probes_df = create_df(spark, "k int, at bigint", probes)
    events_df = create_df(spark, "k int, ts bigint, id int", events)

    def get_events_between(key, start_ts, end_ts):
        return sorted(
            (ts, n) for k, ts, n in events if k == key and start_ts <= ts <= end_ts
        )

    recent = [
        (key, probe_ts, get_events_between(key, probe_ts - 10, probe_ts))
        for key, probe_ts in probes
    ]
    assert to_multiset(
        with_recent_events(probes_df, events_df, ["k"], "at", "ts", 10)
    ) == to_multiset(
        (key, probe_ts, len(matches), max(matches, default=None))
        for key, probe_ts, matches in recent
    )
    assert to_multiset(
        join_events_within(events_df, probes_df, ["k"], "ts", "at", 10).select(
            "id", "at", "lag_seconds"
        )
    ) == to_multiset(
        (n, probe_ts, probe_ts - ts)
        for _, probe_ts, matches in recent
        for ts, n in matches
    )
    assert to_multiset(
        with_event_nearby(probes_df, events_df, ["k"], "at", "ts", 4)
    ) == to_multiset(
        (key, probe_ts, bool(get_events_between(key, probe_ts - 4, probe_ts + 4)))
        for key, probe_ts in probes
    )


@pytest.mark.parametrize("bundle_groups", [3, 64])
def test_shared_member_counts_with_one_member_in_every_group(
    spark, dice, bundle_groups
):
    groups_by_member = {
        member: sorted(dice.sample(range(25), dice.randint(1, 4)))
        for member in range(80)
    } | {99: range(25)}
    df = create_df(
        spark,
        "m int, g int",
        [
            (member, group)
            for member, groups in groups_by_member.items()
            for group in groups
        ],
    )
    expected = Counter(
        pair for groups in groups_by_member.values() for pair in combinations(groups, 2)
    )
    assert to_multiset(
        count_shared_members(df, "m", "g", bundle_groups)
    ) == to_multiset((*pair, n) for pair, n in expected.items())


@pytest.mark.parametrize("max_direct_block", [0, 30, 1_000])
def test_fuzzy_match_finds_all_pairs_within_two_edits(spark, dice, max_direct_block):
    blocks = defaultdict(set)
    # Synthetic strings with random typos, with lengths on both sides of the segment boundaries.
    for length in (0, 2, 15, 16, 17, 32, 50):
        original = "".join(dice.choices("abé😀", k=length))
        for _ in range(25):
            text = original
            for _ in range(dice.randint(0, 2)):
                pos = dice.randint(0, len(text))
                text = (
                    text[:pos]
                    + dice.choice(["", *"abé😀"])
                    + text[pos + dice.randint(0, 1) :]
                )
            blocks[length == 50].add(text)
    df = create_df(
        spark,
        "block boolean, t string",
        [(block, t) for block, texts in blocks.items() for t in texts],
    )
    pairs = [
        (block, a, b)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
    ]
    expected = [
        (*pair, edits) for pair in pairs if (edits := edit_distance(*pair[1:])) <= 2
    ]
    assert to_multiset(
        find_similar_texts(df.union(df), ["block"], "t", max_direct_block)
    ) == to_multiset(expected)
