"""Tests for column expressions and their SQL equivalents against hand-computed values."""

import math

from pyspark.sql.functions import col, when

from catchment.functions.addresses import normalize_address, dwelling_type, postal_key
from catchment.functions.columns import floor_div, strict_greatest
from catchment.functions.devices import ipv4_to_long
from catchment.functions.grid import cell_id_from_position
from catchment.functions.sql import register_sql_functions
from catchment.functions.times import is_night, night_index, seconds_between
from catchment.operators.geofence import explode_geofence_cells
from tests.support import (
    approx_if_float,
    to_multiset,
    get_cell_code,
    create_df,
    haversine_metres,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def assert_expression_results(spark, schema, expression, cases):
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    results = [
        value
        for (value,) in create_df(spark, schema, inputs).select(expression).collect()
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_normalize_address_applies_rules_in_fixed_order(spark):
    cases = {
        " 12  oak\tst.": "12 OAK ST",
        "12 Oak St. ": "12 OAK ST.",
        "12 Oak St.\n": "12 OAK ST.",
        "1 Elm #  4..": "1 ELM UNIT 4.",
        "1 Élm": "1 ÉLM",
        None: None,
    }
    assert_expression_results(spark, "a string", normalize_address("a"), cases)


def test_dwelling_type_uses_first_matching_rule_on_raw_address(spark):
    cases = {
        "1 Elm apt #4": "APARTMENT",
        "1 Elm Ste2 Apt 3": "APARTMENT",
        "1 Elm Suite 2": "SUITE",
        "9 Unity Row": "UNIT",
        "PO Box 12 Unit A": "UNIT",
        "pobox5": "PO_BOX",
        "1 Elm Apt B": "SINGLE_FAMILY",
        "P.O. Box 5": "SINGLE_FAMILY",
        "1 Elm # 7": "SINGLE_FAMILY",
        "1 Elm\nApt 4": "SINGLE_FAMILY",
        "1 Adapt 4": "SINGLE_FAMILY",
    }
    assert_expression_results(spark, "a string", dwelling_type("a"), cases)


def test_postal_key_is_built_only_from_well_formed_zip_parts(spark):
    cases = {
        (None, "01234", "0001", "02"): "01234000102",
        ("", "01234", "0001", "02"): "01234000102",
        ("kept", "01234", "0001", "02"): "kept",
        ("", "01234\n", "0001", "02"): "",
        (None, "012345", "001", "02"): None,
        (None, "01234", "0001", None): None,
    }
    assert_expression_results(
        spark,
        "postal_code_ext string, zip5 string, zip4 string, zip2 string",
        postal_key(),
        cases,
    )


def test_ipv4_to_long_converts_only_valid_addresses(spark):
    valid = {
        "0.0.0.0": 0,
        "255.255.255.255": 2**32 - 1,
        "010.0.1.002": 10 * 2**24 + 258,
    }
    invalid = dict.fromkeys(
        [
            "256.0.0.1",
            "1.2.3",
            "1.2.3.4\n",
            " 1.2.3.4",
            "1.2.3.4:80",
            "1.2.3.0004",
            "::1",
            "",
            None,
        ]
    )
    assert_expression_results(spark, "a string", ipv4_to_long("a"), valid | invalid)


def test_cell_id_floors_coordinates_to_south_west_corner(spark):
    valid = {
        (-90.0, -180.0): 0,
        (89.99999, 179.99999): 6_479_999_999_999,
        (-0.00001, -0.00001): get_cell_code(0, 0, -1, -1),
    }
    invalid = dict.fromkeys(
        [(90.0, 0.0), (0.0, 180.0), (math.nan, 0.0), (0.0, -math.inf), (None, 0.0)]
    )
    assert_expression_results(
        spark, "lat double, lon double", cell_id_from_position(), valid | invalid
    )


def test_integer_arithmetic_handles_full_bigint_range(spark):
    assert_expression_results(
        spark,
        "a bigint",
        floor_div("a", 7),
        {n: n // 7 for n in (LOWEST, -8, -7, -1, 0, 6, HIGHEST)},
    )
    duration_cases = {
        (3, 1): -2,
        (LOWEST, 1): HIGHEST,
        (HIGHEST, -5): -HIGHEST,
        (None, 1): None,
    }
    assert_expression_results(
        spark, "a bigint, b bigint", seconds_between("a", "b"), duration_cases
    )


def test_night_index_spans_midnight(spark):
    night_by_hour = {-1: -1, 21: None, 22: 0, 24: 0, 29: 0, 30: None, 46: 1}
    cases = {
        hour * 3_600 + second: night
        for hour, night in night_by_hour.items()
        for second in (0, 3_599)
    }
    assert_expression_results(
        spark, "ts bigint", when(is_night("ts"), night_index("ts")), cases
    )


def test_strict_greatest_propagates_nulls(spark):
    cases = {(1, 2): 2, (2, 1): 2, (1, None): None, (None, 1): None}
    assert_expression_results(
        spark, "a int, b int", strict_greatest(col("a"), col("b")), cases
    )


def test_sql_functions_replace_existing_definitions_and_accept_any_grid_precision(
    spark,
):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION proximity_score(feet DOUBLE) RETURNS INT RETURN 0"
    )
    register_sql_functions(spark)
    calls = {
        "calc_distance(10, 20, 10, 20)": 0.0,
        "calc_distance(10, 20, -10, -160)": haversine_metres(10, 20, -10, -160),
        "calc_distance(91, 0, 0, 0)": None,
        "calc_distance_offset(40.123, -75.456, -2, 3, 2)": haversine_metres(
            40.123, -75.456, 40.105, -75.425
        ),
        "proximity_score(65.49)": 3,
        "proximity_score(65.5)": 4,
        "proximity_score(NULL)": 4,
        "normalize_address('1  elm #2.')": "1 ELM UNIT 2",
        "grid_encode(0.5, 179.5, 0, 1, 0)": 90 * 360,
        "grid_encode(89.5, 0, 1, 0, 0)": None,
        "ip_to_long('0.0.1.1')": 257,
    }
    results = spark.sql(f"SELECT {', '.join(calls)}").first()
    assert dict(zip(calls, results, strict=True)) == {
        call: approx_if_float(value) for call, value in calls.items()
    }


def test_sql_geofences_match_dataframe_api(spark):
    register_sql_functions(spark)
    places = create_df(
        spark,
        "id int, lat double, lon double",
        [(1, 40.00013, -75.00027), (2, 89.9996, 179.9999)],
    )
    sql_df = spark.sql(
        """SELECT id, grid_encode(lat, lon, offset_lat, offset_lon, 4) FROM {places}, grid_offsets_radius(14)
        WHERE grid_circle_intersects(lat, lon, offset_lat, offset_lon, 4, 91.44)""",
        places=places,
    )
    assert to_multiset(sql_df) == to_multiset(
        explode_geofence_cells(places, "id").select("id", "grid_cell_id")
    )
