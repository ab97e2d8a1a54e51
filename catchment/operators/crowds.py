"""Radius queries that avoid enumerating all pairs in dense areas.

When thousands of distinct positions are within range of each other, there are too many pairs to generate.
These operators aggregate the positions in a small grid square wherever its extent cannot affect the result,
and expand the square only where it can. The results are exact.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hypot, lit, min_by, when

from catchment.functions.geo import METRES_PER_DEGREE, Position
from catchment.functions.grid import Cell
from catchment.operators.components import filter_cross_component_edges
from catchment.operators.joins import lookup
from catchment.operators.proximity import NEAR_POSITION, find_pairs_within_radius
from catchment.sources.scratch import materialize

# Up to this many positions per radius-sized square, or per clique, a direct pairwise join is cheaper.
MAX_DENSE_POINTS = 4_000
MAX_CLIQUE_SIZE = 100

# Squares are subdivided 4x4 until they hold at most this fraction of the density threshold, or are micrometres wide.
_SUBDIVISIONS = 4
_LEAF_FRACTION = 1 / 64
_MAX_SCALE = 2**36
# Added to every extent so that floating-point rounding cannot affect the result.
_MARGIN_M = 1e-6
_SQUARE_KEYS = ["square_row", "square_col"]


def find_aggregated_pairs(
    points: DataFrame,
    neighbors: DataFrame,
    radius_m: float,
    label_col: str,
    on: Sequence[str] = (),
    max_dense_points: int = MAX_DENSE_POINTS,
) -> DataFrame:
    """Return enough pairs to sum the weight in range and find the nearest neighbor with a different label.

    This is a partially aggregated form of ``find_pairs_within_radius``. ``neighbors`` holds distinct positions
    with their ``weight``, ``lowest_label`` and ``highest_label``, which are compared with the point's
    ``label_col``. In dense areas, a square that is fully in range yields a single row with only its weight.
    A square is expanded only if it crosses the radius boundary or may contain the nearest neighbor with a
    different label.
    """
    scales = _get_subdivision_scales(neighbors, radius_m, on, max_dense_points)
    if not scales:
        return find_pairs_within_radius(points, neighbors, radius_m, on)

    levels = [_summarize_squares(neighbors, scale, on) for scale in scales] + [
        neighbors
    ]
    min_distance = col("distance_m") - col("extent_m")
    max_distance = col("distance_m") + col("extent_m")
    has_other_label = (col("lowest_label") != col(label_col)) | (
        col("highest_label") != col(label_col)
    )
    nearest_upper_bound = F.min(when(has_other_label, max_distance)).over(
        Window.partitionBy(*points.columns)
    )
    flags = {
        "counts_whole": col("is_uncounted") & (max_distance <= radius_m),
        "is_uncounted": col("is_uncounted") & (max_distance > radius_m),
        "may_be_nearest": has_other_label & (min_distance <= nearest_upper_bound),
    }

    pairs = find_pairs_within_radius(
        points, levels[0], radius_m + METRES_PER_DEGREE / scales[0], on
    )
    pairs = pairs.withColumn("is_uncounted", lit(True))
    contained_squares = []
    for scale, next_level in zip(scales, levels[1:], strict=True):
        flagged = materialize(
            pairs.filter(min_distance <= radius_m)
            .withColumns(flags)
            .filter(" OR ".join(flags))
        )
        contained_squares.append(
            flagged.filter("counts_whole").select(*points.columns, "weight")
        )
        pairs = (
            flagged.filter("is_uncounted OR may_be_nearest")
            .select(
                *points.columns, "is_uncounted", *_square_columns(NEAR_POSITION, scale)
            )
            .join(
                next_level.select("*", *_square_columns(NEAR_POSITION, scale)),
                [*_SQUARE_KEYS, *on],
            )
            .withColumn("distance_m", expr(Position().metres_to(NEAR_POSITION)))
        )
    leaf_pairs = pairs.filter(col("distance_m") <= radius_m).withColumn(
        "weight", expr("if(is_uncounted, weight, 0)")
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union, contained_squares, leaf_pairs.drop("is_uncounted", *_SQUARE_KEYS)
    )


def build_proximity_edges(
    points: DataFrame,
    node_col: str,
    radius_m: float,
    on: Sequence[str] = (),
    max_clique_size: int = MAX_CLIQUE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full set of pairs in range.

    Points are grouped into cliques: squares small enough that all their points are in range of each other. Two
    cliques are linked if their representatives are in range. Their other points are compared only if the
    representatives are out of range by no more than the cliques' extents. If any clique is large, pairs that
    are already connected through direct edges are skipped as well.
    """
    scale = math.floor(math.sqrt(2) * METRES_PER_DEGREE / (radius_m - _MARGIN_M)) + 1
    binned = points.select(
        *on, node_col, "lat", "lon", *_square_columns(Position(), scale)
    )
    representatives = binned.groupBy(*on, *_SQUARE_KEYS).agg(
        F.min(node_col).alias("a"),
        min_by("lat", node_col).alias(NEAR_POSITION.lat),
        min_by("lon", node_col).alias(NEAR_POSITION.lon),
    )
    members = materialize(lookup(binned, representatives, [*on, *_SQUARE_KEYS]))
    distance = expr(Position().metres_to(NEAR_POSITION))
    cliques = members.groupBy(*on, "a", *NEAR_POSITION).agg(
        F.max(distance) + _MARGIN_M, count("*")
    )
    cliques_a = cliques.toDF(*on, "a", "lat", "lon", "m_a", "size_a")
    cliques_b = cliques.toDF(*on, "b", *NEAR_POSITION, "m_b", "size_b")
    candidates = find_pairs_within_radius(
        cliques_a, cliques_b, 3 * radius_m, on
    ).filter(f"a < b AND distance_m <= {radius_m}D + m_a + m_b")

    direct_edges = candidates.filter(col("distance_m") <= radius_m)
    borderline_edges = candidates.filter(col("distance_m") > radius_m)
    if not cliques_a.filter(col("size_a") > max_clique_size).isEmpty():
        borderline_edges = filter_cross_component_edges(borderline_edges, direct_edges)
    positions = members.select("a", "lat", "lon").distinct()
    join_condition = (col("b") == col("partner")) & (distance <= radius_m)
    verified_edges = (
        borderline_edges.select("a", "b")
        .join(positions, "a")
        .join(positions.toDF("partner", *NEAR_POSITION), join_condition, "left_semi")
    )
    return (
        members.select("a", col(node_col).alias("b"))
        .union(direct_edges.select("a", "b"))
        .union(verified_edges.select("a", "b"))
    )


def _square_columns(point: Position, scale: int) -> tuple[Column, Column]:
    return Cell.holding(point, scale).columns("square")


def _get_subdivision_scales(
    neighbors: DataFrame, radius_m: float, on: Sequence[str], max_dense_points: int
) -> list[int]:
    """Return the squares per degree at each level, starting about one radius high, or [] if no square is dense."""
    scales, threshold = [], max_dense_points
    scale = 2 ** max(math.ceil(math.log2(METRES_PER_DEGREE / radius_m)), 0)
    while scale < _MAX_SCALE:
        if (
            neighbors.groupBy(*on, *_square_columns(NEAR_POSITION, scale))
            .count()
            .filter(col("count") > threshold)
            .isEmpty()
        ):
            break
        scales.append(scale)
        scale = scale * _SUBDIVISIONS
        threshold = math.ceil(max_dense_points * _LEAF_FRACTION)
    return [*scales, scale] if scales else []


def _summarize_squares(
    neighbors: DataFrame, scale: int, on: Sequence[str]
) -> DataFrame:
    """Aggregate each square to the center of its points' bounding box, with an upper bound on their distance from it."""
    half_diagonal = (
        hypot(*(F.max(axis) - F.min(axis) for axis in NEAR_POSITION))
        * METRES_PER_DEGREE
        / 2
    )
    squares = neighbors.groupBy(*on, *_square_columns(NEAR_POSITION, scale)).agg(
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in NEAR_POSITION),
        (half_diagonal + _MARGIN_M).alias("extent_m"),
        F.sum("weight").alias("weight"),
        F.min("lowest_label").alias("lowest_label"),
        F.max("highest_label").alias("highest_label"),
    )
    return squares.drop(*_SQUARE_KEYS)
