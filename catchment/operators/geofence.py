"""Geofences: the grid cells around a position in which a signal counts as a visit.

A cell belongs to a geofence if it is at most ``reach`` rows and columns from the center cell and its
nearest point lies within 300 feet. Columns wrap at the antimeridian and rows end at the poles. An invalid
position has no geofence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from catchment.functions.geo import Position, has_valid_position
from catchment.functions.grid import GRID_COLS, Cell, is_valid_cell
from catchment.operators.joins import repartition_across_cores
from catchment.sources.scratch import materialize

GEOFENCE_RADIUS_M = 91.44
VISIT_MAX_CELL_OFFSET = 14

# Signals and places are joined on square blocks of cells. The block size must divide the grid width evenly.
_BLOCK_SIDE_CELLS = 32
_CENTER_CELL = Cell("own_row", "own_col")
_OBSERVED_CELL = Cell("seen_row", "seen_col")


def explode_geofence_cells(
    places: DataFrame, id_col: str, reach: int = VISIT_MAX_CELL_OFFSET
) -> DataFrame:
    """Return one row per place and cell of the geofence around its ``lat`` and ``lon``.

    Adds ``grid_cell_id`` and the cell's row and column offsets, ``offset_lat`` and ``offset_lon``.
    """
    center_column_cell = _CENTER_CELL.moved("offset_lat", 0)
    cell = _CENTER_CELL.moved("offset_lat", "offset_lon")
    offsets_sql = f"explode(sequence(-{reach}, {reach}))"
    return (
        repartition_across_cores(_with_center_cell(places), id_col)
        .selectExpr("*", f"{offsets_sql} AS offset_lat")
        .filter(
            f"{cell.is_on_map()} AND {_intersects_geofence_sql(center_column_cell)}"
        )
        .selectExpr("*", f"{offsets_sql} AS offset_lon")
        .filter(_intersects_geofence_sql(cell))
        .selectExpr(
            *places.columns,
            "offset_lat",
            "offset_lon",
            f"{cell.code()} AS grid_cell_id",
        )
    )


def match_geofences(
    observations: DataFrame,
    places: DataFrame,
    on: Sequence[str] = (),
    reach: int = VISIT_MAX_CELL_OFFSET,
) -> DataFrame:
    """Join observations to each place whose geofence contains their ``grid_cell_id`` and whose ``on`` keys match.

    Equivalent to a join with ``explode_geofence_cells``, but without enumerating the cells. Each place is
    replicated once per block it overlaps, at most four times rather than about three hundred, so much
    larger location lists can still be broadcast and the signals need no shuffle.
    """
    first_block = _CENTER_CELL.moved(-reach, -reach).coarser(_BLOCK_SIDE_CELLS)
    last_block = _CENTER_CELL.moved(reach, reach).coarser(_BLOCK_SIDE_CELLS)
    place_blocks = (
        _with_center_cell(places)
        .selectExpr(
            "*", f"explode(sequence({first_block.row}, {last_block.row})) AS block_row"
        )
        .selectExpr(
            "*", f"explode(sequence({first_block.col}, {last_block.col})) AS block_col"
        )
        .selectExpr(
            *places.columns,
            _CENTER_CELL.row,
            _CENTER_CELL.col,
            _block_id_sql(Cell("block_row", "block_col")),
        )
    )
    east_offset = (
        f"pmod({_OBSERVED_CELL.col} - {_CENTER_CELL.col} + {reach}, {GRID_COLS})"
    )
    unwrapped_cell = Cell(
        _OBSERVED_CELL.row, f"({_CENTER_CELL.col} - {reach} + {east_offset})"
    )
    return (
        observations.filter(is_valid_cell())
        .select("*", *Cell.decode().columns("seen"))
        .selectExpr("*", _block_id_sql(_OBSERVED_CELL.coarser(_BLOCK_SIDE_CELLS)))
        .join(place_blocks, ["_block", *on])
        .filter(
            f"abs({_OBSERVED_CELL.row} - {_CENTER_CELL.row}) <= {reach} AND {east_offset} <= {2 * reach}"
        )
        .filter(_intersects_geofence_sql(unwrapped_cell))
        .drop(
            "_block",
            _CENTER_CELL.row,
            _CENTER_CELL.col,
            _OBSERVED_CELL.row,
            _OBSERVED_CELL.col,
        )
    )


def count_shared_cells(
    pairs: DataFrame, places: DataFrame, id_col: str, reach: int = VISIT_MAX_CELL_OFFSET
) -> DataFrame:
    """Return the place pairs (``<id>_a``, ``<id>_b``) whose geofences overlap, with a ``shared_cells`` count.

    Each grid row of a geofence is a contiguous column range, so the overlap is computed by intersecting ranges.
    """
    cell = Cell.holding(Position()).moved("offset_lat", "offset_lon")
    cells = explode_geofence_cells(places, id_col, reach).select(
        id_col, *cell.columns("cell")
    )
    ranges = materialize(
        cells.groupBy(id_col, "cell_row").agg(F.min("cell_col"), count("*"))
    )
    ranges_a, ranges_b = (
        ranges.toDF(f"{id_col}_{side}", "_row", f"_west_{side}", f"_width_{side}")
        for side in "ab"
    )
    offset = (
        f"(pmod(_west_b - _west_a + {GRID_COLS // 2}, {GRID_COLS}) - {GRID_COLS // 2})"
    )
    overlap = expr(
        f"greatest(least(_width_a, {offset} + _width_b) - greatest({offset}, 0), 0)"
    )
    return (
        pairs.join(ranges_a, f"{id_col}_a")
        .join(ranges_b, [f"{id_col}_b", "_row"])
        .groupBy(*pairs.columns)
        .agg(F.sum(overlap).alias("shared_cells"))
        .filter(col("shared_cells") > 0)
    )


def _with_center_cell(places: DataFrame) -> DataFrame:
    return places.filter(has_valid_position()).select(
        "*", *Cell.holding(Position()).columns("own")
    )


def _intersects_geofence_sql(cell: Cell) -> str:
    return Position().is_within(GEOFENCE_RADIUS_M, cell.nearest_to(Position()))


def _block_id_sql(block: Cell) -> str:
    blocks_per_row = GRID_COLS // _BLOCK_SIDE_CELLS
    return f"{block.row} * {blocks_per_row} + pmod({block.col}, {blocks_per_row}) AS _block"
