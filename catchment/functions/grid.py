"""The spatial grid that signals are reported on: cells of 0.0001 degrees, about 11 m north to south.

Rows are indexed from the equator and columns from the prime meridian, so both may be negative. Cell IDs
are assigned in row-major order from the south-west corner of the grid.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from catchment.functions.geo import (
    FEET_PER_METRE,
    METRES_PER_DEGREE,
    Position,
    proximity_tier,
)

GRID_ACCURACY = 4
CELLS_PER_DEGREE = 10**GRID_ACCURACY
GRID_ROWS = 180 * CELLS_PER_DEGREE
GRID_COLS = 360 * CELLS_PER_DEGREE
MAX_CELL_DIAGONAL_M = math.sqrt(2) * METRES_PER_DEGREE / CELLS_PER_DEGREE


class Cell(NamedTuple):
    """Grid row and column indices, each a column name or parenthesized expression, at ``scale`` cells per degree."""

    row: str
    col: str
    scale: int | str = CELLS_PER_DEGREE

    @classmethod
    def holding(cls, point: Position, scale: int | str = CELLS_PER_DEGREE) -> Cell:
        """Return the cell that contains a valid position."""
        return cls(
            f"floor({point.lat} * {scale})", f"floor({point.lon} * {scale})", scale
        )

    @classmethod
    def decode(cls, cell_id: str = "grid_cell_id") -> Cell:
        """Decode a valid cell ID into its row and column."""
        return cls(
            f"({cell_id} div {GRID_COLS} - {GRID_ROWS // 2})",
            f"({cell_id} % {GRID_COLS} - {GRID_COLS // 2})",
        )

    def code(self) -> str:
        """Return SQL for the cell ID. Columns wrap at the antimeridian; a row beyond a pole gives an invalid ID."""
        row, col, scale = self
        return f"(({row} + 90 * {scale}) * (360 * {scale}) + pmod({col} + 180 * {scale}, 360 * {scale}))"

    def is_on_map(self) -> str:
        """Return SQL that checks whether the row lies between the poles."""
        return f"({self.row} >= -90 * {self.scale} AND {self.row} < 90 * {self.scale})"

    def moved(self, row_offset: int | str, col_offset: int | str) -> Cell:
        """Return the cell ``row_offset`` rows to the north and ``col_offset`` columns to the east."""
        return Cell(
            f"({self.row} + {row_offset})", f"({self.col} + {col_offset})", self.scale
        )

    def coarser(self, factor: int | str) -> Cell:
        """Return the parent cell in a coarser grid whose cells each span ``factor`` by ``factor`` cells."""
        return Cell(
            f"floor({self.row} / {factor})",
            f"floor({self.col} / {factor})",
            f"({self.scale} div {factor})",
        )

    def centre(self) -> Position:
        """Return the cell's midpoint."""
        return Position(
            *(f"(({index} + 0.5D) / {self.scale})" for index in (self.row, self.col))
        )

    def nearest_to(self, point: Position) -> Position:
        """Clamp a position to the cell's bounds, using the unwrapped column index."""
        return Position(
            self._clamp(point.lat, self.row), self._clamp(point.lon, self.col)
        )

    def columns(self, prefix: str) -> tuple[Column, Column]:
        """Return the indices as columns named ``<prefix>_row`` and ``<prefix>_col``."""
        return expr(f"{self.row} AS {prefix}_row"), expr(f"{self.col} AS {prefix}_col")

    def _clamp(self, degrees: str, index: str) -> str:
        return f"least(greatest({degrees}, {index} / {self.scale}), ({index} + 1) / {self.scale})"


def is_valid_cell_sql(cell_id: str) -> str:
    """Return SQL that checks whether a cell ID is within the grid's range."""
    return f"({cell_id} >= 0 AND {cell_id} < {GRID_ROWS * GRID_COLS})"


def is_valid_cell() -> Column:
    """Check that ``grid_cell_id`` is within the grid's range."""
    return expr(is_valid_cell_sql("grid_cell_id"))


def cell_id_from_position() -> Column:
    """Return the ID of the cell that contains ``lat`` and ``lon``, or null for an invalid position."""
    return expr(f"if({Position().is_valid()}, {Cell.holding(Position()).code()}, NULL)")


def distance_to_cell() -> Column:
    """Return the distance in metres from ``lat`` and ``lon`` to the centre of ``grid_cell_id``."""
    return expr(Position().metres_to(Cell.decode().centre()))


def cell_proximity_tier() -> Column:
    """Return the proximity tier for the distance from ``lat`` and ``lon`` to the centre of ``grid_cell_id``."""
    return expr(
        proximity_tier(
            f"{Position().metres_to(Cell.decode().centre())} * {FEET_PER_METRE}D"
        )
    )
