"""Typed record layouts for tab-separated lines, with strict validation to keep invalid values out of tables.

Spark's CSV reader skips blank lines, interprets quotes and parses numbers and dates leniently. Lines are
therefore read as plain text and split here, with no trimming, quoting or escaping.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    size,
    split,
    when,
)

from catchment.functions.text import is_full_match

NULL_MARKERS = ("", r"\N")
REJECT_REASON = "reject_reason"

# The required format for each type. Eighteen digits always fit in a bigint, and year 0000 is invalid.
VALUE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


@dataclass(frozen=True)
class Field:
    """A nullable column. String fields may have a maximum length in characters."""

    name: str
    type: Literal["string", "bigint", "date"]
    max_length: int | None = None

    def parse(self, raw_value: Column) -> Column:
        """Parse a string as this field's type, returning null for null markers and malformed values."""
        if self.type == "string":
            return when(~raw_value.isin(*NULL_MARKERS), raw_value)
        return when(
            is_full_match(raw_value, VALUE_PATTERNS[self.type]),
            raw_value.try_cast(self.type),
        )

    def fault(self, has_raw_value: Column) -> Column:
        """Validate the parsed column, returning the reject reason or null if the value is valid."""
        reason = when(has_raw_value & isnull(self.name), f"{self.name} malformed")
        if self.max_length is None:
            return reason
        return reason.when(length(self.name) > self.max_length, f"{self.name} too long")


@dataclass(frozen=True)
class RecordLayout:
    """The ordered fields of a tab-separated record."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def parse(self, lines_df: DataFrame, line_col: str) -> DataFrame:
        """Parse ``line_col`` into typed columns and add ``reject_reason``, which is null for valid lines."""
        # Wrapping the split in a generator evaluates it once; a downstream filter would recompute a plain split.
        split_df = lines_df.withColumn("_pieces", explode(array(split(line_col, "\t"))))
        raw_values = {
            field: get("_pieces", position)
            for position, field in enumerate(self.fields)
        }
        field_count_error = when(
            size("_pieces") != len(self.fields), "wrong number of fields"
        )
        field_errors = [
            field.fault(~raw_value.isin(*NULL_MARKERS))
            for field, raw_value in raw_values.items()
        ]
        return (
            split_df.withColumns(
                {
                    field.name: field.parse(raw_value)
                    for field, raw_value in raw_values.items()
                }
            )
            .withColumn(REJECT_REASON, coalesce(field_count_error, *field_errors))
            .drop("_pieces")
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast and validate the columns of ``df`` by position, keeping the originals as ``given_<field>``."""
        raw_cols = {field: f"given_{field.name}" for field in self.fields}
        field_errors = [
            field.fault(isnotnull(column)) for field, column in raw_cols.items()
        ]
        return (
            df.toDF(*raw_cols.values())
            .withColumns(
                {
                    field.name: col(column).try_cast(field.type)
                    for field, column in raw_cols.items()
                }
            )
            .withColumn(REJECT_REASON, coalesce(*field_errors))
        )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed layout validation."""
    return validated_df.filter(isnull(REJECT_REASON)).drop(REJECT_REASON)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed layout validation, with their reject reason."""
    return validated_df.filter(isnotnull(REJECT_REASON))
