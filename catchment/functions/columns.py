"""General-purpose expressions whose null handling or rounding differs from Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full bigint range."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def strict_greatest(left: Column, right: Column) -> Column:
    """Return the greater value, or null if either is null. Spark's ``greatest`` skips nulls instead."""
    return when(left >= right, left).when(left < right, right)


def nulls_last_key(value: ColumnOrName, *tie_breakers: ColumnOrName) -> Column:
    """Build a sort key for ``min`` and ``min_by`` that orders a null ``value`` last."""
    return struct(as_column(value).isNull().alias("is_missing"), value, *tie_breakers)


def deterministic_max_by(value: str, score: str) -> Column:
    """Aggregate to the ``value`` with the highest ``score``. Unlike ``max_by``, break ties by lowest value."""
    return F.min(struct(-col(score), value))[value]
