"""Arithmetic on epoch seconds. Days and hours are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, try_subtract, when

from catchment.functions.columns import ColumnOrName, as_column, floor_div

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6

_BIGINT_MAX = 2**63 - 1


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(floor_div(ts, SECONDS_PER_HOUR), lit(24))


def is_night(ts: ColumnOrName) -> Column:
    """Check whether the timestamp falls in the night hours, when people are usually at home."""
    return ~hour_of_day(ts).between(NIGHT_END_HOUR, NIGHT_START_HOUR - 1)


def night_index(ts: ColumnOrName) -> Column:
    """Return a day index that rolls over at ``NIGHT_END_HOUR``, so that a night is not split at midnight."""
    return floor_div(floor_div(ts, SECONDS_PER_HOUR) - NIGHT_END_HOUR, 24)


def seconds_between(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return ``end_ts - start_ts``, saturating on bigint overflow so that an extreme timestamp cannot fail a job."""
    start_ts = as_column(start_ts)
    end_ts = as_column(end_ts)
    saturated = when(end_ts > start_ts, _BIGINT_MAX).when(
        end_ts < start_ts, -_BIGINT_MAX
    )
    return coalesce(try_subtract(end_ts, start_ts), saturated)


def ingestion_delay_seconds() -> Column:
    """Return the number of seconds a signal took to reach the collector."""
    return seconds_between("observation_ts", "received_ts")
