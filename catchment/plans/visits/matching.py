"""Rules for matching device signals to locations, shared by all visit-based jobs."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from catchment.functions.columns import nulls_last_key
from catchment.functions.devices import is_valid_device_id
from catchment.operators.geofence import match_geofences
from catchment.sources.tables import Tables

# Status codes of active locations, and the only signal source precise enough for visit attribution.
IN_USE_STATUSES = (0, 2, 3, 5)
PRIMARY_SOURCE = "primary"


@dataclass(frozen=True)
class Flight:
    """A campaign flight: the targeted location lists and an inclusive date range."""

    list_ids: tuple[int, ...]
    start: date
    end: date

    def __str__(self) -> str:
        return f"{','.join(map(str, self.list_ids))}:{self.start}:{self.end}"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a flight from ``<list id>,<list id>...:<start date>:<end date>``."""
        list_ids, start, end = text.split(":")
        return cls(
            tuple(map(int, list_ids.split(","))),
            date.fromisoformat(start),
            date.fromisoformat(end),
        )

    def locations(self, tables: Tables) -> DataFrame:
        """Return the locations in the flight's lists."""
        return tables["target_locations"].filter(col("list_id").isin(*self.list_ids))

    def signals(self, tables: Tables) -> DataFrame:
        """Return the signals whose ``observation_date`` is within the flight's date range."""
        return tables["device_signals"].filter(
            col("observation_date").between(self.start, self.end)
        )

    def matches(self, tables: Tables) -> DataFrame:
        """Match the flight's signals to the geofences of its locations."""
        return match_signals(self.signals(tables), self.locations(tables))

    def visitors(self, tables: Tables) -> DataFrame:
        """Return the distinct valid device IDs seen at any of the flight's locations within its date range."""
        combined_list = self.locations(tables).withColumn("list_id", lit(0))
        return list_visitors(self.signals(tables), combined_list).select("device_id")


DEFAULT_FLIGHT = Flight(list_ids=(5627,), start=date(2020, 1, 1), end=date(2020, 1, 31))


def filter_locations_in_use(locations: DataFrame) -> DataFrame:
    """Return the locations with an active status."""
    return locations.filter(col("status").isin(*IN_USE_STATUSES))


def filter_primary_signals(signals: DataFrame) -> DataFrame:
    """Return the primary-source signals, the only ones eligible for visit attribution."""
    return signals.filter(col("source_type") == PRIMARY_SOURCE)


def match_signals(signals: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each primary signal to every active location whose geofence contains it, keeping both sides' columns."""
    return match_geofences(
        filter_primary_signals(signals), filter_locations_in_use(locations)
    )


def get_all_matches(tables: Tables) -> DataFrame:
    """Return the geofence matches across all lists and dates."""
    return match_signals(tables["device_signals"], tables["target_locations"])


def get_distinct_list_positions(locations: DataFrame) -> DataFrame:
    """Return the distinct coordinates of each list's active locations, so duplicates are matched only once."""
    return (
        filter_locations_in_use(locations)
        .select("list_id", "lat", "lon")
        .dropna()
        .distinct()
    )


def list_visitors(
    signals: DataFrame, locations: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the distinct matched combinations of ``list_id``, valid ``device_id`` and the signals' ``extra_cols``."""
    matches = match_geofences(
        filter_primary_signals(signals).filter(is_valid_device_id()),
        get_distinct_list_positions(locations),
    )
    return matches.select("list_id", "device_id", *extra_cols).distinct()


def get_earliest_matches(matches: DataFrame) -> DataFrame:
    """Return the timestamp and cell of the earliest match per device and location.

    Null timestamps sort last, and ties are broken by cell. This uses an aggregation rather than a window,
    so high-volume devices are partially aggregated before the shuffle.
    """
    earliest_match = F.min(nulls_last_key("observation_ts", "grid_cell_id")).alias(
        "first"
    )
    visits = matches.groupBy("device_id", "location_id").agg(earliest_match)
    return visits.select(
        "device_id", "location_id", "first.observation_ts", "first.grid_cell_id"
    )
