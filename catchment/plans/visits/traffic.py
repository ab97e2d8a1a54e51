"""Traffic metrics for the locations of all lists: dwell time, footfall and trade areas."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from catchment.functions.devices import is_valid_device_id
from catchment.functions.grid import distance_to_cell
from catchment.functions.times import (
    SECONDS_PER_HOUR,
    NIGHT_END_HOUR,
    hour_of_day,
    night_index,
)
from catchment.operators.geofence import match_geofences
from catchment.operators.intervals import sessionize
from catchment.operators.joins import lookup
from catchment.operators.ordering import exact_quantiles
from catchment.operators.overlap import count_shared_members
from catchment.plans.audiences.feeds import filter_addressable
from catchment.plans.households.homes import infer_home_cells
from catchment.plans.visits.matching import (
    get_all_matches,
    list_visitors,
    filter_locations_in_use,
    filter_primary_signals,
)
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

VISIT_KEY = ("device_id", "location_id")
VISIT_GAP_SECONDS = 1_800
TREND_DAYS = 7
MIN_REGULAR_DAYS = 8
REGULAR_PERIOD_DAYS = 28
MIN_SHIFT_SECONDS = 2 * SECONDS_PER_HOUR
MIN_ROLE_DAYS = 3
TRADE_AREA_QUANTILES = {"median_m": Fraction(1, 2), "p80_m": Fraction(4, 5)}


def matches_to_spans(matches: DataFrame) -> DataFrame:
    """Convert timestamped matches with a valid device ID to zero-length intervals for sessionization."""
    ts = col("observation_ts")
    valid_matches = matches.filter(is_valid_device_id() & ts.isNotNull())
    return valid_matches.select(*VISIT_KEY, ts.alias("start_ts"), ts.alias("end_ts"))


def sessionize_visits(
    matches: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize matches by device and location. An inactivity gap longer than ``gap_seconds`` ends a visit."""
    pings = matches_to_spans(matches).distinct().withColumn("pings", lit(1))
    dwell_seconds = (col("end_ts") - col("start_ts")).alias("dwell_seconds")
    visits = sessionize(pings, VISIT_KEY, gap_seconds, sums=["pings"])
    return visits.select(*VISIT_KEY, "start_ts", "end_ts", dwell_seconds, "pings")


def get_distinct_visit_days(matches: DataFrame) -> DataFrame:
    """Return the distinct dates on which each valid device ID was seen at each location."""
    return (
        matches.filter(is_valid_device_id())
        .select(*VISIT_KEY, "observation_date")
        .dropna()
        .distinct()
    )


def compute_footfall_trend(matches: DataFrame) -> DataFrame:
    """Count visitors, first-time visitors and trailing 7-day distinct visitors per location and day.

    Each visit day is exploded forward until the device's next visit, covering at most seven days. A device
    is therefore counted exactly once in each trailing window, which avoids a distinct count.
    """
    day = col("observation_date")
    days_ahead = col("days_ahead")
    visit_window = Window.partitionBy(*VISIT_KEY).orderBy(day)
    return (
        get_distinct_visit_days(matches)
        .withColumns(
            {
                "is_first": lag(day).over(visit_window).isNull(),
                "days_covered": least(
                    datediff(lead(day).over(visit_window), day), lit(TREND_DAYS)
                ),
            }
        )
        .withColumn("days_ahead", explode(sequence(lit(0), col("days_covered") - 1)))
        .groupBy("location_id", date_add(day, days_ahead).alias("observation_date"))
        .agg(
            count_if(days_ahead == 0).alias("visitors"),
            count_if((days_ahead == 0) & col("is_first")).alias("new_visitors"),
            F.count("*").alias("visitors_7d"),
        )
        .filter(col("visitors") > 0)
    )


def find_regular_visitors(
    matches: DataFrame, min_days: int = MIN_REGULAR_DAYS
) -> DataFrame:
    """Find likely residents and staff among devices seen at a location on at least ``min_days`` of 28 days.

    Days start at ``NIGHT_END_HOUR``. ``nights`` counts days with a signal after midnight, and ``shifts`` counts
    the other days whose signals span at least two hours. A device with three or more nights is a resident;
    otherwise, one with three or more shifts is staff. Frequent shoppers meet neither threshold and are dropped.
    The thresholds are low because devices report infrequently. The returned counts come from the qualifying
    28-day window with the most nights, then shifts, then days.
    """
    ts, day = col("observation_ts"), col("day")
    rolling_window = (
        Window.partitionBy(*VISIT_KEY)
        .orderBy(day)
        .rangeBetween(1 - REGULAR_PERIOD_DAYS, 0)
    )
    is_overnight = bool_or(hour_of_day(ts) < NIGHT_END_HOUR)
    is_shift = ~is_overnight & (F.max(ts) - F.min(ts) >= MIN_SHIFT_SECONDS)
    counts = {
        "nights": count_if("overnight"),
        "shifts": count_if("on_shift"),
        "days": F.count(day),
    }
    return (
        matches.filter(ts.isNotNull())
        .groupBy(*VISIT_KEY, night_index(ts).alias("day"))
        .agg(is_overnight.alias("overnight"), is_shift.alias("on_shift"))
        .withColumns(
            {name: count.over(rolling_window) for name, count in counts.items()}
        )
        .filter(
            (col("days") >= min_days) & (greatest("nights", "shifts") >= MIN_ROLE_DAYS)
        )
        .groupBy(*VISIT_KEY)
        .agg(F.max(struct(*counts)).alias("best"))
        .select(*VISIT_KEY, "best.days", "best.shifts", "best.nights")
        .withColumn(
            "role", when(col("nights") >= MIN_ROLE_DAYS, "resident").otherwise("staff")
        )
    )


def assign_nearest_location(signals: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each matched signal with its nearest location, the distance and the number of candidate locations.

    The result depends only on the grid cell, so it is computed once per cell and distinct location position.
    """
    signals = filter_primary_signals(signals).select(
        "device_id", "observation_ts", "grid_cell_id"
    )
    distinct_positions = (
        filter_locations_in_use(locations)
        .groupBy("lat", "lon")
        .agg(F.min("location_id").alias("location_id"), F.count("*").alias("locations"))
    )
    nearest_by_cell = (
        match_geofences(signals.select("grid_cell_id").distinct(), distinct_positions)
        .groupBy("grid_cell_id")
        .agg(
            F.min(struct(distance_to_cell().alias("distance_m"), "location_id")).alias(
                "nearest"
            ),
            F.sum("locations").alias("candidates"),
        )
        .select(
            "grid_cell_id", "nearest.location_id", "nearest.distance_m", "candidates"
        )
    )
    return lookup(signals, nearest_by_cell, "grid_cell_id")


def compute_cross_visitation(visitors: DataFrame) -> DataFrame:
    """Return the visitor counts, overlap and Jaccard similarity for each pair of lists that share a visitor."""
    pairs = count_shared_members(visitors, "device_id", "list_id").toDF(
        "list_a", "list_b", "shared_devices"
    )
    visitor_counts = visitors.groupBy("list_id").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            visitor_counts.toDF(f"list_{side}", f"devices_{side}"),
            f"list_{side}",
        )
    union_size = col("devices_a") + col("devices_b") - col("shared_devices")
    jaccard = (col("shared_devices") / union_size).alias("jaccard")
    return pairs.select(
        "list_a", "list_b", "devices_a", "devices_b", "shared_devices", jaccard
    )


def compute_trade_areas(matches: DataFrame, homes: DataFrame) -> DataFrame:
    """Return the number of visitors with a known home and their median and p80 home distance per location."""
    visitors = matches.select(*VISIT_KEY, "lat", "lon").distinct()
    home_distances = lookup(visitors, homes, "device_id").withColumn(
        "distance_m", distance_to_cell()
    )
    quantiles = exact_quantiles(
        home_distances, ["location_id"], "distance_m", TRADE_AREA_QUANTILES
    )
    return quantiles.withColumnRenamed("count", "visitors")


def dwell_visits(
    spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize matched signals into visits with arrival, departure and dwell time."""
    return sessionize_visits(get_all_matches(Tables(spark, data_dir)), gap_seconds)


def location_footfall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each location's daily visitors, first-time visitors and trailing 7-day distinct visitors."""
    return compute_footfall_trend(get_all_matches(Tables(spark, data_dir)))


def staff_and_residents(
    spark: SparkSession, data_dir: str, min_days: int = MIN_REGULAR_DAYS
) -> DataFrame:
    """Flag addressable devices of likely staff or residents in a geofence, so they can be excluded from footfall."""
    tables = Tables(spark, data_dir)
    return filter_addressable(
        find_regular_visitors(get_all_matches(tables), min_days),
        tables["audience_feeds"],
    )


def nearest_location_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each signal to its nearest location only, resolving overlapping geofences such as in a mall."""
    tables = Tables(spark, data_dir)
    return assign_nearest_location(tables["device_signals"], tables["target_locations"])


def list_cross_visitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure visitor overlap between pairs of location lists, such as competing chains."""
    tables = Tables(spark, data_dir)
    return compute_cross_visitation(
        materialize(list_visitors(tables["device_signals"], tables["target_locations"]))
    )


def trade_area_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's trade area from its visitors' home distances, excluding opted-out devices."""
    tables = Tables(spark, data_dir)
    homes = filter_addressable(
        infer_home_cells(tables["device_signals"]), tables["audience_feeds"]
    )
    return compute_trade_areas(
        get_all_matches(tables).filter(is_valid_device_id()), homes
    )
