"""Location traffic models: clustering by hourly profile and forecasting with day-of-week seasonality."""

import math
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from catchment.functions.times import hour_of_day
from catchment.operators.joins import lookup
from catchment.plans.visits.matching import get_all_matches
from catchment.plans.visits.traffic import get_distinct_visit_days
from catchment.sources.days import days_between
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

TRAFFIC_CLUSTERS = 6
MIN_PROFILE_SIGNALS = 20

DEFAULT_HISTORY_START = date(2019, 12, 23)
DEFAULT_HISTORY_END = date(2020, 2, 2)
# Half-life of the exponential decay that weights the visit history.
HALF_LIFE_DAYS = 42
# Prior strength: at this many visitors, a location's weekly pattern has the same weight as its list's.
PATTERN_PRIOR_VISITORS = 150

_PROFILES_PER_TASK = 5_000
_CLUSTER_SEED = 1
_DAYS_OF_WEEK = range(7)


def build_hourly_profiles(
    matches: DataFrame, min_signals: int = MIN_PROFILE_SIGNALS
) -> DataFrame:
    """Return the match count and 24-hour distribution (``profile``) of each location with enough timestamped matches."""
    hourly_counts = (
        matches.groupBy("location_id", hour_of_day("observation_ts").alias("hour"))
        .count()
        .dropna()
    )
    hours = sequence(lit(0), lit(23))
    hourly_shares = transform(
        hours, lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("signals")
    )
    return (
        hourly_counts.groupBy("location_id")
        .agg(
            F.sum("count").alias("signals"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("signals") >= min_signals)
        .select("location_id", "signals", hourly_shares.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = TRAFFIC_CLUSTERS
) -> DataFrame:
    """Assign each profile a ``cluster`` using k-means. The result is deterministic for a given set of profiles."""
    profiles = materialize(profiles)
    num_locations = profiles.count()
    if num_locations < 2:
        return profiles.select("location_id", "signals", lit(0).alias("cluster"))
    # Initial centroids are sampled by row position, so partitioning and row order must depend only on the data.
    training_data = (
        profiles.repartition(
            math.ceil(num_locations / _PROFILES_PER_TASK), "location_id"
        )
        .sortWithinPartitions("location_id")
        .withColumn("features", array_to_vector("profile"))
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=_CLUSTER_SEED, solver="row", predictionCol="cluster"
    ).fit(training_data)
    return model.transform(training_data).select("location_id", "signals", "cluster")


def forecast_week(
    visits: DataFrame, locations: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast the seven days after ``last_day`` for each location with visits in the history period.

    Each forecast is the location's baseline level times its day-of-week factor, both exponentially weighted
    towards recent days. Most locations have too few visitors to estimate their own seasonality, so their
    factors are shrunk towards those of their list, and a small list's factors towards a uniform prior.
    """
    age_days = datediff(lit(last_day), "observation_date")
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    # Slot 0 is the weekday of last_day, slot 1 is the previous weekday, and so on.
    slot_cols = [f"slot_{slot}" for slot in _DAYS_OF_WEEK]
    day_offsets = range(len(days_between(first_day, last_day)))
    exposure = lit(
        [
            math.fsum(0.5 ** (days / HALF_LIFE_DAYS) for days in day_offsets[slot::7])
            for slot in _DAYS_OF_WEEK
        ]
    )

    history = visits.filter(col("observation_date").between(first_day, last_day))
    by_location = history.groupBy("location_id").agg(
        *(
            F.sum(when(age_days % 7 == slot, weight).otherwise(0)).alias(
                slot_cols[slot]
            )
            for slot in _DAYS_OF_WEEK
        )
    )
    by_location = materialize(
        lookup(by_location, locations.select("location_id", "list_id"), "location_id")
    )
    by_list = by_location.groupBy("list_id").agg(
        array(*map(F.sum, slot_cols)).alias("seen")
    )
    uniform_prior = array_repeat(lit(1.0), 7)
    list_factors = by_list.select(
        "list_id",
        _smoothed_weekday_factors(col("seen"), exposure, uniform_prior).alias(
            "list_factors"
        ),
    )

    observed = array(*slot_cols)
    factors = posexplode(
        _smoothed_weekday_factors(observed, exposure, col("list_factors"))
    ).alias("slot", "factor")
    return (
        lookup(by_location, list_factors, "list_id", nulls_match=True)
        .select(
            "location_id",
            (_array_sum(observed) / _array_sum(exposure)).alias("level"),
            factors,
        )
        .select(
            "location_id",
            date_sub(lit(last_day + timedelta(days=7)), "slot").alias("forecast_date"),
            (col("level") * col("factor")).alias("forecast_visitors"),
        )
    )


def location_traffic_clusters(
    spark: SparkSession, data_dir: str, clusters: int = TRAFFIC_CLUSTERS
) -> DataFrame:
    """Cluster locations by hourly traffic profile, to support ad dayparting."""
    return cluster_profiles(
        build_hourly_profiles(get_all_matches(Tables(spark, data_dir))), clusters
    )


def footfall_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_HISTORY_START,
    last_day: date = DEFAULT_HISTORY_END,
) -> DataFrame:
    """Forecast each location's daily visitors for the next week, as a baseline for measuring campaign lift."""
    tables = Tables(spark, data_dir)
    return forecast_week(
        get_distinct_visit_days(get_all_matches(tables)),
        tables["target_locations"],
        first_day,
        last_day,
    )


def _smoothed_weekday_factors(
    observed: Column, exposure: Column, prior: Column
) -> Column:
    """Return each weekday's ratio of observed visitors to those expected without seasonality, shrunk towards ``prior``."""
    level = _array_sum(observed) / _array_sum(exposure)
    prior_weight = PATTERN_PRIOR_VISITORS / 7
    return transform(
        observed,
        lambda visitors, slot: (visitors + prior_weight * prior[slot])
        / (level * exposure[slot] + prior_weight),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
