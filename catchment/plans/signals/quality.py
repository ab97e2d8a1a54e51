"""Signal data quality metrics, ingestion delay percentiles and IP address analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    when,
)

from catchment.functions.columns import floor_div
from catchment.functions.devices import ipv4_to_long, is_valid_device_id
from catchment.functions.grid import is_valid_cell
from catchment.functions.times import SECONDS_PER_DAY, ingestion_delay_seconds
from catchment.operators.sketches import group_by_salted_keys
from catchment.plans.signals.store import SIGNAL_KEY
from catchment.sources.tables import Tables

LATE_AFTER_SECONDS = SECONDS_PER_DAY
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# An IP address is a heavy hitter if it accounts for more than 1 in N signals.
HEAVY_HITTER_ONE_IN = 1_000

# A KLL sketch of this size keeps the normalized rank error below 1/2,000 with high probability.
_QUANTILE_SKETCH_SIZE = 8_192


def profile_signal_quality(signals: DataFrame) -> DataFrame:
    """Count total, duplicate and late rows, and the failures of each validity check, per day and source."""
    ts_matches_date = floor_div("observation_ts", SECONDS_PER_DAY) == unix_date(
        "observation_date"
    )
    validity_checks = {
        "unknown_device": is_valid_device_id(),
        "bad_cell": is_valid_cell(),
        "bad_time": ts_matches_date,
    }
    row_count = col("copies")
    return (
        signals.groupBy(*SIGNAL_KEY)
        .agg(
            count("*").alias("copies"),
            count_if(ingestion_delay_seconds() > LATE_AFTER_SECONDS).alias("late_rows"),
        )
        .groupBy("observation_date", "source_type")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
            *(
                F.sum(when(is_valid, 0).otherwise(row_count)).alias(name)
                for name, is_valid in validity_checks.items()
            ),
            F.sum("late_rows").alias("late_rows"),
        )
    )


def estimate_delay_percentiles(signals: DataFrame) -> DataFrame:
    """Return the timestamped signal count and approximate ingestion delay percentiles, in seconds, per source."""
    delays = signals.filter(isnotnull("observation_ts")).select(
        "source_type", ingestion_delay_seconds().alias("delay")
    )
    percentiles = [
        kll_sketch_get_quantile_bigint("kll", lit(q)).alias(name)
        for name, q in DELAY_QUANTILES.items()
    ]
    return (
        group_by_salted_keys(delays, "source_type")
        .agg(kll_sketch_agg_bigint("delay", _QUANTILE_SKETCH_SIZE).alias("kll"))
        .groupBy("source_type")
        .agg(kll_merge_agg_bigint("kll", _QUANTILE_SKETCH_SIZE).alias("kll"))
        .select(
            "source_type", kll_sketch_get_n_bigint("kll").alias("signals"), *percentiles
        )
    )


def find_heavy_hitter_ips(
    signals: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the IP addresses that account for more than ``1 / one_in`` of the signals with a non-null IP.

    The result is approximate, but never includes an address at or below half the threshold. A single pass
    builds fixed-size frequent-items sketches, so only the sketches are shuffled. With 16 counters per
    possible heavy hitter, the count error is less than a quarter of the threshold.
    """
    max_items_tracked = lit(16 * one_in)
    sketch = call_function(
        "approx_top_k_accumulate", col("ip_address"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * one_in)
    )
    return (
        group_by_salted_keys(
            signals.filter(isnotnull("ip_address")).select("ip_address")
        )
        .agg(sketch.alias("sketch"), count("*").alias("signals"))
        .groupBy(lit(True))
        .agg(
            frequent_items.alias("frequent"),
            (F.sum("signals") / one_in).alias("threshold"),
        )
        .select(inline("frequent").alias("ip_address", "approx_signals"), "threshold")
        .filter(col("approx_signals") > 0.75 * col("threshold"))
        .drop("threshold")
    )


def signal_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile signals per day and source for duplicates, late arrivals and invalid IDs, cells and timestamps."""
    return profile_signal_quality(Tables(spark, data_dir)["device_signals"])


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay percentiles per source, to decide when a daily partition can be finalized."""
    return estimate_delay_percentiles(Tables(spark, data_dir)["device_signals"])


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find heavy-hitter IP addresses, such as gateways, so they can be excluded from matching."""
    return find_heavy_hitter_ips(Tables(spark, data_dir)["device_signals"], one_in)


def signal_ip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich observations with the numeric form of their IPv4 address, for IP range joins."""
    signals = Tables(spark, data_dir)["device_signals"]
    return signals.select(
        "device_id",
        "observation_ts",
        "ip_address",
        ipv4_to_long("ip_address").alias("ip_long"),
    )
