"""Campaign performance metrics: the monthly report, reach and frequency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from catchment.functions.devices import hash_device_id, is_valid_device_id
from catchment.operators.joins import anti_join, lookup
from catchment.plans.audiences.feeds import without_opt_outs
from catchment.plans.campaigns.serving import (
    filter_active_campaigns,
    channel_count_columns,
    deduplicate_impressions,
)
from catchment.plans.households.homes import device_home_parcels
from catchment.plans.visits.matching import DEFAULT_FLIGHT
from catchment.sources.days import DatePartitionedTable, today
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables

MAX_FREQUENCY_BUCKET = 10
ROLLING_REACH_DAYS = 28

# An HLL sketch with 2**13 registers takes at most 8 kB and has a standard error of 1.2%.
_REACH_SKETCH_BITS = 13
_SUMMARY_SCHEMA = (
    "campaign_id bigint, devices binary, checksum decimal(38, 0), impression_date date"
)


def build_performance_snapshot(
    campaigns: DataFrame, impressions: DataFrame, visits: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate raw impression counts, reach, channel split and distinct visitors per started, active campaign.

    ``total_reach`` is the sum of daily reach, so a device seen on three days counts three times.
    A campaign with no impressions or no visits gets nulls for those metrics, not zeros.
    """
    started_campaigns = filter_active_campaigns(campaigns).filter(
        col("start_date") <= report_date
    )
    # Wrap the date in a struct so that null dates count as a distinct value; null device IDs are still excluded.
    device_days = count_distinct("device_id", struct("impression_date"))
    impression_metrics = (
        impressions.join(started_campaigns, "campaign_id", "left_semi")
        .groupBy("campaign_id")
        .agg(
            count("*").alias("total_impressions"),
            device_days.alias("total_reach"),
            *channel_count_columns()
        )
    )
    visitor_counts = visits.groupBy("campaign_id").agg(
        count_distinct("device_id").alias("attributed_visits")
    )
    return (
        started_campaigns.select("campaign_id", "campaign_name")
        .join(impression_metrics, "campaign_id", "left")
        .join(visitor_counts, "campaign_id", "left")
        .withColumn("report_date", lit(report_date))
    )


def append_monthly_report(
    tables: Tables, target: SharedPath, run_date: date | None = None
) -> DataFrame:
    """Append the snapshot for ``run_date`` (default: today); a rerun overwrites only that date's partition."""
    run_date = run_date or today()
    visits = without_opt_outs(tables["store_visits"], tables["audience_feeds"])
    snapshot = build_performance_snapshot(
        tables["campaigns"], tables["impressions"], visits, run_date
    )
    report_table = DatePartitionedTable(target, snapshot.schema, "report_date")
    report_table.publish(snapshot, [run_date])
    return report_table.read([run_date])


def compute_reach_curve(impressions: DataFrame) -> DataFrame:
    """Compute impressions, daily reach, new devices and cumulative reach per campaign and day."""
    day_key = ["campaign_id", "impression_date"]
    first_seen_date = F.min("impression_date").over(
        Window.partitionBy("campaign_id", "device_id")
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("impression_date")
    # Both windows run after an aggregation, so each window partition has one row per day.
    return (
        deduplicate_impressions(
            impressions.dropna(subset=day_key), *day_key, "device_id"
        )
        .groupBy(*day_key, "device_id")
        .count()
        .withColumn(
            "new_device",
            when(col("impression_date") == first_seen_date, col("device_id")),
        )
        .groupBy(*day_key)
        .agg(
            F.sum("count").alias("impressions"),
            count("device_id").alias("daily_reach"),
            count("new_device").alias("new_devices"),
        )
        .withColumn("cumulative_reach", F.sum("new_devices").over(cumulative_window))
    )


def count_impressions_per_device(impressions: DataFrame) -> DataFrame:
    """Count distinct impressions per campaign and valid device ID, in the ``seen`` column."""
    valid_impressions = impressions.filter(
        isnotnull("campaign_id") & is_valid_device_id()
    )
    return valid_impressions.groupBy("campaign_id", "device_id").agg(
        count_distinct("impression_id").alias("seen")
    )


def compute_frequency_distribution(
    impressions: DataFrame, top_frequency: int = MAX_FREQUENCY_BUCKET
) -> DataFrame:
    """Count valid devices per campaign and frequency bucket; the last bucket is ``top_frequency`` or more."""
    return (
        count_impressions_per_device(impressions)
        .groupBy(
            "campaign_id",
            least("seen", lit(top_frequency)).cast("int").alias("frequency"),
        )
        .agg(count("*").alias("devices"), F.sum("seen").alias("impressions"))
        .withColumn(
            "device_share",
            col("devices") / F.sum("devices").over(Window.partitionBy("campaign_id")),
        )
    )


def compute_home_reach(impressions: DataFrame, homes: DataFrame) -> DataFrame:
    """Count home parcels reached per campaign, with their devices, impressions and maximum frequency per home."""
    return (
        lookup(count_impressions_per_device(impressions), homes, "device_id")
        .groupBy("campaign_id", "parcel_id")
        .agg(count("*").alias("devices"), F.sum("seen").alias("ads"))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("homes"),
            F.sum("devices").alias("devices"),
            F.sum("ads").alias("impressions"),
            F.max("ads").alias("top_home_frequency"),
        )
    )


def update_reach_summaries(impressions: DataFrame, target: SharedPath) -> DataFrame:
    """Merge the impressions' devices into the stored HLL sketch per campaign and day, and return all sketches.

    Sketches are unioned, so the input may be the full log, only new days or only late-arriving rows. Each sketch
    stores a checksum of the rows last merged into it, and a partition whose input is unchanged is not rewritten.
    """
    table = DatePartitionedTable(target, _SUMMARY_SCHEMA, "impression_date")
    day_key = ["campaign_id", "impression_date"]
    table.recover()
    incoming = materialize(
        impressions.dropna(subset=[*day_key, "device_id"])
        .groupBy(*day_key)
        .agg(
            hll_sketch_agg(hash_device_id(), _REACH_SKETCH_BITS).alias("devices"),
            F.sum(hash_device_id().cast("decimal(38, 0)")).alias("checksum"),
        )
    )
    updates = anti_join(incoming, table.read(), [*day_key, "checksum"]).withColumn(
        "is_new", lit(True)
    )
    existing = table.read(
        changed_date
        for (changed_date,) in updates.select("impression_date").distinct().collect()
    )
    table.publish(
        updates.unionByName(existing.withColumn("is_new", lit(False)))
        .groupBy(*day_key)
        .agg(
            hll_union_agg("devices").alias("devices"),
            max_by("checksum", "is_new").alias("checksum"),
        )
    )
    return table.read()


def estimate_rolling_reach(
    summaries: DataFrame, days: int = ROLLING_REACH_DAYS
) -> DataFrame:
    """Estimate distinct devices per campaign and date over a trailing window of ``days``, including that date."""
    window = (
        Window.partitionBy("campaign_id")
        .orderBy(unix_date("impression_date"))
        .rangeBetween(1 - days, 0)
    )
    reach = hll_sketch_estimate(hll_union_agg("devices").over(window))
    return summaries.select(
        "campaign_id", "impression_date", reach.alias("approx_reach")
    )


def monthly_performance_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each active campaign's impressions, reach, channels and visits for ``run_date`` (default: today)."""
    target = resolve_output_folder(spark, output_dir) / "monthly_performance"
    return append_monthly_report(Tables(spark, data_dir), target, run_date)


def january_performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the monthly report for 31 January 2020, the end of the default flight."""
    return monthly_performance_report(spark, data_dir, DEFAULT_FLIGHT.end, output_dir)


def campaign_reach_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's daily delivery and cumulative deduplicated reach."""
    return compute_reach_curve(Tables(spark, data_dir)["impressions"])


def campaign_frequency(
    spark: SparkSession, data_dir: str, top_frequency: int = MAX_FREQUENCY_BUCKET
) -> DataFrame:
    """Report each campaign's frequency distribution across devices to detect overexposure."""
    return compute_frequency_distribution(
        Tables(spark, data_dir)["impressions"], top_frequency
    )


def campaign_home_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's reach and frequency by home, since devices in one household see the same ads."""
    return compute_home_reach(
        Tables(spark, data_dir)["impressions"], device_home_parcels(spark, data_dir)
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each campaign's 28-day reach from daily HLL sketches, updated with new and late-arriving rows."""
    target = resolve_output_folder(spark, output_dir) / "reach_summaries"
    return estimate_rolling_reach(
        update_reach_summaries(Tables(spark, data_dir)["impressions"], target)
    )
