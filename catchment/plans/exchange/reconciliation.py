"""Reconcile counts staged by an external system against our own device signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from catchment.plans.exchange.loads import COUNT_LAYOUT
from catchment.sources.layouts import get_valid_rows
from catchment.sources.tables import Tables

_CAMPAIGN_DAY_KEY = ("event_date", "campaign_id")
_DEVICE_DAY_KEY = (*_CAMPAIGN_DAY_KEY, "device_id")


def join_loaded_and_signal_counts(counts: DataFrame, signals: DataFrame) -> DataFrame:
    """Return ``loaded_count`` and ``own_count`` per day, campaign and device, each null if that side has no rows.

    Key matching is null-safe, duplicates are counted and a null ``record_count`` is 0. A union and aggregation replace
    the join, so hot keys are pre-aggregated before the only shuffle. Loaded counts are decimals to avoid overflow.
    """
    loaded = counts.select(
        *_DEVICE_DAY_KEY,
        coalesce("record_count", lit(0)).cast("decimal(19, 0)").alias("loaded")
    )
    own = signals.withColumnRenamed("observation_date", "event_date").select(
        *_DEVICE_DAY_KEY, lit(1).alias("own")
    )
    combined = loaded.unionByName(own, allowMissingColumns=True)
    return combined.groupBy(*_DEVICE_DAY_KEY).agg(
        F.sum("loaded").alias("loaded_count"), F.sum("own").alias("own_count")
    )


def summarize_daily_agreement(device_counts: DataFrame) -> DataFrame:
    """Count the devices per day and campaign whose counts match, differ or exist on only one side."""
    loaded = col("loaded_count")
    own = col("own_count")
    outcomes = {
        "agreeing": loaded == own,
        "differing": loaded != own,
        "only_loaded": own.isNull(),
        "only_own": loaded.isNull(),
    }
    return device_counts.groupBy(*_CAMPAIGN_DAY_KEY).agg(
        *(count_if(cond).alias(name) for name, cond in outcomes.items())
    )


def staged_counts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day and campaign how many devices have accepted staged counts that match our own signals."""
    tables = Tables(spark, data_dir)
    counts = get_valid_rows(COUNT_LAYOUT.parse(tables["staged_lines"], "line_text"))
    return summarize_daily_agreement(
        join_loaded_and_signal_counts(counts, tables["device_signals"])
    )
