"""Propensity model that predicts which devices exposed to a campaign will visit a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    signum,
    sqrt,
)

from catchment.functions.devices import is_valid_device_id
from catchment.functions.times import SECONDS_PER_DAY, seconds_between
from catchment.operators.classifier import Classifier, hash_category
from catchment.operators.joins import lookup
from catchment.plans.campaigns.serving import deduplicate_impressions
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables

# The start of 2020-01-20, in epoch seconds.
DEFAULT_CUTOFF_TS = 1_579_478_400
# Lookback window before the cutoff. A campaign with few impressions in it has ended and drives no more visits.
RECENT_DAYS = 3

PROPENSITY_MODEL = Classifier(
    label="visited",
    numbers=[
        "ads",
        "days_since_ad",
        "visits",
        "has_visited",
        "device_ads",
        "device_visits",
        "campaign_visit_rate",
        "campaign_recent_share",
    ],
    categories="campaign",
)

_EXPOSURE_KEY = ["campaign_id", "device_id"]


def build_exposure_history(
    impressions: DataFrame, visits: DataFrame, cutoff_ts: int
) -> DataFrame:
    """Aggregate pre-cutoff impressions and visits per campaign and valid device; ``visited`` labels later visits."""
    age_days = seconds_between("impression_ts", lit(cutoff_ts)) / SECONDS_PER_DAY
    ads = deduplicate_impressions(
        impressions.filter(col("impression_ts") < cutoff_ts),
        *_EXPOSURE_KEY,
        "impression_ts",
    )
    return (
        ads.unionByName(visits.distinct(), allowMissingColumns=True)
        .filter(col("campaign_id").isNotNull() & is_valid_device_id())
        .groupBy(*_EXPOSURE_KEY)
        .agg(
            count("impression_id").alias("ads"),
            count_if(age_days <= RECENT_DAYS).alias("recent_ads"),
            F.min(age_days).alias("days_since_ad"),
            count_if(col("visit_ts") < cutoff_ts).alias("visits"),
            (count_if(col("visit_ts") >= cutoff_ts) > 0).alias("visited"),
        )
    )


def build_propensity_features(history: DataFrame) -> DataFrame:
    """Build exposure-, device- and campaign-level features for each exposed campaign-device pair."""
    device_features = history.groupBy("device_id").agg(
        log1p(F.sum("ads")).alias("device_ads"),
        log1p(F.sum("visits")).alias("device_visits"),
    )
    exposed = history.filter(col("ads") > 0)
    campaign_features = exposed.groupBy("campaign_id").agg(
        log((count_if(col("visits") > 0) + 0.5) / (count("*") + 10)).alias(
            "campaign_visit_rate"
        ),
        sqrt(F.sum("recent_ads") / F.sum("ads")).alias("campaign_recent_share"),
    )
    return lookup(
        lookup(exposed, device_features, "device_id"), campaign_features, "campaign_id"
    ).withColumns(
        {
            **{name: log1p(name) for name in ("ads", "days_since_ad", "visits")},
            "has_visited": signum("visits"),
            "campaign": array(hash_category("campaign_id")),
        }
    )


def visit_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: int = DEFAULT_CUTOFF_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Use pre-cutoff history to predict which exposed devices visit after the cutoff, to guide retargeting."""
    tables = Tables(spark, data_dir)
    model_path = resolve_output_folder(spark, output_dir) / "propensity_model"
    history = materialize(
        build_exposure_history(tables["impressions"], tables["store_visits"], cutoff_ts)
    )
    features = materialize(build_propensity_features(history))
    PROPENSITY_MODEL.train(features, model_path)
    scored = PROPENSITY_MODEL.score(features, model_path, "probability")
    return scored.select(*_EXPOSURE_KEY, "visited", "held_out", "probability")
