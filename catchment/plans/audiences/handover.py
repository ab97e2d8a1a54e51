"""Campaign handover pipeline: from location lists to the scored audience file delivered to the customer."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnan, isnotnull, isnull, struct

from catchment.functions.columns import nulls_last_key
from catchment.operators.joins import lookup
from catchment.plans.audiences.exports import write_audience_file, filter_by_export_date
from catchment.plans.audiences.feeds import (
    PURCHASED_FEEDS,
    WEEKLY_FEED,
    filter_addressable,
    filter_feeds,
)
from catchment.plans.visits.delivery import first_visits, build_regional_report
from catchment.plans.visits.matching import DEFAULT_FLIGHT, Flight
from catchment.sources.days import today
from catchment.sources.parquet import replace_table
from catchment.sources.scratch import resolve_output_folder, workspace
from catchment.sources.tables import Tables

TWO_CHAIN_FLIGHT = replace(DEFAULT_FLIGHT, list_ids=(5627, 1528))
FEBRUARY_EXPORT_DATE = date(2020, 2, 5)


def build_audience_members(
    visits: DataFrame, locations: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return one row per addressable visitor or purchased device, with the number of location lists it visited."""
    list_visits = lookup(
        visits, locations.select("location_id", "list_id"), "location_id"
    ).select("device_id", "list_id")
    devices = list_visits.unionByName(
        filter_feeds(feeds, *PURCHASED_FEEDS).select("device_id"),
        allowMissingColumns=True,
    )
    return filter_addressable(
        devices.groupBy("device_id").agg(
            count_distinct("list_id").alias("lists_visited")
        ),
        feeds,
    )


def get_best_scores(feeds: DataFrame, export_date: date) -> DataFrame:
    """Return ``region`` and ``score`` from the top-scoring weekly row per device and segment for an export date.

    NaN ranks highest and null lowest. Ties are broken by region ascending, nulls last.
    """
    sort_key = struct(
        isnull("score"),
        ~isnan("score"),
        -col("score"),
        nulls_last_key("region"),
        "region",
        "score",
    )
    return (
        filter_by_export_date(filter_feeds(feeds, WEEKLY_FEED), export_date)
        .filter(isnotnull("segment"))
        .groupBy("device_id", "segment")
        .agg(F.min(sort_key).alias("best"))
        .select("device_id", "segment", "best.region", "best.score")
    )


def campaign_audience_handover(
    spark: SparkSession,
    data_dir: str,
    flight: Flight = TWO_CHAIN_FLIGHT,
    export_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and export a campaign's audience, using the scores for ``export_date`` (default: today).

    A single pass over the signals produces two tables: ``handover_report``, with regional subtotals across all of
    the flight's lists, and ``scored_audience``, which is returned. The latter has one row per device and segment;
    an unscored device gets one row with a null segment. A rerun overwrites both tables and the file under
    ``handovers/<export date>``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    export_date = export_date or today()
    feeds = tables["audience_feeds"]
    with workspace(spark) as checkpoint:
        visits = checkpoint(first_visits(spark, data_dir, flight))
        replace_table(build_regional_report(visits), folder / "handover_report")
        members = build_audience_members(visits, flight.locations(tables), feeds)
        scored_members = members.join(
            get_best_scores(feeds, export_date), "device_id", "left"
        )
        columns = ["device_id", "segment", "region", "score", "lists_visited"]
        audience = replace_table(
            scored_members.select(*columns), folder / "scored_audience"
        )
    write_audience_file(audience, folder / "handovers" / export_date.isoformat())
    return audience


def february_audience_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the handover for the January 2020 audience of the two largest chains, using the 5 February scores."""
    return campaign_audience_handover(
        spark, data_dir, TWO_CHAIN_FLIGHT, FEBRUARY_EXPORT_DATE, output_dir
    )
