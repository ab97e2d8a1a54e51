"""Audience onboarding: resolve a customer's mailing records to the addressable devices at those homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnotnull

from catchment.operators.joins import lookup
from catchment.plans.audiences.feeds import filter_addressable
from catchment.plans.households.graph import match_households, match_parcels
from catchment.plans.households.homes import infer_home_cells
from catchment.plans.households.parcels import with_nearest_parcel
from catchment.sources.parquet import replace_table
from catchment.sources.scratch import resolve_output_folder, workspace
from catchment.sources.tables import Tables


def resolve_mailing_parcels(
    records: DataFrame, links: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Resolve mailing records to parcels and count the ``records`` and ``households`` per parcel."""
    return (
        match_parcels(match_households(records, links), parcels)
        .filter(isnotnull("parcel_id"))
        .groupBy("parcel_id")
        .agg(
            count("*").alias("records"),
            count_distinct("household_id").alias("households"),
        )
    )


def mailing_list_onboarding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``onboarded_audience`` with the addressable devices whose home parcel matches a mailing record.

    A device's home parcel is the one nearest to the grid cell where it is seen most at night. The search covers all
    parcels, not just those on the mailing list, so that neighbours are not mistaken for residents.
    """
    tables = Tables(spark, data_dir)
    target = resolve_output_folder(spark, output_dir) / "onboarded_audience"
    mailing_parcels = resolve_mailing_parcels(
        tables["household_records"], tables["household_links"], tables["parcels"]
    )
    with workspace(spark) as checkpoint:
        home_cells = checkpoint(
            filter_addressable(
                infer_home_cells(tables["device_signals"]), tables["audience_feeds"]
            )
        )
        device_parcels = with_nearest_parcel(home_cells, tables["parcels"]).select(
            "device_id", "parcel_id"
        )
        return replace_table(
            lookup(device_parcels, mailing_parcels, "parcel_id"), target
        )
