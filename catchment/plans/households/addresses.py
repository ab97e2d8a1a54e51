"""Parse free-text addresses in mailing records and detect duplicates and typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    translate,
    trim,
    when,
)

from catchment.functions.addresses import normalize_address, dwelling_type
from catchment.functions.text import first_word, is_digits
from catchment.operators.joins import lookup
from catchment.operators.spelling import find_similar_texts
from catchment.sources.tables import Tables


def parse_addresses(records: DataFrame) -> DataFrame:
    """Parse each non-blank ``address_1`` into its normalized form, dwelling type and street number.

    ``non_numeric_check`` holds the non-digit characters of the street number, so it is empty for a valid one.
    """
    raw_address = col("address_1")
    return records.filter(trim(raw_address) != "").select(
        "record_id",
        raw_address.alias("address_raw"),
        normalize_address("address_1").alias("address_clean"),
        dwelling_type(raw_address).alias("address_type"),
        first_word(raw_address).alias("street_number"),
        translate(first_word(raw_address), "0123456789", "").alias("non_numeric_check"),
    )


def assign_survivor_ids(records: DataFrame) -> DataFrame:
    """Return each record with the lowest id and size of its duplicate group, keyed by zip code and address.

    A record with an invalid zip code or an empty address forms its own group.
    """
    normalized_address = normalize_address("concat_ws(' ', address_1, address_2)")
    addresses = records.select(
        "record_id",
        "zip5",
        when(is_digits("zip5", 5), normalized_address).alias("text"),
    )
    duplicate_groups = (
        addresses.groupBy("zip5", "text")
        .agg(
            F.min("record_id").alias("survivor_id"),
            count_if(col("text") != "").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return lookup(
        addresses, duplicate_groups, ["zip5", "text"], "left", nulls_match=True
    ).select(
        "record_id",
        coalesce("survivor_id", "record_id").alias("survivor_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_similar_address_pairs(records: DataFrame) -> DataFrame:
    """Find pairs of normalized ``address_1`` values at edit distance 1 or 2, blocking on zip code and first word."""
    addresses = (
        records.filter(is_digits("zip5", 5) & isnotnull("address_1"))
        .select("zip5", normalize_address("address_1").alias("address"))
        .withColumn("house_number", first_word("address"))
    )
    pairs = find_similar_texts(addresses, ["zip5", "house_number"], "address").drop(
        "house_number"
    )
    return pairs.withColumnsRenamed({"text_a": "address_a", "text_b": "address_b"})


def address_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize free-text addresses, classify them by dwelling type and validate the street number."""
    return parse_addresses(Tables(spark, data_dir)["household_records"])


def address_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mailing records with the same normalized address and select one survivor record per address."""
    return assign_survivor_ids(Tables(spark, data_dir)["household_records"])


def similar_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in the same zip code that differ by a likely typo, for manual review."""
    return find_similar_address_pairs(Tables(spark, data_dir)["household_records"])
