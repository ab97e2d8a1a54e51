"""Data quality reports for household matching: match rates, postal key errors and id conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from catchment.functions.addresses import (
    PLACEHOLDER_POSTAL_KEY,
    POSTAL_KEY_PART_LENGTHS,
    is_valid_postal_key,
    postal_key_from_zip_parts,
    postal_key,
)
from catchment.functions.text import is_digits, upper_trim
from catchment.operators.joins import anti_join
from catchment.plans.households.graph import (
    LINK_SOURCES,
    STORED_ORIGIN,
    match_households,
)
from catchment.sources.tables import Tables


def compute_match_rates(matched: DataFrame) -> DataFrame:
    """Count records by matching pass or failure reason and compute the match rate, per state and overall."""
    origin = col("id_origin")
    has_key = coalesce(col("postal_code_ext") != "", lit(False))
    outcomes = {
        "already_known": origin == STORED_ORIGIN,
        **{f"by_{source}": origin == source for source in LINK_SOURCES},
        "no_key": origin.isNull() & ~has_key,
        "unmatched": origin.isNull() & has_key,
    }
    by_state = matched.groupBy(
        upper_trim("state").alias("state"), lit(False).alias("is_total")
    ).agg(
        count("*").alias("records"),
        *(count_if(condition).alias(name) for name, condition in outcomes.items()),
    )
    # Unlike a rollup, a global aggregation produces the total row even when the input is empty.
    total = by_state.agg(
        lit(True).alias("is_total"),
        *(zeroifnull(F.sum(name)).alias(name) for name in ("records", *outcomes)),
    )
    resolved_count = col("records") - col("no_key") - col("unmatched")
    report = by_state.unionByName(total, allowMissingColumns=True)
    return report.withColumn("match_rate", try_divide(resolved_count, "records"))


def validate_postal_keys(records: DataFrame) -> DataFrame:
    """Return each record's postal key and its first validation error as ``key_fault``, or null if it is valid."""
    key = col("postal_code_ext")
    is_blank = coalesce(key == "", lit(True))
    part_errors = [
        when(is_digits(name, length), None).otherwise(f"bad {name}")
        for name, length in POSTAL_KEY_PART_LENGTHS.items()
    ]
    key_error = (
        when(is_blank, coalesce(*part_errors))
        .when(~is_digits(key, sum(POSTAL_KEY_PART_LENGTHS.values())), "malformed key")
        .when(key == PLACEHOLDER_POSTAL_KEY, "filler key")
        .when(key != postal_key_from_zip_parts(), "differs from zip")
    )
    return records.withColumn("postal_code_ext", postal_key()).select(
        "record_id", key, key_error.alias("key_fault")
    )


def find_household_id_conflicts(records: DataFrame, links: DataFrame) -> DataFrame:
    """Find records whose postal key is linked only to households other than their stored household."""
    with_ids = records.filter(isnotnull("household_id")).withColumn(
        "postal_code_ext", postal_key()
    )
    unconfirmed = anti_join(
        with_ids.filter(is_valid_postal_key()),
        links,
        ["postal_code_ext", "household_id"],
    )
    to_rematch = unconfirmed.withColumns(
        {"stored_id": col("household_id"), "household_id": lit(None)}
    )
    return (
        match_households(to_rematch, links)
        .filter(isnotnull("household_id"))
        .select(
            "record_id", "postal_code_ext", "stored_id", "household_id", "id_origin"
        )
        .withColumnsRenamed({"household_id": "linked_id", "id_origin": "link_source"})
    )


def household_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per state how many records each matching pass resolves and why the rest fail."""
    tables = Tables(spark, data_dir)
    return compute_match_rates(
        match_households(tables["household_records"], tables["household_links"])
    )


def postal_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate each mailing record's postal key so that data providers can correct errors."""
    return validate_postal_keys(Tables(spark, data_dir)["household_records"])


def household_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored household ids that conflict with the links, since matching never overwrites a stored id."""
    tables = Tables(spark, data_dir)
    return find_household_id_conflicts(
        tables["household_records"], tables["household_links"]
    )
