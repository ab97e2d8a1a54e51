"""Build the household graph: match mailing records by postal key and create households for unmatched keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, when

from catchment.functions.addresses import is_valid_postal_key, postal_key
from catchment.functions.text import is_full_match, upper_trim
from catchment.operators.components import label_clusters, build_star_edges
from catchment.operators.joins import lookup
from catchment.operators.ordering import with_global_row_number
from catchment.sources.parquet import create_table, require_table_absent
from catchment.sources.scratch import resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable

# Sources of links from postal keys to households, in priority order.
PRIMARY_LINK_SOURCE = "primary"
SUPPLEMENTARY_LINK_SOURCE = "supplementary"
LINK_SOURCES = (PRIMARY_LINK_SOURCE, SUPPLEMENTARY_LINK_SOURCE)

STORED_ORIGIN = "stored"
NEW_ORIGIN = "new"
NEW_HOUSEHOLD_SOURCE = "household_quarterly"

_POSTAL_KEY = "postal_code_ext"


def match_households(
    records: DataFrame, links: DataFrame, sources: Sequence[str] = LINK_SOURCES
) -> DataFrame:
    """Fill in each record's postal key and household id, and record the id's source in ``id_origin``.

    A stored id is preserved. Otherwise the lowest id from the first source containing the key is used. Links are
    pivoted to one row per key with a column per source, so all matching passes share a single join.
    """
    linked_id = col("household_id")
    ids_by_key = links.groupBy(_POSTAL_KEY).agg(
        *(
            F.min(when(col("link_source") == source, linked_id)).alias(source)
            for source in sources
        )
    )
    id_columns = {STORED_ORIGIN: "household_id"} | {
        source: source for source in sources
    }
    origins = [
        when(col(column).isNotNull(), origin) for origin, column in id_columns.items()
    ]
    return (
        lookup(
            records.withColumn(_POSTAL_KEY, postal_key()),
            ids_by_key,
            _POSTAL_KEY,
            "left",
        )
        .withColumns(
            {
                "household_id": coalesce(*id_columns.values()),
                "id_origin": coalesce(*origins),
            }
        )
        .drop(*sources)
    )


def match_parcels(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Fill each null ``parcel_id`` with the lowest parcel id of the record's household."""
    min_parcel_ids = parcels.groupBy("household_id").agg(
        F.min("parcel_id").alias("lowest_parcel")
    )
    matched = lookup(records, min_parcel_ids, "household_id", "left")
    return matched.withColumn("parcel_id", coalesce("parcel_id", "lowest_parcel")).drop(
        "lowest_parcel"
    )


def get_max_household_id(links: DataFrame) -> int:
    """Return the highest linked household id. Raise if none exists: the input is bad and starting at 1 is unsafe."""
    (max_id,) = (
        _filter_links_by_source(links, *LINK_SOURCES).agg(F.max("household_id")).first()
    )
    if max_id is None:
        raise ValueError(
            "the household links hold no household id to number new households from"
        )
    return max_id


def create_new_households(matched: DataFrame, max_id: int) -> DataFrame:
    """Create one household, with a representative address, for each postal key among the unmatched records."""
    zip_number = when(
        is_full_match(trim("zip5"), "[0-9]{1,9}"), col("zip5").try_cast("int")
    )
    addresses = (
        _filter_unmatched(matched)
        .groupBy(_POSTAL_KEY)
        .agg(
            F.max(upper_trim("state")).alias("state"),
            F.min(zip_number).alias("zip5"),
            F.max(upper_trim("city")).alias("city"),
            F.min(upper_trim("address_1")).alias("address_primary"),
            F.min(upper_trim("address_2")).alias("address_secondary"),
        )
    )
    return _assign_household_ids(addresses, max_id).withColumn(
        "source", lit(NEW_HOUSEHOLD_SOURCE)
    )


def cluster_households(links: DataFrame) -> DataFrame:
    """Label each household id with its connected component, using shared postal keys as edges."""
    households = links.filter(col("household_id").isNotNull())
    edges = build_star_edges(
        households.filter(is_valid_postal_key()), [_POSTAL_KEY], "household_id"
    )
    return label_clusters(
        households.select("household_id").distinct(), edges, "household_id"
    )


def household_graph_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mailing records with their household and parcel ids, and create the ``new_households`` table.

    That table is written last and never overwritten, so an interrupted run can be retried but a completed one cannot.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    require_table_absent(folder / "new_households")
    max_id = get_max_household_id(tables["household_links"])

    matched = match_households(tables["household_records"], tables["household_links"])
    records_table = VersionedTable(folder / "household_records", key=["record_id"])
    records_table.replace(match_parcels(matched, tables["parcels"]).drop("id_origin"))
    records = records_table.read()
    create_table(create_new_households(records, max_id), folder / "new_households")
    return records.select("record_id", _POSTAL_KEY, "household_id", "parcel_id")


def new_households(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a table that assigns consecutive ids to unmatched postal keys, starting above the current maximum."""
    tables = Tables(spark, data_dir)
    target_path = resolve_output_folder(spark, output_dir) / "new_households"
    require_table_absent(target_path)
    matched = match_households(tables["household_records"], tables["household_links"])
    return create_table(
        create_new_households(matched, get_max_household_id(tables["household_links"])),
        target_path,
    )


def household_id_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finish the quarterly cycle: upsert the new households into the links and assign their ids to the records.

    Links are written first, so any later run, including a retry, reuses those ids and never issues one twice.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    records = tables["household_records"]
    input_links = tables["household_links"]
    supplementary_table = VersionedTable(
        folder / "supplementary_links", key=[_POSTAL_KEY, "household_id"]
    )
    supplementary_table.start_from(
        _filter_links_by_source(input_links, SUPPLEMENTARY_LINK_SOURCE)
    )
    links = _filter_links_by_source(input_links, *LINK_SOURCES).unionByName(
        supplementary_table.read()
    )

    new_keys = (
        _filter_unmatched(match_households(records, links))
        .select(_POSTAL_KEY)
        .distinct()
    )
    new_links = _assign_household_ids(new_keys, get_max_household_id(links))
    supplementary_table.upsert(
        new_links.withColumn("link_source", lit(SUPPLEMENTARY_LINK_SOURCE))
    )

    all_links = links.unionByName(new_links.withColumn("link_source", lit(NEW_ORIGIN)))
    records_table = VersionedTable(folder / "household_records", key=["record_id"])
    records_table.replace(
        match_households(records, all_links, sources=(*LINK_SOURCES, NEW_ORIGIN))
    )
    return records_table.read().select("record_id", "household_id", "id_origin")


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster household ids that are connected through shared postal keys, across all link sources."""
    return cluster_households(Tables(spark, data_dir)["household_links"])


def _filter_links_by_source(links: DataFrame, *sources: str) -> DataFrame:
    return links.filter(col("link_source").isin(*sources))


def _filter_unmatched(matched: DataFrame) -> DataFrame:
    return matched.filter(col("household_id").isNull() & col(_POSTAL_KEY).isNotNull())


def _assign_household_ids(households: DataFrame, max_id: int) -> DataFrame:
    return with_global_row_number(
        households, [_POSTAL_KEY], "household_id", first=max_id + 1
    ).select("household_id", *households.columns)
