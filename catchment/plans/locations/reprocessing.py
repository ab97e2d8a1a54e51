"""Reprocess stale and unmapped lists by rebuilding their cells and then updating their load date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit

from catchment.operators.joins import semi_join
from catchment.plans.locations.cell_map import replace_cells, get_or_create_cell_map
from catchment.plans.locations.lists import find_stale_lists, get_list_table
from catchment.sources.days import today
from catchment.sources.paths import SharedPath
from catchment.sources.scratch import materialize, resolve_output_folder
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable

FEBRUARY_RUN_DATE = date(2020, 2, 10)


def compute_map_coverage(locations: DataFrame, cell_map: DataFrame) -> DataFrame:
    """For each list with locations, count its stored ``cells`` and its ``unmapped`` locations (those with no cells)."""
    cell_counts = cell_map.groupBy(col("point_id").alias("location_id")).count()
    return (
        locations.join(cell_counts, "location_id", "left")
        .groupBy("list_id")
        .agg(
            F.sum(coalesce("count", lit(0))).alias("cells"),
            count_if(isnull("count")).alias("unmapped"),
        )
    )


def reprocess_lists(
    list_table: VersionedTable,
    cell_map: VersionedTable,
    locations: DataFrame,
    updates: DataFrame,
    run_date: date,
) -> DataFrame:
    """Rebuild the cells of stale and unmapped lists, update their load date, and return a report on every list.

    Cells are written first, so an interrupted run never leaves a list with a new load date but without its cells.
    Only changed rows are written, so a rerun for the same date adds no version to either table.
    """

    def with_coverage(df: DataFrame, suffix: str) -> DataFrame:
        count_columns = [f"cells_{suffix}", f"unmapped_{suffix}"]
        coverage = compute_map_coverage(locations, cell_map.read()).toDF(
            "list_id", *count_columns
        )
        return df.join(coverage, "list_id", "left").fillna(0, count_columns)

    existing_lists = list_table.read()
    stale = (
        find_stale_lists(existing_lists, updates)
        .select("list_id", lit(True).alias("is_stale"))
        .distinct()
    )
    coverage_before = with_coverage(
        existing_lists.select("list_id").join(stale, "list_id", "left"), "before"
    )
    list_checks = materialize(
        coverage_before.withColumn(
            "reprocessed", isnotnull("is_stale") | (col("unmapped_before") > 0)
        )
    )

    lists_to_reprocess = list_checks.filter("reprocessed")
    replace_cells(cell_map, semi_join(locations, lists_to_reprocess, "list_id"))
    lists_to_update = existing_lists.join(
        lists_to_reprocess, "list_id", "left_semi"
    ).filter(~col("load_date").eqNullSafe(run_date))
    list_table.upsert(lists_to_update.withColumn("load_date", lit(run_date)))

    report = with_coverage(
        list_checks.join(list_table.read().select("list_id", "load_date"), "list_id"),
        "after",
    )
    return report.select(
        "list_id",
        "reprocessed",
        "load_date",
        "cells_before",
        "cells_after",
        "unmapped_before",
        "unmapped_after",
    )


def list_reprocessing(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    output_dir: str | None = None,
    map_dir: str | None = None,
) -> DataFrame:
    """Rebuild the cells of every stale or unmapped list and set its load date to ``run_date`` (default: today).

    Uses the list table in ``output_dir`` and the cell map in ``map_dir``, which defaults to the same folder.
    A missing table is initialized from the lists or last mapped positions in ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    locations = tables["target_locations"]
    list_table = get_list_table(folder)
    cell_map = get_or_create_cell_map(
        SharedPath(spark, map_dir) if map_dir else folder, locations
    )
    list_table.start_from(tables["location_lists"])
    return reprocess_lists(
        list_table, cell_map, locations, tables["list_updates"], run_date or today()
    )


def february_list_reprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess the stale and unmapped lists with a load date of 10 February 2020."""
    return list_reprocessing(spark, data_dir, FEBRUARY_RUN_DATE, output_dir)
