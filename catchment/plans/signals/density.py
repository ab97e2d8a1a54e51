"""Signal density: heat maps at coarser grid resolutions, and hotspots as candidates for new locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
)

from catchment.functions.devices import hash_device_id, is_valid_device_id
from catchment.functions.grid import GRID_ACCURACY, Cell, is_valid_cell
from catchment.operators.components import label_clusters
from catchment.operators.joins import lookup, semi_join
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

# Grid accuracies in decimal places of a degree, finest first.
PYRAMID_ACCURACIES = (3, 2, 1)

# Side lengths in cells. North to south, an area spans about 1 km and a block about 100 m.
AREA_CELLS = 100
BLOCK_CELLS = 10
MIN_HOTSPOT_DEVICES = 5

# An HLL sketch with 2**13 registers has a standard error of 1.2%, and stays sparse for areas with few devices.
_AREA_SKETCH_BITS = 13
# (row, column) offsets to four of a block's eight neighbours; edges are undirected, so this covers the other four.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def build_density_pyramid(signals: DataFrame) -> DataFrame:
    """Count signals and exact distinct devices per cell at each accuracy, rolled up from the finest level."""
    finest_accuracy = PYRAMID_ACCURACIES[0]
    fine_cell = Cell.decode().coarser(10 ** (GRID_ACCURACY - finest_accuracy))
    rollup_cell = Cell("fine_row", "fine_col", fine_cell.scale).coarser(
        f"pow(10, {finest_accuracy} - accuracy)"
    )
    return (
        signals.filter(is_valid_cell())
        .groupBy(*fine_cell.columns("fine"), "device_id")
        .count()
        .withColumn("accuracy", explode(lit(list(PYRAMID_ACCURACIES))))
        .groupBy("accuracy", *rollup_cell.columns("cell"))
        .agg(
            F.sum("count").alias("total_signals"),
            count_distinct("device_id").alias("unique_devices"),
        )
    )


def estimate_area_devices(signals: DataFrame) -> DataFrame:
    """Return the exact signal count and approximate distinct device count per day and area."""
    approx_devices = hll_sketch_estimate(
        hll_sketch_agg(hash_device_id(), _AREA_SKETCH_BITS)
    )
    return (
        signals.filter(is_valid_cell() & isnotnull("observation_date"))
        .groupBy("observation_date", *Cell.decode().coarser(AREA_CELLS).columns("area"))
        .agg(count("*").alias("total_signals"), approx_devices.alias("approx_devices"))
    )


def find_hotspots(
    signals: DataFrame, min_devices: int = MIN_HOTSPOT_DEVICES
) -> DataFrame:
    """Return clusters of adjacent blocks that each have at least ``min_devices`` valid devices, with their sizes.

    A cluster is identified by its southernmost block, with ties going to the westernmost.
    """
    # Blocks are encoded like cells, so the lowest code in a cluster is the block that identifies it.
    block = Cell.decode().coarser(BLOCK_CELLS)
    block_code = Cell(block.row, block.col).code()
    valid_signals = signals.filter(is_valid_device_id() & is_valid_cell())
    block_devices = materialize(
        valid_signals.selectExpr(f"{block_code} AS block", "device_id").distinct()
    )
    dense_block_counts = (
        block_devices.groupBy("block").count().filter(col("count") >= min_devices)
    )
    dense_blocks = materialize(dense_block_counts.select("block"))
    neighbours = [
        expr(Cell.decode("block").moved(*offset).code())
        for offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges = dense_blocks.select(
        col("block").alias("a"), explode(array(*neighbours)).alias("b")
    )
    clusters = label_clusters(
        dense_blocks, semi_join(candidate_edges, dense_blocks.toDF("b"), "b"), "block"
    )
    return (
        lookup(block_devices, clusters, "block")
        .groupBy(
            *Cell.decode("cluster_id").columns("block"),
            col("cluster_size").alias("blocks"),
        )
        .agg(count_distinct("device_id").alias("devices"))
    )


def cell_density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll signals up to three coarser grid accuracies for heat maps."""
    return build_density_pyramid(Tables(spark, data_dir)["device_signals"])


def approx_area_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per day and kilometre-sized area, for when exact counts are too expensive."""
    return estimate_area_devices(Tables(spark, data_dir)["device_signals"])


def signal_hotspots(
    spark: SparkSession, data_dir: str, min_devices: int = MIN_HOTSPOT_DEVICES
) -> DataFrame:
    """Find hotspots (connected components of dense grid blocks) as candidates for new locations."""
    return find_hotspots(Tables(spark, data_dir)["device_signals"], min_devices)
