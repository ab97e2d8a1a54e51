"""Spark session configuration for CLI jobs, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE detects skew by compressed size, which understates hot keys because their similar rows compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep streaming state on disk rather than on the executor heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every Column and rendering the full plan on every AQE re-plan are expensive.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and parallelism are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {
        key: old_value
        for key, value in values.items()
        if (old_value := spark.conf.get(key, None)) != value
    }
    for key in previous_values:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, old_value in previous_values.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)
