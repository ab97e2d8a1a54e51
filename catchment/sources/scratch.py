"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from catchment.session import settings
from catchment.sources.parquet import write_table
from catchment.sources.paths import SharedPath, generate_unique_name

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

log = logging.getLogger(__name__)


def get_checkpoint_root(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="catchment-"))
    return SharedPath(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a folder for intermediate files that is deleted when the Spark application exits."""
    return get_checkpoint_root(spark).temporary_child("scratch")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return a job's output folder: ``output_dir`` if given, otherwise a unique path under the checkpoint root."""
    if output_dir:
        return SharedPath(spark, output_dir)
    folder = get_checkpoint_root(spark) / generate_unique_name("output")
    log.info("no output folder was given, so tables are stored in %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for deciding whether to broadcast the result.
    """
    return write_table(rows, create_scratch_folder(rows.sparkSession) / "rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``materialize`` that frees disk space early, for long multi-step computations.

    Each step's shuffle files are deleted as soon as its table is written, and the tables are deleted on exit.
    """
    with get_checkpoint_root(spark).staging() as folder:

        def materialize_step(rows: DataFrame) -> DataFrame:
            with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                return write_table(rows, folder / generate_unique_name("rows"))

        yield materialize_step
