"""Output tables that are written in full as plain Parquet folders, compatible with any Parquet reader."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from catchment.session import settings
from catchment.sources.paths import SharedPath

Schema = StructType | str


def read_table(folder: SharedPath, schema: Schema) -> DataFrame:
    """Read a Parquet folder with an explicit schema, which avoids a schema inference job."""
    return folder.spark.read.schema(schema).parquet(str(folder))


def read_partitions(
    root: SharedPath, partitions: Sequence[SharedPath], schema: Schema
) -> DataFrame:
    """Read the given partition folders of a table without listing the others."""
    if not partitions:
        return create_empty_df(root.spark, schema)
    return (
        root.spark.read.schema(schema)
        .option("basePath", str(root))
        .parquet(*map(str, partitions))
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    row_type = schema if isinstance(schema, StructType) else f"struct<{schema}>"
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_table(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Write ``df`` to a folder that does not exist yet, and read it back."""
    df.write.parquet(str(folder))
    return read_table(folder, df.schema)


def replace_table(
    df: DataFrame, target: SharedPath, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with ``df`` and read it back. A failed write leaves the table unchanged.

    Files are range-partitioned on the ``cluster_by`` columns to enable data skipping for filtered
    reads. If the first column may be skewed, add more columns to split its hot keys.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    with target.replacement() as staged_path:
        df.write.parquet(str(staged_path))
    return read_table(target, df.schema)


def single_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each task reads at most one file, so copying files preserves their clustering."""
    return settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        },
    )


def create_table(df: DataFrame, target: SharedPath) -> DataFrame:
    """Create a table that must not already exist, and read it back. A failed write leaves nothing at ``target``."""
    require_table_absent(target)
    with target.parent.staging() as staged_path:
        df.write.parquet(str(staged_path))
        staged_path.move_to(target)
    return read_table(target, df.schema)


def require_table_absent(target: SharedPath) -> None:
    """Fail fast with ``FileExistsError`` if a table that must not be overwritten already exists."""
    if target.exists():
        raise FileExistsError(f"{target} already exists and will not be overwritten")
