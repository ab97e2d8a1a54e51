"""Idempotent micro-batch writes, so that a batch replayed after a restart does not create duplicates."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from catchment.sources.days import DatePartitionedTable
from catchment.sources.parquet import Schema, create_empty_df, read_table
from catchment.sources.paths import SharedPath

BATCH_ID_COLUMN = "batch_id"


def batch_writer(
    stream_df: DataFrame,
    table_path: SharedPath,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that calls ``write_batch`` and checkpoints inside the target table's folder."""
    return stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", get_checkpoint_location(table_path)
    )


def get_checkpoint_location(table_path: SharedPath) -> str:
    """Return the checkpoint location of a table's stream. The checkpoint and table are only valid together."""
    return str(table_path / "_checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Raises if a batch fails."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID."""

    folder: SharedPath
    schema: Schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless a previous attempt already committed it."""
        _write_idempotently(
            batch_df,
            self.folder / f"{BATCH_ID_COLUMN}={batch_id}",
            lambda path: batch_df.write.parquet(str(path)),
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not self.folder.children(BATCH_ID_COLUMN):
            return create_empty_df(self.folder.spark, self.schema)
        return read_table(self.folder, self.schema).drop(BATCH_ID_COLUMN)


def append_to_date_partitions(
    batch_df: DataFrame, batch_id: int, table: DatePartitionedTable
) -> None:
    """Append a micro-batch to date partitions. It is fully staged first, so a replay only moves the remaining files."""
    landing_folder = table.root / "_landing" / f"{BATCH_ID_COLUMN}={batch_id}"
    _write_idempotently(
        batch_df, landing_folder, lambda path: replace(table, root=path).write(batch_df)
    )
    table.take_files(replace(table, root=landing_folder))


def _write_idempotently(
    batch_df: DataFrame, target: SharedPath, write_fn: Callable[[SharedPath], None]
) -> None:
    if target.is_complete():
        # Force evaluation with a no-op write, since streaming state is only updated when the batch is computed.
        batch_df.write.format("noop").mode("append").save()
        return
    with target.replacement() as staged_path:
        write_fn(staged_path)
    target.mark_complete()
