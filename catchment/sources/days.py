"""Date-partitioned Parquet tables, with one folder per day such as ``dt=2020-01-15``."""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from catchment.sources.parquet import Schema, create_empty_df, read_partitions
from catchment.sources.paths import OUTGOING_FOLDER, SharedPath, map_in_parallel

# Spark's partition name for null values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Stores the schema for readers, since it cannot be inferred while the table is empty.
_DEFINITION_FILE = "_definition.json"


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the date in ``column``. ``schema`` includes the partition column."""

    root: SharedPath
    schema: Schema
    column: str = "dt"

    @classmethod
    def stored_in(cls, root: SharedPath) -> Self | None:
        """Load the table from the definition saved by its last writer, or return None if there is none."""
        if not (root / _DEFINITION_FILE).exists():
            return None
        definition = json.loads((root / _DEFINITION_FILE).read())
        return cls(
            root, StructType.fromJson(definition["schema"]), definition["column"]
        )

    def folder(self, day: date | None) -> SharedPath:
        """Return the partition path for a date. None maps to the null partition."""
        return self.root / f"{self.column}={day or _NULL_PARTITION_VALUE}"

    def days(self) -> list[date | None]:
        """List the dates of all partitions, including incomplete ones."""
        partition_values = [
            folder.partition_value for folder in self.root.children(f"{self.column}=")
        ]
        return [
            None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)
            for value in partition_values
        ]

    def completed(self, days: Sequence[date]) -> list[date]:
        """Return the dates in ``days`` whose partition has a completion marker."""
        existing_days = self._present(days)
        completion_flags = map_in_parallel(
            SharedPath.is_complete, map(self.folder, existing_days)
        )
        return [
            day
            for day, is_complete in zip(existing_days, completion_flags, strict=True)
            if is_complete
        ]

    def pending(self, days: Sequence[date]) -> list[date]:
        """Return the dates in ``days`` whose partition is missing or incomplete."""
        return sorted(set(days) - set(self.completed(days)))

    def is_on(self, days: Collection[date | None]) -> Column:
        """Build a null-safe predicate that matches rows whose partition date is in ``days``."""
        date_col = col(self.column)
        is_in_days = date_col.isin(*filter(None, days))
        return (
            date_col.isNull() | is_in_days
            if None in days
            else date_col.isNotNull() & is_in_days
        )

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed or opened.

        A partition whose overwrite was interrupted is read from its backup in the outgoing folder.
        """
        partitions, backups = self.root.children(
            f"{self.column}="
        ), self.root.stranded_entries(f"{self.column}=")
        if days is not None:
            names = {self.folder(day).name for day in days}
            partitions, backups = (
                [path for path in paths if path.name in names]
                for paths in (partitions, backups)
            )
        df = read_partitions(self.root, partitions, self.schema)
        if not backups:
            return df
        return df.unionByName(
            read_partitions(self.root / OUTGOING_FOLDER, backups, self.schema)
        )

    def recover(self) -> None:
        """Recover the partitions whose overwrite was interrupted."""
        for backup in (self.root / OUTGOING_FOLDER).children():
            (self.root / backup.name).recover()

    def write(
        self, df: DataFrame, sort_by: Sequence[str] = (), *, rebalance: bool = True
    ) -> None:
        """Create the table, whose folder must not exist. Skip ``rebalance`` if ``df`` is already partitioned by day."""
        # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        partitioned_df = df.hint("rebalance", self.column) if rebalance else df
        partitioned_df.sortWithinPartitions(self.column, *sort_by).write.partitionBy(
            self.column
        ).parquet(str(self.root))

    def append(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append rows to their partitions as new files, without modifying existing files.

        Spark's append mode is avoided because it would also commit files left in the table folder by a killed job.
        """
        with self._drafts(df, rebalance=rebalance) as staging_table:
            self.take_files(staging_table)

    def take_files(self, staging_table: Self) -> None:
        """Move another table's files into this table's partitions. If interrupted, a retry moves the rest."""

        def move_partition_files(day: date | None) -> None:
            for file in staging_table.folder(day).children("part-"):
                file.move_to(self.folder(day) / file.name)

        self.recover()
        self._define()
        map_in_parallel(move_partition_files, staging_table.days())

    def publish(
        self, df: DataFrame, days: Iterable[date] = (), sort_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the partition of every date in ``df`` or ``days`` and mark it complete.

        One Spark job writes all partitions. Each is marked complete only after its files are in place.
        """
        with self._drafts(df, sort_by) as staging_table:

            def publish_partition(day: date | None) -> None:
                staged_path = staging_table.folder(day)
                target = self.folder(day)
                staged_path.create_folder()
                staged_path.publish_as(target)
                target.mark_complete()

            self._define()
            map_in_parallel(publish_partition, {*days, *staging_table.days()})

    def _define(self) -> None:
        schema = create_empty_df(self.root.spark, self.schema).schema
        file = self.root / _DEFINITION_FILE
        definition = json.dumps(
            {"column": self.column, "schema": schema.jsonValue()}
        ).encode()
        if not file.exists() or file.read() != definition:
            with file.replacement() as staged_path:
                staged_path.write(definition)

    def _present(self, days: Iterable[date | None]) -> list[date | None]:
        existing_days = set(self.days())
        return [day for day in days if day in existing_days]

    @contextmanager
    def _drafts(
        self, df: DataFrame, sort_by: Sequence[str] = (), *, rebalance: bool = True
    ) -> Iterator[Self]:
        """Write ``df`` to a date-partitioned staging table in a hidden folder and yield that table."""
        with self.root.staging() as staging_folder:
            staging_table = replace(self, root=staging_folder)
            staging_table.write(df, sort_by, rebalance=rebalance)
            yield staging_table
