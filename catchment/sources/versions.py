"""Versioned tables that support upserts on top of immutable Parquet files.

Each write goes to a new version folder, which is committed by writing its completion marker. A job can
therefore read a table while writing its next version, and uncommitted versions from an interrupted job
are ignored. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from catchment.operators.joins import anti_join, semi_join
from catchment.sources.parquet import read_partitions
from catchment.sources.paths import SharedPath, map_in_parallel

MAX_CHANGE_SETS = 16

# Subfolders for full snapshots, change sets and table definitions (schema and settings).
_SNAPSHOT = "snapshots"
_CHANGES = "changes"
_DEFINITIONS = "definitions"

_DAY = "table_day"
_NUMBER = "table_version"
_DELETED = "row_deleted"
_MAX_LENGTH = "max_length"


class _Version(NamedTuple):
    number: int
    kind: str
    folder: SharedPath


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table made up of the latest snapshot and the change sets written after it.

    ``key`` lists the primary key columns, compared null-safely. For each key, the latest row wins or, if given, the
    first by the SQL ordering ``precedence``. Conflicts are resolved on read, so an upsert need not scan stored rows.

    An upsert writes only the changed rows. Change sets are compacted into a new snapshot once they exceed
    ``MAX_CHANGE_SETS``. If the SQL expression ``day`` maps each key to a day number, each day partition is versioned
    separately and only changed partitions are rewritten. Upserts then commit one partition at a time, latest first.
    """

    folder: SharedPath
    key: Sequence[str]
    day: str | None = None
    precedence: str | None = None

    @classmethod
    def stored_in(cls, folder: SharedPath) -> Self | None:
        """Load the table from the definition saved by its writer, or return None if there is none."""
        definition = _definition(folder)
        return definition and cls(
            folder, definition["key"], definition["day"], definition["precedence"]
        )

    def exists(self) -> bool:
        """Check whether any version has been fully written."""
        return bool((self.folder / _DEFINITIONS).children(_NUMBER))

    def read(self, from_day: int | None = None) -> DataFrame:
        """Read the current rows. The result stays valid and is unaffected by later writes."""
        return self._read(
            [day for day in self._days() if from_day is None or day >= from_day]
        )

    def start_from(self, initial: DataFrame) -> None:
        """Initialize the table with ``initial`` if it does not exist."""
        if not self.exists():
            self.replace(initial)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, _SNAPSHOT, also_days=self._days())
        if not self.exists():
            self._define(df.schema)

    def upsert(self, df: DataFrame, delete_flag: str | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows where ``delete_flag`` is true are deleted.

        Empty input does not create a version.
        """
        df = (
            df.withColumnRenamed(delete_flag, _DELETED)
            if delete_flag
            else df.withColumn(_DELETED, lit(False))
        )
        if not self.exists():
            self.replace(df.filter(~col(_DELETED)).drop(_DELETED))
            return
        changed_days = self._write(df.select(*self._schema().names, _DELETED), _CHANGES)
        if days_to_compact := [
            day
            for day in changed_days
            if len(self._live_versions(day)) > MAX_CHANGE_SETS
        ]:
            self._write(
                self._read(days_to_compact), _SNAPSHOT, also_days=days_to_compact
            )

    def add_text_column(self, name: str, max_length: int) -> None:
        """Add a nullable string column if it does not exist, without rewriting any data.

        Subsequent writes fail if a value in that column exceeds ``max_length``.
        """
        schema = self._schema()
        if name not in schema.names:
            self._define(schema.add(name, "string", metadata={_MAX_LENGTH: max_length}))

    def _read(self, days: Sequence[int]) -> DataFrame:
        schema = self._schema()
        versions = [
            version
            for day_versions in map_in_parallel(self._live_versions, days)
            for version in day_versions
        ]
        read_schema = (
            StructType(list(schema))
            .add(_DELETED, "boolean")
            .add(_DAY, "long")
            .add(_NUMBER, "long")
        )
        folders = {
            kind: [version.folder for version in versions if version.kind == kind]
            for kind in (_SNAPSHOT, _CHANGES)
        }
        snapshot_df, changes_df = (
            read_partitions(self.folder / kind, paths, read_schema)
            for kind, paths in folders.items()
        )
        if not folders[_CHANGES]:
            return snapshot_df.select(*schema.names)

        unchanged_df = anti_join(snapshot_df, changes_df, self.key, nulls_match=True)
        if self.precedence:
            changes_df = changes_df.unionByName(
                semi_join(snapshot_df, changes_df, self.key, nulls_match=True)
            )
        order_by = ", ".join(filter(None, [self.precedence, f"{_NUMBER} DESC"]))
        rank = expr(
            f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order_by})"
        )
        deduplicated_df = changes_df.withColumn("_rank", rank).filter(
            f"_rank = 1 AND {_DELETED} IS NOT TRUE"
        )
        return unchanged_df.select(*schema.names).union(
            deduplicated_df.select(*schema.names)
        )

    def _write(
        self, df: DataFrame, kind: str, also_days: Sequence[int] = ()
    ) -> list[int]:
        """Commit a new version for each day partition in ``df`` or ``also_days``, and return those days."""
        for field in self._schema() if self.exists() else ():
            if _MAX_LENGTH in field.metadata:
                df = df.withColumn(field.name, _enforce_max_length(field))
        output_df = df.withColumn(_DAY, self._day_number())
        with self.folder.staging() as staging_folder:
            (
                output_df.hint("rebalance", _DAY) if self.day else output_df
            ).write.partitionBy(_DAY).parquet(str(staging_folder))
            days = sorted(
                {*also_days, *_list_day_partitions(staging_folder)}, reverse=True
            )
            for day, versions in zip(
                days, map_in_parallel(self._all_versions, days), strict=True
            ):
                next_version = (
                    max((version.number for version in versions), default=0) + 1
                )
                staged_path = staging_folder / f"{_DAY}={day}"
                target = (
                    self.folder
                    / kind
                    / staged_path.name
                    / f"{_NUMBER}={next_version:09d}"
                )
                if staged_path.exists():
                    staged_path.move_to(target)
                target.mark_complete()
        return days

    def _define(self, schema: StructType) -> None:
        definition = {
            "key": list(self.key),
            "day": self.day,
            "precedence": self.precedence,
        }
        folder = self.folder / _DEFINITIONS
        with (
            folder / f"{_NUMBER}={len(folder.children(_NUMBER)) + 1:09d}.json"
        ).replacement() as staged_path:
            staged_path.write(
                json.dumps(definition | {"schema": schema.jsonValue()}).encode()
            )

    def _schema(self) -> StructType:
        if not (definition := _definition(self.folder)):
            raise FileNotFoundError(f"{self.folder} holds no table")
        return StructType.fromJson(definition["schema"])

    def _day_number(self) -> Column:
        return expr(f"coalesce(bigint({self.day or 0}), 0)")

    def _days(self) -> list[int]:
        return sorted(
            {
                *_list_day_partitions(self.folder / _SNAPSHOT),
                *_list_day_partitions(self.folder / _CHANGES),
            }
        )

    def _all_versions(self, day: int) -> list[_Version]:
        return [
            _Version(int(folder.partition_value), kind, folder)
            for kind in (_SNAPSHOT, _CHANGES)
            for folder in (self.folder / kind / f"{_DAY}={day}").children(_NUMBER)
        ]

    def _live_versions(self, day: int) -> list[_Version]:
        """Return a day partition's committed versions, newest first, back to and including its latest snapshot."""
        live_versions = []
        for version in sorted(self._all_versions(day), reverse=True):
            if version.folder.is_complete():
                live_versions.append(version)
                if version.kind == _SNAPSHOT:
                    break
        return live_versions


def _definition(folder: SharedPath) -> dict | None:
    files = (folder / _DEFINITIONS).children(_NUMBER)
    return json.loads(files[-1].read()) if files else None


def _list_day_partitions(folder: SharedPath) -> list[int]:
    return [int(partition.partition_value) for partition in folder.children(_DAY)]


def _enforce_max_length(field: StructField) -> Column:
    max_length = field.metadata[_MAX_LENGTH]
    length_error = raise_error(f"{field.name} takes at most {max_length} characters")
    return when(length(field.name) > max_length, length_error).otherwise(
        col(field.name)
    )
