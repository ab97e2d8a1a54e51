"""Gzip-compressed delimited exports for downstream systems: a single file, numbered chunks or part files.

Formatting and compression run on the executors. An export is moved to its target only once fully written.
"""

import csv
import gzip
import io
from dataclasses import dataclass

from pyspark.sql import DataFrame

from catchment.sources.parquet import Schema
from catchment.sources.paths import SharedPath, map_in_parallel

MAX_SINGLE_FILE_BYTES = 5_368_709_120
DEFAULT_CHUNK_RECORDS = 10_000_000_000


class ExportTooLargeError(RuntimeError):
    """Raised when a single-file export exceeds the size limit."""


@dataclass(frozen=True)
class TextFormat:
    """A UTF-8 CSV dialect. Values with a separator, quote or line break are quoted, and embedded quotes doubled."""

    extension: str
    separator: str
    null_text: str
    header: bool

    def options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader and writer options for this dialect."""
        return {
            "sep": self.separator,
            "nullValue": self.null_text,
            "header": self.header,
            "escape": '"',
            "emptyValue": "",
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def header_line(self, columns: list[str]) -> str:
        """Return the header line, or an empty string if the format has no header."""
        buffer = io.StringIO()
        if self.header:
            csv.writer(buffer, delimiter=self.separator, lineterminator="\n").writerow(
                columns
            )
        return buffer.getvalue()


CSV = TextFormat("csv", ",", null_text="NULL", header=True)
TSV = TextFormat("tsv", "\t", null_text="", header=True)
HEADERLESS_TSV = TextFormat("tsv", "\t", null_text="", header=False)


def read_export(
    source: SharedPath, schema: Schema, text_format: TextFormat
) -> DataFrame:
    """Read an exported file or folder. Empty strings and the format's null marker are read as null."""
    reader = source.spark.read.schema(schema).options(**text_format.options())
    return reader.csv(str(source), multiLine=True, mode="FAILFAST")


def write_part_files(
    df: DataFrame, target: SharedPath, text_format: TextFormat
) -> None:
    """Overwrite the folder ``target`` with one part file per task."""
    with target.replacement() as staged_path:
        _write(df, staged_path, text_format)


def write_chunks(
    df: DataFrame,
    target: SharedPath,
    text_format: TextFormat,
    chunk_records: int = DEFAULT_CHUNK_RECORDS,
) -> None:
    """Overwrite the folder ``target`` with numbered files of at most ``chunk_records`` records, header included."""
    rows_per_chunk = chunk_records - 1 if text_format.header else chunk_records
    if rows_per_chunk < 1:
        raise ValueError(f"a chunk of {chunk_records} records has no room for a row")
    with target.replacement() as staged_path:
        parts = _write(df, staged_path, text_format, maxRecordsPerFile=rows_per_chunk)
        chunk_names = {
            part: f"chunk-{n:06d}.{text_format.extension}.gz"
            for n, part in enumerate(parts, start=1)
        }
        map_in_parallel(
            lambda part: part.move_to(staged_path / chunk_names[part]), parts
        )


def write_single_file(
    df: DataFrame,
    target: SharedPath,
    text_format: TextFormat,
    max_bytes: int = MAX_SINGLE_FILE_BYTES,
) -> None:
    """Overwrite the file ``target``, or raise ``ExportTooLargeError`` and leave it unchanged.

    Concatenated gzip members form a valid gzip file, so there is no need to coalesce to one partition. The
    part files are compressed in parallel, then concatenated if their total size is within ``max_bytes``.
    """
    header = gzip.compress(text_format.header_line(df.columns).encode(), mtime=0)
    with target.parent.staging() as staging_folder:
        parts = _write(df, staging_folder / "parts", text_format, header=False)
        total_bytes = len(header) + sum(map_in_parallel(SharedPath.size, parts))
        if total_bytes > max_bytes:
            raise ExportTooLargeError(
                f"{target} would hold {total_bytes} bytes; the limit is {max_bytes}"
            )
        merged_file = staging_folder / "joined"
        merged_file.write(header, parts)
        merged_file.publish_as(target)


def _write(
    df: DataFrame, folder: SharedPath, text_format: TextFormat, **overrides
) -> list[SharedPath]:
    options = (
        text_format.options()
        | {"compression": "gzip", "extension": text_format.extension}
        | overrides
    )
    if len(df.columns) == 1 and not text_format.null_text:
        # A single unquoted empty field would produce a blank line, which Spark skips on both write and read.
        options["quoteAll"] = True
    df.write.options(**options).csv(str(folder))
    return folder.children("part-")
