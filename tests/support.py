"""Test helpers for building small tables and comparing results, plus pure-Python geospatial references."""

import gzip
import math
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catchment.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame, where `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return pa.table(connection.sql(sql))


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(result, sql, data_dir):
    """Assert that `result` has the query's schema and rows, ignoring row order and floating-point error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    is_double = {
        field.name: pa.types.is_floating(field.type) for field in actual.schema
    }
    sort_keys = [(name, "ascending") for name in sorted(is_double, key=is_double.get)]
    actual, expected = (
        actual.sort_by(sort_keys).to_pydict(),
        expected.sort_by(sort_keys).to_pydict(),
    )
    for name, values in expected.items():
        assert actual[name] == [approx_if_float(value) for value in values], name


def approx_if_float(value):
    """Wrap a float in `pytest.approx` to tolerate rounding; return other values unchanged."""
    return (
        pytest.approx(value, rel=1e-9, abs=1e-7) if isinstance(value, float) else value
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or iterable as a Counter, preserving duplicates but ignoring order."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_file_mtimes(path):
    """Return the modification time of every file under `path`, keyed by file path."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(str(path)).rglob("*")
        if file.is_file()
    }


def read_gzip_text(path):
    return gzip.decompress(Path(str(path)).read_bytes()).decode()


def get_physical_plan(df, capsys):
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def haversine_metres(lat1, lon1, lat2, lon2):
    lat_term = math.sin(math.radians(lat1 - lat2) / 2) ** 2
    lon_term = math.sin(math.radians(lon1 - lon2) / 2) ** 2
    h = (
        lat_term
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * lon_term
    )
    return 12_742_000 * math.asin(math.sqrt(min(h, 1)))


def get_cell_code(lat, lon, north=0, east=0):
    """Return the grid cell code for a coordinate, offset by `north` rows and `east` columns."""
    row = math.floor(lat * 10_000) + north
    col = math.floor(lon * 10_000) + east
    return (row + 900_000) * 3_600_000 + (col + 1_800_000) % 3_600_000


def delete_last_commit(base_dir):
    """Delete the latest checkpoint commit to simulate a stream that stopped before committing its last written batch."""
    last_commit = max(
        Path(str(base_dir)).rglob("_checkpoint/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def uncommitted_task_folder(table_path):
    """Return the temporary directory where a job killed mid-write leaves the output of a completed task."""
    return str(table_path / "_temporary/0/task_202001150000_0001_m_000000")
