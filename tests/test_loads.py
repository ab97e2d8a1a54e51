"""Tests that loads ingest valid lines, quarantine invalid ones and can be rerun."""

import gzip
import os
from datetime import date
from pathlib import Path

import pytest

from catchment.plans.exchange.duckdb_sql import PARSED_LINES, STAGED_COUNTS_UPSERT
from catchment.plans.exchange.loads import (
    COUNT_LAYOUT,
    LoadTarget,
    daily_observation_transfer,
    load_staged_files,
    parse_staged_lines,
    transfer_counts,
    upsert_counts,
)
from catchment.sources.tables import Tables
from catchment.sources.versions import VersionedTable
from catchment.streaming.staged_files import load_new_files
from tests.edge_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    delete_last_commit,
    uncommitted_task_folder,
    write_tables,
)

VALID_LINES = {
    "a\t1\t2020-02-29\tweb\t3000000000": (
        "a",
        1,
        date(2020, 2, 29),
        "web",
        3_000_000_000,
    ),
    ' "b\t-07\t\\N\tNULL\t': (' "b', -7, None, "NULL", None),
    "\t\t\t\t": (None,) * 5,
}
# Synthetic, deliberately malformed lines, mapped to their expected reject reasons.
INVALID_LINES = {
    "": "wrong number of fields",
    "a\t1\t2020-01-01\tweb\t1\t": "wrong number of fields",
    "a\tNULL\t2020-01-01\tweb\t1": "campaign_id malformed",
    "a\t1\t2019-02-29\tweb\t1": "event_date malformed",
    f"a\t1\t2020-01-01\t{'m' * 51}\t1": "metadata too long",
}


@pytest.fixture
def staging(tmp_path):
    (tmp_path / "staging").mkdir()
    return tmp_path / "staging"


def write_staged_file(file, lines):
    file.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def test_bulk_load_appends_valid_lines_and_quarantines_invalid_lines(
    spark, staging, folder
):
    write_staged_file(staging / "counts.tsv.gz", [*INVALID_LINES, *VALID_LINES])
    assert to_multiset(
        load_staged_files(spark, str(staging), str(folder)).drop("source_file")
    ) == to_multiset(VALID_LINES.values())
    quarantined = LoadTarget(folder).quarantined().collect()
    assert to_multiset(row[1:] for row in quarantined) == to_multiset(
        INVALID_LINES.items()
    )
    assert {Path(row.source_file).name for row in quarantined} == {"counts.tsv.gz"}

    write_staged_file(staging / "more.tsv.gz", VALID_LINES)
    assert load_staged_files(
        spark, str(staging / "more.tsv.gz"), str(folder)
    ).count() == 2 * len(VALID_LINES)


def test_bulk_load_ignores_uncommitted_output_of_interrupted_run(
    spark, staging, folder
):
    write_staged_file(staging / "counts.tsv.gz", VALID_LINES)
    parse_staged_lines(spark.read, str(staging)).write.partitionBy("outcome").parquet(
        uncommitted_task_folder(folder)
    )
    assert load_staged_files(spark, str(staging), str(folder)).count() == len(
        VALID_LINES
    )


def test_incremental_load_processes_each_file_exactly_once(spark, staging, folder):
    def run_load():
        return to_multiset(
            load_new_files(spark, str(staging), str(folder)).drop("source_file")
        )

    assert run_load() == to_multiset([])
    write_staged_file(staging / "1.tsv.gz", [*VALID_LINES, *INVALID_LINES])
    assert run_load() == run_load() == to_multiset(VALID_LINES.values())
    delete_last_commit(folder)
    write_staged_file(staging / "2.tsv.gz", VALID_LINES)
    assert run_load() == to_multiset([*VALID_LINES.values()] * 2)
    assert LoadTarget(folder).quarantined().count() == len(INVALID_LINES)


def test_incremental_load_includes_late_file_with_old_mtime(spark, staging, folder):
    write_staged_file(staging / "new.tsv.gz", VALID_LINES)
    load_new_files(spark, str(staging), str(folder))
    write_staged_file(staging / "old.tsv.gz", VALID_LINES)
    os.utime(staging / "old.tsv.gz", (1e9, 1e9))
    assert load_new_files(spark, str(staging), str(folder)).count() == 2 * len(
        VALID_LINES
    )


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path, staged_lines=generate_edge_case_tables()["staged_lines"]
    )
    lines = Tables(spark, data_dir)["staged_lines"]
    for file_filter in ("file_id > 4", "file_id < 4", "file_id IN (1, 4)"):
        counts = upsert_counts(lines.filter(file_filter), folder)
    assert_matches_sql(
        counts.select(*COUNT_LAYOUT.names, "file_id"), STAGED_COUNTS_UPSERT, data_dir
    )
    quarantined_df = VersionedTable(
        folder / "rejected_lines", ["file_id", "line_no"]
    ).read()
    rejected_lines_sql = (
        f"SELECT file_id, line_no FROM ({PARSED_LINES}) WHERE NOT is_accepted"
    )
    assert_matches_sql(
        quarantined_df.select("file_id", "line_no"), rejected_lines_sql, data_dir
    )


def test_transfer_overwrites_target_and_loads_or_rejects_every_row(
    spark, tmp_path, folder
):
    first_day = date(2020, 3, 1)
    second_day = date(2020, 3, 2)
    observations = [
        ("earlier", first_day),
        ("d" * 100, second_day),
        ("d" * 101, second_day),
        ("d" * 101, second_day),
        (None, second_day),
    ]
    signals = [
        {"device_id": device, "observation_date": day} for device, day in observations
    ]
    data_dir = write_tables(tmp_path, device_signals=signals)
    for day in (first_day, second_day):
        loaded_df = daily_observation_transfer(
            spark, data_dir, day, "counts", str(folder)
        )
    assert to_multiset(loaded_df.select("device_id", "record_count")) == to_multiset(
        [("d" * 100, 1), (None, 1)]
    )
    rejected_df = spark.read.parquet(str(folder / "counts_rejected")).select(
        "device_id", "record_count", "reject_reason"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("d" * 101, 2, "device_id too long")]
    )


def test_transfer_maps_query_columns_by_position(spark, folder):
    query = "VALUES ('a', '7', '2020-01-15', 'web', 2), ('b', 'seven', '2020-01-15', NULL, 3)"
    assert to_multiset(transfer_counts(spark, query, str(folder))) == to_multiset(
        [("a", 7, date(2020, 1, 15), "web", 2)]
    )
    rejected_df = spark.read.parquet(f"{folder}_rejected")
    assert to_multiset(rejected_df) == to_multiset(
        [("b", "seven", "2020-01-15", None, 3, "campaign_id malformed")]
    )
