"""Tests that exported files contain exactly the expected rows, including when read without Spark."""

import csv
import io
from datetime import date

import pytest

from catchment.plans.audiences.exports import audience_delta_export, export_audience
from catchment.plans.exchange.exports import export_chunks, export_headerless
from catchment.sources.days import today
from catchment.sources.delimited import CSV, ExportTooLargeError, write_single_file
from tests.edge_tables import TEXTS
from tests.support import (
    to_multiset,
    get_file_mtimes,
    create_df,
    read_gzip_text,
    write_tables,
)


def read_csv_records(file, separator=","):
    return list(
        csv.reader(io.StringIO(read_gzip_text(file), newline=""), delimiter=separator)
    )


def test_audience_export_writes_single_file_and_overwrites_on_rerun(spark, folder):
    rows = [
        (f"device-{n}", "segment_a", region, 1 / (n + 3))
        for n, region in enumerate(TEXTS)
    ]
    schema = "device_id string, segment string, region string, score double, export_date date"
    feeds = create_df(spark, schema, [(*row, today()) for row in rows])
    export_audience(feeds.limit(1), folder)
    exported_df = export_audience(feeds.repartition(3), folder)

    (file,) = (folder / "exports" / str(today())).children()
    header, *records = read_csv_records(file)
    assert file.name == "audience_export.csv.gz"
    assert header == ["device_id", "segment", "region", "score"]
    assert to_multiset(records) == to_multiset(
        [("NULL" if value is None else str(value)) for value in row] for row in rows
    )
    assert to_multiset(exported_df) == to_multiset(
        [(None if value in ("", "NULL") else value) for value in row] for row in rows
    )


def test_oversized_export_fails_and_preserves_existing_file(spark, folder):
    target = folder / "ids.csv.gz"
    write_single_file(spark.range(0), target, CSV)
    with pytest.raises(ExportTooLargeError):
        write_single_file(spark.range(10_000), target, CSV, max_bytes=1_000)
    assert read_gzip_text(target) == "id\n"


def test_delta_export_writes_separate_files_and_removes_opt_outs(
    spark, tmp_path, folder
):
    def make_feed_rows(day, *devices):
        return [
            {"device_id": device, "feed": "weekly", "segment": "s", "export_date": day}
            for device in devices
        ]

    def read_exported_devices(change_type):
        files = [
            read_csv_records(part)
            for part in (folder / "delta_exports/2020-01-15" / change_type).children(
                "part-"
            )
        ]
        assert all(records[0] == ["device_id", "segment"] for records in files)
        return sorted(device for records in files for device, _ in records[1:])

    feeds = make_feed_rows(date(2020, 1, 8), "stays", "leaves", "objects")
    feeds += make_feed_rows(date(2020, 1, 15), "stays", "joins", "objects")
    audience_delta_export(
        spark, write_tables(tmp_path, audience_feeds=feeds), output_dir=str(folder)
    )
    write_tables(
        tmp_path, audience_feeds=[{"device_id": "objects", "feed": "suppression"}]
    )
    audience_delta_export(spark, str(tmp_path), output_dir=str(folder))
    assert read_exported_devices("additions") == ["joins"]
    assert read_exported_devices("removals") == ["leaves", "objects"]


def test_chunks_have_sequence_number_header_and_bounded_size(spark, folder):
    export_chunks(spark, "SELECT id FROM range(50)", str(folder), chunk_records=2)
    exported_df = export_chunks(
        spark, "SELECT id, NULL::STRING AS note FROM range(0, 20, 1, 2)", str(folder), 4
    )
    chunks = folder.children("chunk-")
    assert [chunk.name for chunk in chunks] == [
        f"chunk-{n:06d}.tsv.gz" for n in range(1, 9)
    ]
    for chunk in chunks:
        header, *records = read_csv_records(chunk, "\t")
        assert header == ["id", "note"]
        assert 1 <= len(records) <= 3
        assert {note for _, note in records} == {""}
    assert to_multiset(exported_df) == to_multiset((n, None) for n in range(20))


@pytest.mark.parametrize("export", [export_chunks, export_headerless])
@pytest.mark.parametrize("columns", [1, 2])
def test_edge_case_strings_round_trip(spark, folder, export, columns):
    df = create_df(
        spark,
        ", ".join(f"c{n} string" for n in range(columns)),
        [(text,) * columns for text in TEXTS],
    )
    assert to_multiset(export(spark, df, str(folder))) == to_multiset(
        (text or None,) * columns for text in TEXTS
    )


@pytest.mark.parametrize("export", [export_chunks, export_headerless])
def test_export_requires_query_and_target_and_propagates_errors(spark, folder, export):
    for query, target in ((None, str(folder)), (" ", str(folder)), ("SELECT 1", "")):
        with pytest.raises(ValueError, match="query and a target"):
            export(spark, query, target)
    export(spark, "SELECT 1 AS a, 2 AS b", str(folder))
    original_mtimes = get_file_mtimes(folder)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export(spark, "SELECT 1 / id AS a FROM range(3)", str(folder))
    assert get_file_mtimes(folder) == original_mtimes
