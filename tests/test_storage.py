"""Tests for table recovery after failed writes and session-based scratch storage configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from catchment.session import settings
from catchment.sources import versions
from catchment.sources.parquet import create_table, read_table, replace_table
from catchment.sources.paths import OUTGOING_FOLDER, SharedPath
from catchment.sources.scratch import get_checkpoint_root, materialize, workspace
from catchment.sources.versions import VersionedTable
from tests.support import to_multiset, get_file_mtimes, create_df

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def failing_rows(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "int(id) AS k", "if(id = 3, raise_error('disk on fire'), 'x') AS v"
    )


def test_replace_table_is_atomic(spark, folder, failing_rows):
    target = folder / "table"
    replace_table(create_df(spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "old")]), target)
    assert to_multiset(
        replace_table(create_df(spark, KEY_VALUE_SCHEMA, [(3, "new")]), target)
    ) == to_multiset([(3, "new")])
    with pytest.raises(Exception, match="disk on fire"):
        replace_table(failing_rows, target)
    assert to_multiset(read_table(target, KEY_VALUE_SCHEMA)) == to_multiset(
        [(3, "new")]
    )


def test_failed_or_interrupted_swap_restores_previous_table(
    spark, folder, failing_rows, monkeypatch
):
    target = folder / "table"
    original_move_to = SharedPath.move_to
    replace_table(create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]), target)

    def fail_staging_move(source, destination):
        if "_staging" in str(source):
            raise OSError("store unreachable")
        original_move_to(source, destination)

    monkeypatch.setattr(SharedPath, "move_to", fail_staging_move)
    with pytest.raises(OSError, match="unreachable"):
        replace_table(create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]), target)
    assert to_multiset(read_table(target, KEY_VALUE_SCHEMA)) == to_multiset(
        [(1, "old")]
    )

    target.move_to(folder / OUTGOING_FOLDER / "table")
    with pytest.raises(Exception, match="disk on fire"):
        replace_table(failing_rows, target)
    assert to_multiset(read_table(target, KEY_VALUE_SCHEMA)) == to_multiset(
        [(1, "old")]
    )


def test_create_table_does_not_overwrite_existing_table(spark, folder, failing_rows):
    with pytest.raises(Exception, match="disk on fire"):
        create_table(failing_rows, folder)
    created_df = create_table(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]), folder
    )
    with pytest.raises(FileExistsError):
        create_table(create_df(spark, KEY_VALUE_SCHEMA, [(2, "second")]), folder)
    assert to_multiset(created_df) == to_multiset([(1, "first")])


def test_clustered_files_have_non_overlapping_key_ranges(spark, folder):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clustered_df = replace_table(
            spark.range(4_000).select(F.hash("id").alias("k")), folder, cluster_by=["k"]
        )
    ranges = sorted(
        row[1:]
        for row in clustered_df.groupBy("_metadata.file_name")
        .agg(F.min("k"), F.max("k"))
        .collect()
    )
    bounds = [bound for file_range in ranges for bound in file_range]
    assert len(ranges) > 1
    assert bounds == sorted(bounds)


def test_upserts_are_applied_in_order_and_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "MAX_CHANGE_SETS", 3)
    expected = {}
    for changes in (
        [(1, "a", False), (None, "a", False), (2, "a", True)],
        [(1, "b", False), (2, "b", False)],
        [(1, None, True), (None, "c", False)],
        [(1, "d", False), (2, None, True)],
        [(None, None, True), (0, "e", False)],
    ):
        VersionedTable(folder, ["k"]).upsert(
            create_df(spark, f"{KEY_VALUE_SCHEMA}, gone boolean", changes),
            delete_flag="gone",
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert to_multiset(VersionedTable(folder, ["k"]).read()) == to_multiset(
            item for item in expected.items() if item[1]
        )
    assert len((folder / "snapshots/table_day=0").children()) == 2


def test_only_changed_partitions_are_written_and_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "MAX_CHANGE_SETS", 2)
    table = VersionedTable(folder, ["k"], day="k div 10", precedence="v")
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(11, "m"), (21, "m")]))
    initial_mtimes = get_file_mtimes(folder)
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, []))
    assert get_file_mtimes(folder) == initial_mtimes

    for value, expected_min in zip("zbxyaz", "mbbbaa", strict=True):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(21, value)]))
        assert to_multiset(VersionedTable.stored_in(folder).read()) == to_multiset(
            [(11, "m"), (21, expected_min)]
        )
    assert {
        file.parent.parent.name
        for file, _ in get_file_mtimes(folder).items() ^ initial_mtimes.items()
    } == {"table_day=2"}
    assert len(table.read(from_day=2).inputFiles()) == 1


def test_failed_write_preserves_previous_version(spark, folder, failing_rows):
    table = VersionedTable(folder, ["k"])
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    previous_df = table.read()
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="disk on fire"):
            write(failing_rows)
        assert to_multiset(table.read()) == to_multiset([(1, "old")])
    table.upsert(previous_df.withColumn("v", lit("new")))
    assert to_multiset(table.read()) == to_multiset([(1, "new")])
    assert to_multiset(previous_df) == to_multiset([(1, "old")])


def test_add_text_column_is_idempotent_and_persists_max_length(spark, folder):
    def open_table():
        return VersionedTable(folder, ["k"])

    open_table().replace(create_df(spark, "k int", [(1,), (2,)]))
    initial_mtimes = get_file_mtimes(folder)
    open_table().add_text_column("v", max_length=3)
    assert initial_mtimes.items() <= get_file_mtimes(folder).items()
    assert to_multiset(open_table().read()) == to_multiset([(1, None), (2, None)])

    open_table().upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "ééé")]))
    open_table().replace(open_table().read())
    open_table().add_text_column("v", max_length=3)
    with pytest.raises(Exception, match="v takes at most 3 characters"):
        open_table().upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "four")]))
    assert to_multiset(open_table().read()) == to_multiset([(1, "ééé"), (2, None)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_workspace_deletes_only_its_own_tables(spark):
    with workspace(spark) as store:
        intermediate_df = store(spark.range(3))
        result_df = materialize(intermediate_df)
    assert not any(
        SharedPath(spark, file).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
