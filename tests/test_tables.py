"""Check that tables stay consistent under repeated, failed and concurrent writes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, expr, lit

from flowsieve.session import create_small_dataframe
from flowsieve.sources.files import Folder, find_last_sequence_number
from flowsieve.sources.tables import BatchTable, StreamableTable, KeyedTable
from flowsieve.streaming.runner import StreamConfig
from tests.builders import values
from tests.faults import fail_once

SCHEMA = {"key": "string", "number": "bigint"}


@pytest.fixture
def rows(spark):
    return lambda **numbers_by_key: create_small_dataframe(
        spark, list(numbers_by_key.items()), SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, tmp_path / "table", SCHEMA)


@pytest.fixture
def followed(spark, tmp_path):
    return StreamableTable(spark, tmp_path / "followed", SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "keyed", SCHEMA, ["key"])


def content(table):
    return values(table.read(), *SCHEMA)


def test_reading_missing_table_returns_empty_without_creating_it(table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().isEmpty()
    assert not table.exists()


def test_append_is_idempotent_per_batch_name(table, rows):
    assert [
        table.append(rows(a=1), batch_name)
        for batch_name in ("first", "first", "second")
    ] == [1, 0, 1]
    assert content(table) == [("a", 1), ("a", 1)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.append(rows(a=1))
    failing_df = (
        rows(b=2, c=0).repartition(2).withColumn("number", expr("4 div number"))
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    assert content(table) == [("a", 1)]


def test_reads_have_snapshot_isolation(table, rows):
    table.append(rows(a=1))
    snapshot_df = table.read()
    table.replace(rows(b=2))
    assert (values(snapshot_df, "key"), content(table)) == (["a"], [("b", 2)])


@pytest.mark.parametrize("rewrite", ["rewrite", "fold"])
def test_rewrite_preserves_concurrently_appended_batch(table, rows, rewrite):
    def append_during_rewrite(existing_df):
        table.append(rows(b=2), "during")
        return existing_df

    table.append(rows(a=1), "before")
    getattr(table, rewrite)(append_during_rewrite)
    assert table.append(rows(a=1), "before") == 0
    assert content(table) == [("a", 1), ("b", 2)]


def test_rewrite_fails_when_concurrent_rewrite_commits_first(table, rows):
    def replace_during_rewrite(existing_df):
        table.replace(rows(b=2))
        return existing_df

    table.append(rows(a=1))
    with pytest.raises(FileExistsError):
        table.rewrite(replace_during_rewrite)
    assert content(table) == [("b", 2)]


def test_obsolete_paths_exclude_files_in_use(table, rows):
    table.append(rows(a=1))
    (compacted_write,) = table.snapshot().writes
    table.fold()
    table.append(rows(b=2))
    obsolete_paths = table.obsolete_paths()
    assert obsolete_paths == [table.folder / compacted_write]
    assert not [
        file
        for file in table.read().inputFiles()
        for path in obsolete_paths
        if path in file
    ]
    assert table.obsolete_paths(still_read=[compacted_write]) == []


def collect_new_stream_rows(table):
    streamed_rows = []
    config = StreamConfig.until_caught_up(f"{table.folder.path}-checkpoint")
    config.for_each_batch(
        table.stream(), lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    ).awaitTermination()
    return streamed_rows


def test_stream_reads_appends_and_ignores_compaction(followed, rows):
    operations = (
        followed.create,
        lambda: followed.append(rows(a=1)),
        followed.fold,
        lambda: followed.append(rows(b=2)),
    )
    streamed_rows = []
    for operation in operations:
        operation()
        streamed_rows += collect_new_stream_rows(followed)
    assert streamed_rows == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    ("failing_step", "number"), [("publish_json", 2), ("_show", 1)]
)
def test_stream_reads_retried_batch_exactly_once(
    followed, rows, monkeypatch, failing_step, number
):
    followed.create()
    fail_once(
        monkeypatch,
        followed if failing_step == "_show" else followed.folder,
        failing_step,
    )
    with pytest.raises(ConnectionError):
        followed.append(rows(a=1), "batch")
    assert collect_new_stream_rows(followed) == content(followed) == []
    followed.append(rows(a=2), "batch")
    assert collect_new_stream_rows(followed) == content(followed) == [("a", number)]


def test_writes_avoid_directory_listing_and_reads_list_only_recent_batches(
    keyed, rows, monkeypatch
):
    for batch_id in range(3):
        with monkeypatch.context() as patch:
            keyed.create()
            patch.delattr(Folder, "names")
            keyed.upsert(rows(a=batch_id), batch=f"batch {batch_id}")
        keyed.fold()
    assert len(keyed.folder.names("open")) == 1
    assert keyed.upsert(rows(a=0), batch="batch 0") == 0
    assert content(keyed) == [("a", 2)]


def test_finds_last_sequence_number_without_directory_listing():
    assert [
        find_last_sequence_number(range(1, last + 1).__contains__) for last in range(40)
    ] == list(range(40))


def test_append_enforces_table_schema(spark, table, rows):
    table.create()
    with pytest.raises(ValueError, match="other columns"):
        BatchTable(spark, table.folder.path, {"key": "string"}).append(rows(a=1))
    with pytest.raises(ValueError, match="lacks the columns: number"):
        table.append(rows(a=1).drop("number"))


def test_external_parquet_is_imported_but_never_modified(spark, tmp_path, keyed, rows):
    parquet_dir = tmp_path / "plain"
    rows(a=1, b=2).write.parquet(str(parquet_dir))
    original_files = sorted(parquet_dir.iterdir())
    with pytest.raises(ValueError, match="holds other data"):
        BatchTable(spark, parquet_dir, SCHEMA).append(rows(c=3))
    keyed.adopt(parquet_dir)
    keyed.upsert(rows(b=-5), array("number"))
    assert content(keyed) == [("a", 1), ("b", -5)]
    assert sorted(parquet_dir.iterdir()) == original_files


@pytest.mark.parametrize("between", ["snapshot", "fold", "rewrite"])
def test_same_writer_upserts_keep_highest_version_regardless_of_write_order(
    keyed, rows, between
):
    keyed.upsert(rows(a=5, b=1).union(rows(a=4)), array("number"), writer="stream")
    getattr(keyed, between)()
    keyed.upsert(rows(a=3, b=2, c=1), array("number"), writer="stream")
    keyed.upsert(rows(b=2), array("number"), writer="stream")
    assert content(keyed) == [("a", 5), ("b", 2), ("c", 1)]


def test_stale_update_does_not_overwrite_newer_row(keyed, rows):
    keyed.upsert(rows(a=1, b=1), array("number"))
    stale_df = keyed.scan()
    keyed.upsert(rows(a=2), array("number"))
    keyed.revise(stale_df.withColumn("number", lit(99)))
    assert content(keyed) == [("a", 2), ("b", 99)]
