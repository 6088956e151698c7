import os
from types import SimpleNamespace

import pytest

from tests.support import create_df, collect_sorted_rows
from tillflow.sources.filesystem import exists, list_names
from tillflow.sources.scratch import materialize, scratch_scope, get_shared_folder
from tillflow.sources.store import Store, Table

SCHEMA = "key string, value int"
LOG_TABLE = Table("log", SCHEMA, partition_by=("value",))
CURRENT_TABLE = Table("current", SCHEMA, key=("key",), live="value > 0")


def get_scanned_commits(df) -> set[str]:
    return {file.split("commit=")[1].split("/")[0] for file in df.inputFiles()}


def commit(store: Store, rows: list[tuple]) -> None:
    with store.commit() as write:
        write(CURRENT_TABLE, write(LOG_TABLE, create_df(store.spark, rows, SCHEMA)))


@pytest.mark.parametrize("compact_after", [2, 99])
def test_appends_upserts_and_deletes(spark, tmp_path, compact_after):
    store = Store(spark, str(tmp_path), compact_after)
    assert (
        collect_sorted_rows(store.read(CURRENT_TABLE))
        == collect_sorted_rows(store.read(LOG_TABLE))
        == []
    )
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": 0},
        {},
        {None: 3, "c": 3},
        {"b": 4, "c": 0},
        {"a": 5},
    ]
    expected = {}
    for batch in batches:
        commit(store, list(batch.items()))
        expected |= batch
        assert set(collect_sorted_rows(store.read(CURRENT_TABLE))) == {
            (key, value) for key, value in expected.items() if value > 0
        }
    assert store.read(LOG_TABLE).count() == sum(map(len, batches))
    keys_df = create_df(spark, [("b",), ("c",), (None,)], "key string")
    assert collect_sorted_rows(store.read(CURRENT_TABLE, keys_df)) == [
        ("b", 4),
        (None, 3),
    ]
    assert len(get_scanned_commits(store.read(CURRENT_TABLE))) == (
        2 if compact_after == 2 else len(batches)
    )


def test_compaction_bounds_read_and_write_amplification(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillflow.sources.store._COMMITS_PER_FOLDER", 30)
    store = Store(spark, str(tmp_path))
    table = Table("log", "id bigint")
    for i in range(100):
        with store.commit() as write:
            write(table, spark.range(i, i + 1, numPartitions=1))
    assert len(get_scanned_commits(store.read(table))) == 1 + 4 + 4
    assert (
        sorted(row.id for row in store.read(table).collect())
        == store.commits()
        == list(range(100))
    )
    assert (
        store.last_commit() == 99
        and spark.read.parquet(str(tmp_path / "log")).count() < 3 * 100
    )


def test_bucketed_table_leaves_no_catalog_entry(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's here"))
    table = Table("once", SCHEMA, bucket_by="key")
    with store.commit() as write:
        write(table, create_df(spark, [("a", 1), (None, 2)], SCHEMA))
    assert (
        collect_sorted_rows(store.read(table)) == [("a", 1), (None, 2)]
        and spark.sql("SHOW TABLES").isEmpty()
    )
    with pytest.raises(ValueError, match="written already"), store.commit() as write:
        write(table, store.read(table))


def test_keyed_table_stays_bucketed_across_commits_and_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path), compact_after=2)
    table = Table("kept", SCHEMA, ("key",), bucket_by="key")
    for rows in ([("a", 1), ("b", 1), ("c", 1)], [("b", 2)], [("c", 3), ("d", 3)]):
        with store.commit() as write:
            write(table, create_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(store.read(table)) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 3),
    ]
    assert collect_sorted_rows(
        store.read(table, keys=create_df(spark, [("b", 0), ("c", 0), ("x", 0)], SCHEMA))
    ) == [("b", 2), ("c", 3)]


def test_aborted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    commit(store, [("a", 1)])
    with pytest.raises(InterruptedError), store.commit() as write:
        write(
            CURRENT_TABLE,
            write(LOG_TABLE, create_df(spark, [("a", 7), ("x", 7)], SCHEMA)),
        )
        raise InterruptedError
    assert (
        collect_sorted_rows(store.read(CURRENT_TABLE))
        == collect_sorted_rows(store.read(LOG_TABLE))
        == [("a", 1)]
    )

    files_before = set(tmp_path.rglob("*.parquet"))
    with store.commit() as write:
        write(LOG_TABLE, create_df(spark, [("b", 2)], SCHEMA))
    assert store.commits() == [0, 1] and files_before < set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [
        ("a", 1),
        ("b", 2),
    ] and collect_sorted_rows(store.read(CURRENT_TABLE)) == [("a", 1)]


def test_completed_commit_cannot_be_overwritten(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    commit(store, [("a", 1)])
    with pytest.raises(ValueError, match="does not follow"), store.commit(0):
        pass


def test_list_names_handles_missing_and_empty_folders_and_special_characters(
    spark, tmp_path
):
    folder = tmp_path / "a, b"
    assert list_names(spark, str(folder)) == []
    folder.mkdir()
    assert list_names(spark, str(folder)) == []
    for name in ("1,2", "x y}", "z"):
        (folder / name).touch()
    assert sorted(list_names(spark, str(folder))) == ["1,2", "x y}", "z"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(3), "before")
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3), "inside")
        assert scoped_df.count() == 3
    after_df = materialize(spark.range(3), "after")
    assert not any(exists(spark, file) for file in scoped_df.inputFiles())
    assert before_df.count() == after_df.count() == 3


def mock_session_without_shared_dir(master: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert os.path.isdir(get_shared_folder(mock_session_without_shared_dir("local[2]")))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_shared_dir("yarn"))
