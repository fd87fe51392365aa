from pathlib import Path
from unittest.mock import MagicMock

import pytest

from ledgerscope.sources import store as store_module
from ledgerscope.sources.ledger import Ledger
from ledgerscope.sources.scratch import materialize, scratch_path
from tests.builders import make_ledger_df, collect_tuples, make_txn
from tests.crashes import crash


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_tables_and_notes_are_committed_atomically(spark, store):
    with store.commit() as commit:
        commit.append("left", make_key_value_df(spark, ("a", 1)))
        commit.replace("right", commit.read("left"))
        commit.notes["step"] = 1
        assert "left" not in store.snapshot()
    assert (
        collect_tuples(store.read("left"))
        == collect_tuples(store.read("right"))
        == [("a", 1)]
    )
    assert store.snapshot().notes == {"step": 1}


def test_crashed_commit_is_not_published(spark, store):
    with crash(), store.commit() as commit:
        commit.append("table", make_key_value_df(spark, ("lost", 1)))
    with store.commit() as commit:
        commit.append("table", make_key_value_df(spark, ("kept", 2)))
    assert collect_tuples(store.read("table")) == [("kept", 2)]


def test_snapshot_is_isolated_from_later_commits(spark, store):
    with store.commit() as commit:
        commit.append("table", make_key_value_df(spark, ("old", 1)))
    old_snapshot = store.snapshot()
    with store.commit() as commit:
        commit.replace("table", make_key_value_df(spark, ("new", 2)))
    assert collect_tuples(old_snapshot.read("table")) == [("old", 1)]
    assert collect_tuples(store.read("table")) == [("new", 2)]


def test_old_manifests_can_be_deleted(store):
    for number in range(3):
        with store.commit() as commit:
            commit.notes["number"] = number
    min(Path(store.location, "manifests").glob("*.json")).unlink()
    assert store.snapshot().notes == {"number": 2}


def test_concurrent_write_conflict_fails_later_commit(store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.notes["winner"] = "slower"
        with store.commit() as fast_commit:
            fast_commit.notes["winner"] = "faster"
    assert store.snapshot().notes == {"winner": "faster"}


def test_compaction_preserves_upserts_and_deletes(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 3)
    expected = {}
    for upserts, deleted_keys in [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": None}, ["b"]),
        ({"b": 3, None: 3}, ["unknown"]),
        ({"c": 4}, ["a"]),
    ]:
        with store.commit() as commit:
            deletes_df = make_key_value_df(spark, *[(key, 0) for key in deleted_keys])
            commit.upsert(
                "table", make_key_value_df(spark, *upserts.items()), ["key"], deletes_df
            )
        expected = {
            k: v for k, v in {**expected, **upserts}.items() if k not in deleted_keys
        }
        assert sorted(collect_tuples(store.read("table")), key=repr) == sorted(
            expected.items(), key=repr
        )


def test_rewrites_only_affected_files_until_superseded_limit(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SUPERSEDED_FILES", 1)
    with store.commit() as commit:
        for key in "abc":
            commit.append(
                "table", make_key_value_df(spark, (key, 1), (key, 2)).coalesce(1)
            )

    def delete_and_get_files(key):
        predicate = f"key = '{key}' AND value = 1"
        with store.commit() as commit:
            commit.rewrite(
                "table",
                lambda df: df.filter(predicate),
                lambda df: df.filter(f"NOT ({predicate})"),
            )
        return dict(collect_tuples(store.read("table"), "key", "_metadata.file_name"))

    original, after_first_delete, after_second_delete = map(
        delete_and_get_files, ["unknown", "a", "b"]
    )
    assert [key for key in "abc" if after_first_delete[key] != original[key]] == ["a"]
    assert after_second_delete["c"] != original["c"]
    assert sorted(collect_tuples(store.read("table"))) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
        ("c", 2),
    ]


def test_reopening_ledger_preserves_rows(spark, ledger):
    ledger.import_tables(make_ledger_df(spark, [make_txn()]))
    assert Ledger(spark, ledger.location).transactions().count() == 1
    with pytest.raises(ValueError, match="already has rows"):
        ledger.import_tables(make_ledger_df(spark, [make_txn()]))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "table")
