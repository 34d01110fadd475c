"""Tests for versioned tables and concurrent writers."""

from operator import methodcaller
from pathlib import Path

import pytest

from backspool.session import map_concurrently
from backspool.sources import revisions
from backspool.sources.files import OwnedFolder
from backspool.sources.revisions import KeyedTable
from tests.builders import table, values

SCHEMA = "name STRING, amount INT"


@pytest.fixture
def accounts(spark, folder):
    accounts = KeyedTable(spark, folder, SCHEMA, ["name"])
    accounts.seed(table(spark, SCHEMA, [("a", 1), ("b", 1)]))
    return accounts


def test_upserts_keep_latest_row_and_old_revisions_remain_readable(
    spark, accounts, monkeypatch
):
    monkeypatch.setattr(revisions, "COMPACT_AFTER_REVISIONS", 2)
    for rows in ([("a", None)], [("c", 3)], [], [("c", 4)]):
        accounts.commit(table(spark, SCHEMA, rows))
        accounts.compact_if_long()
    accounts.seed(table(spark, SCHEMA, [("z", 0)]))

    assert accounts.latest_revision() == 3
    assert values(accounts.read()) == [("a", None), ("b", 1), ("c", 4)]
    assert values(accounts.read(1)) == [("a", None), ("b", 1)]
    assert {Path(file).parts[-3:-1] for file in accounts.read().inputFiles()} == {
        ("snapshots", "revision=2"),
        ("changes", "revision=3"),
    }


def test_concurrent_writes_to_different_keys_get_separate_revisions(spark, accounts):
    update_dfs = [table(spark, SCHEMA, [row]) for row in [("a", 2), ("b", 3), ("c", 4)]]
    assert sorted(
        commit.revision
        for commit in map_concurrently(spark, accounts.commit, update_dfs)
    ) == [1, 2, 3]
    assert values(accounts.read()) == [("a", 2), ("b", 3), ("c", 4)]
    assert not any(Path(accounts.path, "staging").iterdir())


def test_only_one_concurrent_publish_succeeds_and_no_files_are_lost(spark, tmp_path):
    for trial in range(20):
        folders = [OwnedFolder(spark, str(tmp_path)) for _ in range(6)]
        for n, folder in enumerate(folders):
            Path(folder.path).mkdir()
            Path(folder.path, f"file-{n}").touch()
        target = tmp_path / f"target-{trial}"
        publish_results = map_concurrently(
            spark, methodcaller("publish", str(target)), folders
        )

        assert sum(publish_results) == 1
        assert [file.name for file in target.iterdir()] == [
            f"file-{publish_results.index(True)}"
        ]
        assert all(
            Path(folder.path, f"file-{n}").exists() for n, folder in enumerate(folders)
        )
