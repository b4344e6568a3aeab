"""Tests for versioned output and keyed table upserts."""

import pytest
from pyspark.sql.functions import expr

from abasto.sources.keyed_table import KeyedTable
from abasto.sources.store import VersionedFolder, publish_dataset, read_published
from tests.support import create_df, collect_sorted


def test_interrupted_publish_preserves_previous_version(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir, "numbers")
    publish_dataset(spark.range(2), output_dir, "numbers")
    with pytest.raises(KeyboardInterrupt), VersionedFolder(
        spark, output_dir
    ).new_version() as path:
        spark.range(99).write.parquet(f"{path}/numbers")
        raise KeyboardInterrupt
    assert read_published(spark, output_dir, "numbers").count() == 2
    publish_dataset(spark.range(3), output_dir, "numbers")
    assert read_published(spark, output_dir, "numbers").count() == 3


def test_publish_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        publish_dataset(spark.range(2), str(tmp_path), "numbers")
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upserts_replace_whole_rows_across_snapshots(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), "key", max_changes=2)

    expected_states, expected = [], {}
    for updates in [
        {"a": 1, None: 1},
        {"b": 2, None: 2},
        {"b": None},
        {"a": 4},
        {},
        {"c": 6, None: 6},
    ]:
        open_table().upsert(create_df(spark, "key string, value int", updates.items()))
        expected_states.append(expected := {**expected, **updates})
        assert sorted(open_table().read().collect(), key=str) == sorted(
            create_df(spark, "key string, value int", expected.items()).collect(),
            key=str,
        )
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
    assert dict(open_table().read(before=3).collect()) == expected_states[2]


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "key", max_changes=1, part=expr("key div 10")
        )

    expected = {}
    for updates in [{1: 0, 2: 0, 11: 0, 21: 0}, {1: 1}, {31: 2}, {}, {11: 4}]:
        open_table().upsert(create_df(spark, "key int, value int", updates.items()))
        assert dict(open_table().read().collect()) == (
            expected := {**expected, **updates}
        )
    snapshots = sorted(tmp_path.glob("snapshots/v*"))
    written_partitions = [
        sorted(part.name[-1] for part in path.glob("part=*")) for path in snapshots
    ]
    assert written_partitions == [["0", "1", "2"], ["0", "3"], ["1"]]
    assert collect_sorted(open_table().snapshot([0, 2, 7])) == [(1, 1), (2, 0), (21, 0)]
    assert collect_sorted(open_table().read(before=3, parts=[1])) == [(11, 0)]


def test_upsert_ignores_already_committed_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    for version, value in [(0, 1), (1, 2), (1, 3), (0, 4)]:
        table.upsert(create_df(spark, "key string, value int", [("a", value)]), version)
    assert (table.version(), collect_sorted(table.read())) == (1, [("a", 2)])
