"""Tests specific to folder-backed tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    make_df,
    rows_moved,
    corrupt_files,
    settings,
    stop_before_commit,
    values,
)
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.keyed import KeyedTable


def rows(spark, *pairs):
    return make_df(spark, "key string, value int", list(pairs))


def read_key_values(table):
    return values(table.read(), "key", "value")


def test_uncommitted_files_are_ignored(spark, target):
    table = FolderTable(spark, target)
    table.append(rows(spark, ("a", 1)))
    with stop_before_commit(table.name):
        table.replace(rows(spark, ("b", 2)))
    table.append(rows(spark, ("c", 3)))
    assert read_key_values(table) == [("a", 1), ("c", 3)]


def test_failed_write_label_does_not_leak_into_next_commit(spark, target):
    table = FolderTable(spark, target)
    with stop_before_commit(table.name):
        table.append(rows(spark, ("a", 1)), "stopped")
    assert not table.has("stopped")
    table.append(rows(spark, ("b", 2)), "next")
    assert table.append(rows(spark, ("a", 1)), "stopped") == 1
    assert table.has("stopped") and read_key_values(table) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("has_hard_links", [True, False])
def test_published_file_is_never_overwritten(
    spark, target, monkeypatch, has_hard_links
):
    if not has_hard_links:
        monkeypatch.setattr(FileSystem, "_link", lambda *_: False)
    fs = FileSystem(spark, target)
    fs.publish_text(f"{target}/claim", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(f"{target}/claim", "second")
    assert fs.read_text(f"{target}/claim") == "first"
    assert not list(Path(target).glob("*draft*"))


def test_reader_keeps_snapshot_after_replace(spark, target):
    table = FolderTable(spark, target)
    table.append(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(spark, ("b", 2)))
    assert values(snapshot_df, "key") == ["a"]


def test_append_requires_same_columns_in_any_order(spark, target):
    table = FolderTable(spark, target, partition_by=["key"])
    table.append(rows(spark, ("a", 1)))
    table.append(rows(spark, ("b", 2)).select("value", "key"))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows(spark, ("c", 3)).drop("value"))
    assert table.read().columns == ["key", "value"]
    assert read_key_values(table) == [("a", 1), ("b", 2)]


def test_live_folders_are_plain_parquet(spark, target):
    table = FolderTable(spark, target)
    for value in range(3):
        table.append(rows(spark, ("a", value)))
    table.compact()
    (folder,) = table.live_folders()
    assert values(spark.read.parquet(folder), "value") == [0, 1, 2]


def test_read_raises_on_missing_table(spark, target):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, target).read()


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, target):
    table = KeyedTable(spark, target, ["key"])
    table.upsert(rows(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(rows(spark, ("a", 5), ("c", 6), ("c", 6), (None, 7)))
    assert read_key_values(table) == [(None, 7), ("a", 5), ("b", 3), ("c", 6), ("c", 6)]


def test_upsert_deletes_covered_keys_without_new_rows(spark, target):
    table = KeyedTable(spark, target, ["key"])
    table.upsert(rows(spark, ("a", 1), ("b", 2), ("c", 3)))
    assert (
        table.upsert(rows(spark, ("a", 4)), covering=rows(spark, ("a", 0), ("b", 0)))
        == 1
    )
    assert read_key_values(table) == [("a", 4), ("c", 3)]


def test_repeated_upserts_trigger_compaction(spark, target):
    table = KeyedTable(spark, target, ["key"], max_commits=2)
    for value, key in enumerate("abab"):
        table.upsert(rows(spark, (key, value)))
    assert len(table.live_folders()) == 2
    assert read_key_values(table) == [("a", 2), ("b", 3)]


def test_merge_reads_only_affected_partitions(spark, target):
    table = KeyedTable(spark, target, ["key"], F.col("key"))
    table.upsert(rows(spark, ("a", 1), ("b", 2)))
    corrupt_files(target, "*/part=b/*.parquet")
    assert values(table.with_stored(rows(spark, ("a", 3))), "value") == [1, 3]
    assert table.merge_latest(rows(spark, ("a", 3)), ["value"]) == 1


def test_merge_shuffles_only_affected_keys(spark, target):
    table = KeyedTable(spark, target, ["key"], F.length("key"))
    table.merge_latest(rows(spark, *((f"{n:04d}", 1) for n in range(5000))), ["value"])
    with rows_moved(spark) as metrics:
        table.merge_latest(
            rows(spark, ("0007", 2), ("0008", 0), ("9999", 3)), ["value"]
        )
    assert 0 < metrics["shuffled"] < 10
    assert values(table.read().groupBy("value").count(), "count") == [1, 1, 4999]


def test_read_after_merge_does_not_shuffle(spark, target):
    table = KeyedTable(spark, target, ["key"], F.col("key"))
    edge_case_rows = [("a/b=c%20 한", 1), ("", 1), (None, 1)]
    table.merge_latest(rows(spark, ("b", 1), *edge_case_rows), ["value"])
    table.merge_latest(rows(spark, *((key, 2) for key, _ in edge_case_rows)), ["value"])
    assert read_key_values(table) == [(None, 2), ("", 2), ("a/b=c%20 한", 2), ("b", 1)]
    assert "Exchange" not in get_executed_plan(table.read())


def test_untouched_partitions_are_neither_shuffled_nor_compacted(spark, target):
    table = KeyedTable(spark, target, ["key"], F.col("key"), max_commits=2)
    table.upsert(rows(spark, ("a", 1), ("b", 2)))
    _, untouched_folder = table.live_folders()
    table.upsert(rows(spark, ("a", 3)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scan_plan, _, join_plan = (
            get_executed_plan(table.read()).partition("Initial")[0].partition("Join")
        )
    assert (
        "part=b" in scan_plan
        and "Exchange" not in scan_plan
        and "part=b" not in join_plan
    )

    table.upsert(rows(spark, ("a", 4)))
    assert table.live_folders()[:-1] == [untouched_folder]
    assert read_key_values(table) == [("a", 4), ("b", 2)]


def test_merge_keeps_latest_row_per_key(spark, target):
    table = KeyedTable(spark, target, ["key"])
    table.merge_latest(rows(spark, ("a", 5), ("b", 1), ("b", 2)), ["value"])
    for _ in range(2):
        table.merge_latest(rows(spark, ("a", 4), ("b", 3), ("c", None)), ["value"])
        assert read_key_values(table) == [("a", 5), ("b", 3), ("c", None)]
