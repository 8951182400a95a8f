"""Tests that compaction bounds the folder count of daily appends without data loss or duplicates."""

import json
import math
from pathlib import Path

import pytest

from tests.support import make_arrow_table, write_input_file, stop_before_commit, values
from wanderscore.errors import CorruptTableError
from wanderscore.schemas import EXCHANGE_HISTORY
from wanderscore.sources import delivered
from wanderscore.sources.conditions import ends_with
from wanderscore.sources.delivered import LandingTable, select_folders_to_compact
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.streams import stream_tables


@pytest.fixture
def history(spark, target, monkeypatch) -> LandingTable:
    """Return a landing table with one input row that compacts when it exceeds three folders."""
    monkeypatch.setattr(delivered, "MOST_FOLDERS", 3)
    monkeypatch.setattr(delivered, "NEWEST_KEPT", 1)
    write_input_file(target, EXCHANGE_HISTORY, [{"exchange_id": "delivered"}])
    return LandingTable(spark, target, EXCHANGE_HISTORY)


def append_runs(spark, history: LandingTable, run_ids: str) -> int:
    """Append one row per character of ``run_ids``, using it as the row ID and commit label."""
    schema = EXCHANGE_HISTORY.schema
    batches = (
        make_arrow_table(schema, [{"exchange_id": run_id}]) for run_id in run_ids
    )
    return sum(
        map(
            history.append,
            (spark.createDataFrame(batch, schema) for batch in batches),
            run_ids,
        )
    )


def test_compacted_runs_remain_committed_and_readable(spark, history):
    append_runs(spark, history, "1234")
    assert len(history.live_folders()) == 2 and len(history.read().inputFiles()) == 3
    assert append_runs(spark, history, "145") == 1
    assert values(history.read(), "exchange_id") == [*"12345", "delivered"]

    compacted_df, latest_df = (
        history.read_back(run_id, ends_with("exchange_id", run_id)) for run_id in "15"
    )
    assert values(compacted_df, "exchange_id") == ["1"] and values(
        latest_df, "exchange_id"
    ) == ["5"]
    assert len(latest_df.inputFiles()) == 1


def test_read_back_scans_one_folder_after_repeated_compaction(spark, history):
    run_ids = "abcdefghij"
    append_runs(spark, history, run_ids)
    assert len(history.live_folders()) > 1
    for run_id in run_ids:
        df = history.read_back(run_id, ends_with("exchange_id", run_id))
        assert values(df, "exchange_id") == [run_id] and len(df.inputFiles()) == 1


def test_read_back_reflects_changes_from_replace(spark, history):
    append_runs(spark, history, "12")
    history.replace(history.read().where("exchange_id <> '2'").fillna(7.0, ["score"]))
    (replacement_folder,) = history.live_folders()
    append_runs(spark, history, "3")
    updated_df, deleted_df = (
        history.read_back(run_id, ends_with("exchange_id", run_id)) for run_id in "12"
    )
    assert (
        values(updated_df, "exchange_id", "score") == [("1", 7.0)]
        and deleted_df.isEmpty()
    )
    assert all(replacement_folder in file for file in updated_df.inputFiles())


def test_read_back_of_compacted_run_reads_few_manifests(spark, history, monkeypatch):
    append_runs(spark, history, "12")
    base_manifest = json.loads(Path(history.manifest_path(2)).read_text())
    for version in range(3, 2000):
        manifest_json = json.dumps(base_manifest | {"version": version})
        Path(history.manifest_path(version)).write_text(manifest_json)
    history.compact()
    reads, original_read = [], FileSystem.read_text
    monkeypatch.setattr(
        FileSystem, "read_text", lambda *args: reads.append(1) or original_read(*args)
    )
    df = history.read_back("1", ends_with("exchange_id", "1"))
    assert values(df, "exchange_id") == ["1"] and len(reads) < 20


def test_compaction_does_not_replay_rows_to_incremental_readers(
    spark, history, target, tmp_path
):
    streamed_ids = []

    def collect_batch(batch_df, _) -> None:
        streamed_ids.extend(values(batch_df, "exchange_id"))

    append_runs(spark, history, "12")
    offset = history.read_since(None).receipt
    stream_tables(
        spark, target, [EXCHANGE_HISTORY], collect_batch, str(tmp_path / "follower")
    )
    append_runs(spark, history, "34")
    stream_tables(
        spark, target, [EXCHANGE_HISTORY], collect_batch, str(tmp_path / "follower")
    )

    changes = history.read_since(offset)
    assert values(changes.rows, "exchange_id") == ["3", "4"] and not changes.is_whole
    assert streamed_ids == ["1", "2", "delivered", "3", "4"]


def test_failed_compaction_is_retried_on_next_run(spark, history):
    append_runs(spark, history, "123")
    with stop_before_commit(EXCHANGE_HISTORY.name, after=1):
        append_runs(spark, history, "4")
    assert len(history.live_folders()) == 4
    assert append_runs(spark, history, "45") == 1 and len(history.live_folders()) == 2
    assert values(history.read(), "exchange_id") == [*"12345", "delivered"]


def test_write_amplification_is_bounded_over_thirty_years_of_runs():
    n_runs = 30 * 365
    folder_sizes = {"first copy": 10**6}
    rows_rewritten = 0
    for run_id in range(n_runs):
        folder_sizes[f"run {run_id}"] = 1
        if len(folder_sizes) > 24:
            folder_sizes[f"merge {run_id}"] = size = sum(
                map(folder_sizes.pop, select_folders_to_compact(folder_sizes))
            )
            rows_rewritten += size
        assert len(folder_sizes) <= 24
    assert "first copy" in folder_sizes and rows_rewritten < n_runs * math.log2(n_runs)
    assert (
        select_folders_to_compact({"a": 1, "b": 2, "c": 4})
        == select_folders_to_compact({"a": 0})
        == []
    )


@pytest.mark.parametrize("n_versions", [1, 2, 3, 4, 1023, 1024, 3000])
def test_latest_version_lookup_is_logarithmic(spark, target, monkeypatch, n_versions):
    table = FolderTable(spark, target)
    probes = []
    original_exists = FileSystem.exists
    Path(table.manifest_path(1)).parent.mkdir(parents=True)
    for version in range(1, n_versions + 1):
        Path(table.manifest_path(version)).write_text(f'{{"folders": ["{version}"]}}')
    monkeypatch.setattr(
        FileSystem, "exists", lambda *args: probes.append(1) or original_exists(*args)
    )
    assert table.live_folders() == [f"{target}/{n_versions}"]
    assert len(probes) <= 2 * n_versions.bit_length()


def test_missing_first_manifest_raises_corrupt_table_error(spark, history, target):
    append_runs(spark, history, "12")
    Path(history.manifest_path(1)).unlink()
    reopened = LandingTable(spark, target, EXCHANGE_HISTORY)
    for operation in (
        reopened.exists,
        reopened.scan,
        lambda: append_runs(spark, reopened, "3"),
    ):
        with pytest.raises(CorruptTableError):
            operation()
