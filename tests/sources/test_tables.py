"""Contract tests shared by folder-backed and database tables."""

from concurrent.futures import ThreadPoolExecutor
from copy import copy
from datetime import datetime
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import DST_GAP_TIMESTAMP, TEXTS
from tests.support import assert_same_rows, make_df, values
from wanderscore.errors import ConcurrentWriteError
from wanderscore.sources.conditions import compare
from wanderscore.sources.database import DatabaseTable, create_embedded_database
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.formats import CSV, JSON_LINES, PARQUET

FORMATS = {"parquet": PARQUET, "json": JSON_LINES, "csv": CSV}


@pytest.fixture(params=["parquet", "database"])
def table(spark, target, request):
    if request.param == "database":
        return DatabaseTable(
            spark, create_embedded_database(spark), "things", split_by="id"
        )
    return FolderTable(spark, target, file_format=FORMATS[request.param])


def make_id_df(spark, *ids):
    return make_df(spark, "id long", [(row_id,) for row_id in ids])


def test_append_creates_table_and_preserves_existing_rows(spark, table):
    assert not table.exists()
    assert table.append(make_id_df(spark, 1, 2)) == 2
    assert table.append(make_id_df(spark, 2)) == 1
    assert values(table.read(), "id") == [1, 2, 2]


def test_empty_append_creates_table(spark, table):
    assert table.append(make_id_df(spark)) == 0
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_labeled_writes_remain_idempotent_after_replace(spark, table):
    assert table.append(make_id_df(spark, 1), "run-1") == 1
    table.replace(make_id_df(spark, 5), "run-10")
    assert table.append(make_id_df(spark, 1), "run-1") == 0
    assert table.replace(make_id_df(spark, 6), "run-10") == 0
    assert not table.has("run")
    assert values(table.read(), "id") == [5]


def test_rejects_wildcards_and_sql_injection_in_labels(spark, table):
    for label in ("*", "x'); DROP TABLE things; --"):
        with pytest.raises(ValueError, match="label"):
            table.append(make_id_df(spark, 1), label)


def test_replace_accepts_rows_read_from_same_table(spark, table):
    table.append(make_id_df(spark, 1, 2, 3))
    assert table.replace(table.read().select((F.col("id") * 10).alias("id"))) == 3
    assert values(table.read(), "id") == [10, 20, 30]


def test_replace_from_stale_read_fails_and_can_be_retried(spark, table):
    table.append(make_id_df(spark, 1))
    stale_df = table.read()
    table.append(make_id_df(spark, 2))
    with pytest.raises(ConcurrentWriteError):
        table.replace(stale_df, "refresh")
    assert table.replace(table.read(), "refresh") == 2
    assert values(table.read(), "id") == [1, 2]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_exactly_one_of_two_concurrent_commits_fails(spark, table, write):
    table.append(make_id_df(spark, 0))
    is_folder_table = isinstance(table, FolderTable)
    commit_class, method_name = (
        (FileSystem, "_link") if is_folder_table else (DatabaseTable, "_claim")
    )
    original_commit = getattr(commit_class, method_name)
    barrier = Barrier(2, timeout=60)

    def commit_after_barrier(*args):
        barrier.wait()
        return original_commit(*args)

    def run_write(run_id: int) -> int:
        return getattr(copy(table), write)(make_id_df(spark, run_id), f"run-{run_id}")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(2) as pool:
        patch.setattr(commit_class, method_name, commit_after_barrier)
        futures = {run_id: pool.submit(run_write, run_id) for run_id in (1, 2)}
    (winner,) = (run_id for run_id, future in futures.items() if not future.exception())
    loser = 3 - winner
    retained_ids = [0] if write == "append" else []
    assert isinstance(futures[loser].exception(), ConcurrentWriteError)
    assert values(table.read(), "id") == [*retained_ids, winner]
    assert (run_write(winner), run_write(loser)) == (0, 1)


def test_replace_detects_conflict_when_row_count_is_unchanged(spark, table):
    table.append(make_id_df(spark, 1))
    concurrent_writer = copy(table)
    stale_df = table.read()
    concurrent_writer.replace(make_id_df(spark, 2))
    with pytest.raises(ConcurrentWriteError):
        table.replace(stale_df)
    assert values(table.read(), "id") == [2]


def test_read_back_returns_appended_rows_before_and_after_replace(spark, table):
    table.append(make_id_df(spark, 1), "run-1")
    table.append(make_id_df(spark, 20, 30), "run-2")
    assert values(table.read_back("run-2", compare("id", ">", 10)), "id") == [20, 30]
    table.replace(table.read().select((F.col("id") + 1).alias("id")))
    assert values(table.read_back("run-2", compare("id", ">", 10)), "id") == [21, 31]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_id_df(spark, 1))
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("lost").cast("long")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(
                spark.range(100, numPartitions=4).select(failing_expr.alias("id")),
                "broken",
            )
    assert not table.has("broken")
    assert values(table.read(), "id") == [1]


@pytest.mark.parametrize("table", [*FORMATS, "database"], indirect=True)
def test_edge_case_values_round_trip(spark, table):
    timestamps = [DST_GAP_TIMESTAMP, datetime(2024, 1, 1, 0, 0, 0, 1), None]
    rows = [
        (row_id, text, timestamps[row_id % 3], [1 / 3, -1e-300, None][row_id % 3])
        for row_id, text in enumerate([*TEXTS, None, "NULL", "\\", "#", "가" * 40_000])
    ]
    input_df = make_df(
        spark, "id long, text string, time timestamp_ntz, amount double", rows
    )
    table.append(input_df)
    assert_same_rows(table.read(), input_df)
