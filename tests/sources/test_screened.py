"""Tests for appends that write valid rows and quarantine rejected rows."""

from pathlib import Path

from pyspark.sql import functions as F

from tests.support import make_df, rows_moved, settings, stop_before_commit, values
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.screened import ValidatedTable


def append_with_quarantine(spark, target: str, df) -> int:
    """Append rows with a positive ``n`` to the main table and the rest to a quarantine table."""
    table = ValidatedTable(spark, f"{target}/positive", ["n"])
    quarantine_table = FolderTable(spark, f"{target}/others")
    return table.append_where(df, F.col("n") > 0, quarantine_table.append, "batch-0")


def test_only_rejected_rows_are_reread(spark, source, target):
    spark.range(-2, 98).toDF("n").write.parquet(source)
    with rows_moved(spark) as metrics:
        assert append_with_quarantine(spark, target, spark.read.parquet(source)) == 97
    assert (metrics["read"], metrics["shuffled"]) == (100 + 3, 0)


def test_rows_are_written_exactly_once_when_either_commit_fails(spark, target):
    input_df = make_df(
        spark, "n int, note string", [(1, "a"), (1, "a"), (0, "b"), (None, "c")]
    )
    for table_name in ("others", "positive"):
        with stop_before_commit(table_name):
            append_with_quarantine(spark, target, input_df)
        assert not FolderTable(spark, f"{target}/positive").exists()
    assert [append_with_quarantine(spark, target, input_df) for _ in range(2)] == [2, 0]

    assert values(FolderTable(spark, f"{target}/positive").read(), "n") == [1, 1]
    assert values(FolderTable(spark, f"{target}/others").read(), "note") == ["b", "c"]
    assert not list(Path(target, "positive", "_drafts").iterdir())


def test_validated_and_plain_appends_write_to_same_table(spark, target):
    table = FolderTable(spark, f"{target}/positive")
    table.append(make_df(spark, "n int", [(1,)]))
    append_with_quarantine(
        spark, target, make_df(spark, "note string, n int", [("a", 2), ("b", 0)])
    )
    assert table.read().columns == ["n"]
    assert table.compact() == 2
    assert values(table.read(), "n") == [1, 2]


def test_append_preserves_max_concurrent_writers_config(spark, target):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {config_key: "1"}):
        append_with_quarantine(spark, target, make_df(spark, "n int", [(1,), (0,)]))
        assert spark.conf.get(config_key) == "1"
