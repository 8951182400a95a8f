"""Tests for table resolution, schema validation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support import write_input_file, delivered, settings, values
from wanderscore.errors import MissingColumnsError
from wanderscore.schemas import EXCHANGE_HISTORY, RAW_FLIGHT_QUOTES
from wanderscore.sources import scratch
from wanderscore.sources.locations import (
    has_table,
    open_table,
    output_folder,
    read_table,
)


def test_read_raises_on_missing_column(spark, small_data, source):
    write_input_file(
        source,
        RAW_FLIGHT_QUOTES,
        delivered(small_data, RAW_FLIGHT_QUOTES).drop("min_price"),
    )
    with pytest.raises(
        MissingColumnsError, match="raw_flight_quotes lacks the columns min_price"
    ):
        read_table(spark, source, RAW_FLIGHT_QUOTES)


def test_read_drops_extra_columns_and_casts_to_schema(spark, small_data, source):
    quotes = delivered(small_data, RAW_FLIGHT_QUOTES).slice(0, 1).drop("quote_id")
    for name in ("note", "quote_id"):
        quotes = quotes.append_column(name, pa.array([7], pa.int16()))
    write_input_file(source, RAW_FLIGHT_QUOTES, quotes)
    assert (
        read_table(spark, source, RAW_FLIGHT_QUOTES).schema == RAW_FLIGHT_QUOTES.schema
    )


def test_append_to_landing_table_preserves_input_rows_and_files(spark, source):
    assert not has_table(spark, source, EXCHANGE_HISTORY)
    write_input_file(source, EXCHANGE_HISTORY, [{"exchange_id": "old"}])
    for _ in range(2):
        table = open_table(spark, source, EXCHANGE_HISTORY)
    table.append(table.read().replace("old", "new"))
    assert values(read_table(spark, source, EXCHANGE_HISTORY), "exchange_id") == [
        "new",
        "old",
    ]
    assert delivered(source, EXCHANGE_HISTORY).num_rows == 1


def test_working_copy_is_created_once(spark, source, target):
    write_input_file(source, EXCHANGE_HISTORY, [{"exchange_id": "old"}])
    for _ in range(2):
        table = open_table(spark, target, EXCHANGE_HISTORY, copy_of=source)
    assert values(table.read(), "exchange_id") == ["old"]


def test_late_arriving_files_are_read_exactly_once(spark, source):
    def read_ids() -> list[str]:
        return values(read_table(spark, source, EXCHANGE_HISTORY), "exchange_id")

    write_input_file(source, EXCHANGE_HISTORY, [{"exchange_id": "a"}])
    table = open_table(spark, source, EXCHANGE_HISTORY)
    updated_df = table.read().replace("a", "b")
    write_input_file(source, EXCHANGE_HISTORY, [{"exchange_id": "during"}])
    table.replace(updated_df)
    write_input_file(source, EXCHANGE_HISTORY, [{"exchange_id": "later"}])
    assert read_ids() == ["b", "during", "later"]
    table.replace(table.read())
    assert read_ids() == ["b", "during", "later"]


def test_table_is_not_copied_into_itself_via_path_alias(spark, source, tmp_path):
    write_input_file(source, EXCHANGE_HISTORY, [{"exchange_id": "old"}])
    (tmp_path / "link").symlink_to(source)
    for alias in (f"{source}/", f"file:{source}", str(tmp_path / "link")):
        table = open_table(spark, alias, EXCHANGE_HISTORY, copy_of=source)
        assert values(table.read(), "exchange_id") == ["old"]


def test_output_folder_rejects_jdbc_url(spark):
    with pytest.raises(ValueError, match="must be a folder"):
        output_folder(spark, "jdbc:derby:memory:unused")


def test_scratch_folder_uses_configured_checkpoint_dir(spark, target):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_SETTING: target}):
            first_path = scratch.scratch_folder(spark)
            second_path = scratch.scratch_folder(spark)
    assert first_path.startswith(f"{target}/") and first_path != second_path


def test_workspace_cleans_up_only_its_own_tables(spark):
    def is_materialized(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    external_df = scratch.materialize(spark.range(1))
    with scratch.Workspace() as workspace:
        first_df = workspace.materialize(external_df)
        second_df = workspace.supersede(first_df)
        assert list(map(is_materialized, (external_df, first_df, second_df))) == [
            True,
            False,
            True,
        ]
    assert list(map(is_materialized, (external_df, second_df))) == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
