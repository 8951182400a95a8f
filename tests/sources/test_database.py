"""Tests specific to database tables, run against an embedded database."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, make_df, settings, values
from wanderscore.plans.flights.steps import latest_batch
from wanderscore.schemas import RAW_FLIGHT_QUOTES
from wanderscore.sources.conditions import text_equals
from wanderscore.sources.database import (
    NAMES_PREFIX,
    SETTINGS_PREFIX,
    DatabaseTable,
    create_embedded_database,
)
from wanderscore.sources.locations import open_table


@pytest.fixture
def url(spark) -> str:
    return create_embedded_database(spark)


@pytest.mark.parametrize("split_by", ["id", "time"])
def test_partitioned_read_returns_all_rows(spark, url, split_by):
    rows = [(n, datetime(2024, 1, 1) + timedelta(hours=n), n) for n in range(50)]
    input_df = make_df(
        spark, "id int, time timestamp_ntz, n int", [*rows, (None, None, 50)]
    )
    with settings(spark, {f"{SETTINGS_PREFIX}numPartitions": "3"}):
        table = DatabaseTable(spark, url, "things", split_by)
    table.append(input_df)
    assert table.read().rdd.getNumPartitions() == 3
    assert values(table.read(), "n") == list(range(51))


def test_pushes_down_numeric_filters_but_not_string_filters(spark, url):
    table = DatabaseTable(spark, url, "things")
    table.append(
        make_df(spark, "id int, code string", [(1, "ICN"), (2, "ICN"), (2, "icn ")])
    )
    filtered_df = table.read().where("id = 2 AND code = 'ICN'")
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", get_executed_plan(filtered_df)
    )
    assert "*EqualTo(id,2)" in pushed_filters and "ICN" not in pushed_filters
    assert values(filtered_df, "id", "code") == [(2, "ICN")]


def test_partitions_are_balanced_on_skewed_column(spark, url):
    table = DatabaseTable(spark, url, "things", "id")
    table.append(spark.range(400).select(F.expr("IF(id = 0, 10000, id)").alias("id")))
    sizes = values(table.read().groupBy(F.spark_partition_id()).count(), "count")
    assert len(sizes) == 4 and sum(sizes) == 400 and max(sizes) <= 120


def test_pushes_down_latest_batch_filter(spark, url, small_data):
    open_table(spark, url, RAW_FLIGHT_QUOTES, copy_of=small_data)
    batch_df = latest_batch(spark, url)
    assert "*StringStartsWith(api_call_id," in get_executed_plan(batch_df)
    assert_same_rows(batch_df, latest_batch(spark, small_data))


def test_inexact_database_matches_are_refiltered(spark, url):
    codes = ["a_%", "a_% ", "A_%", "a_%2", "abc", "", "x' OR '{id}' <> '\\", "😀"]
    table = DatabaseTable(spark, url, "things", "id")
    table.append(make_df(spark, "id int, code string", list(enumerate(codes))))
    for code in ("a_%", *codes[-3:]):
        assert values(table.scan(text_equals("code", code)), "code") == [code]


def test_applies_table_and_column_name_mappings(spark, url):
    name_mappings = {
        f"{NAMES_PREFIX}things": "RawThings",
        f"{NAMES_PREFIX}things.thing_id": "thingId",
    }
    with settings(spark, name_mappings):
        table = DatabaseTable(spark, url, "things", "thing_id")
    table.append(make_df(spark, "thing_id int, size int", [(1, 10), (9, 90)]))
    assert values(table.read(), "thing_id", "size") == [(1, 10), (9, 90)]
    assert DatabaseTable(spark, url, "RawThings").read().columns == ["thingId", "size"]


def test_task_retry_does_not_commit_duplicates(spark, url, monkeypatch):
    table = DatabaseTable(spark, url, "things")
    table.append(spark.range(1))
    original_save = table._save
    pending_retries = [True]

    def save_with_simulated_retry(df, name):
        original_save(
            df.union(df.limit(1)) if pending_retries and pending_retries.pop() else df,
            name,
        )

    monkeypatch.setattr(table, "_save", save_with_simulated_retry)
    assert table.append(spark.range(1, 4)) == 3
    assert values(table.read(), "id") == [0, 1, 2, 3]


def test_failed_replace_is_rolled_back(spark, url):
    table = DatabaseTable(spark, url, "things")
    table.append(spark.range(2))
    with pytest.raises(Exception, match="unknown"):
        table.replace(spark.range(5).toDF("unknown"))
    assert values(table.read(), "id") == [0, 1]


def test_exists_raises_when_database_is_unreachable(spark, url):
    with pytest.raises(Exception, match="not found"):
        DatabaseTable(spark, url.removesuffix(";create=true"), "things").exists()
