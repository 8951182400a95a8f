"""Tests for JDBC predicate pushdown and balanced partitioning across connections."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    database_queries,
    rows_moved,
    values,
)
from wanderscore.errors import MissingColumnsError
from wanderscore.plans.flights.batches import read_latest_batch
from wanderscore.plans.weather.steps import latest_value, scan_since
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import RAW_CLIMATE, RAW_FLIGHT_QUOTES, RAW_SEOUL_WEATHER
from wanderscore.sources.database import DatabaseTable, create_embedded_database
from wanderscore.sources.locations import check_columns, open_table

N_CONNECTIONS = 4


@pytest.fixture(scope="module")
def url(spark, small_data) -> str:
    url = create_embedded_database(spark)
    for spec in (RAW_CLIMATE, RAW_SEOUL_WEATHER):
        open_table(spark, url, spec, copy_of=small_data)
    return url


def create_database(spark, spec, rows: list[dict]) -> str:
    url = create_embedded_database(spark)
    input_df = spark.createDataFrame(make_arrow_table(spec.schema, rows), spec.schema)
    open_table(spark, url, spec).append(input_df)
    return url


def assert_balanced_partitions(df) -> None:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        len(sizes) == N_CONNECTIONS and max(sizes) <= 1.4 * sum(sizes) / N_CONNECTIONS
    )


def test_check_columns_does_not_count_or_read_rows(spark, url):
    DatabaseTable(spark, url, RAW_FLIGHT_QUOTES.name).append(
        spark.range(1).toDF("min_price")
    )
    with database_queries() as queries, rows_moved(spark) as metrics:
        check_columns(spark, url, RAW_CLIMATE)
        with pytest.raises(MissingColumnsError, match="quote_id"):
            check_columns(spark, url, RAW_FLIGHT_QUOTES)
    assert not queries and not metrics


def test_partition_bounds_exclude_records_before_cutoff(spark, url, small_data):
    with database_queries() as queries:
        recent_df = scan_since(spark, url)
    assert queries and all("> '2016-12-30 00:00:00'" in query for query in queries)
    assert_balanced_partitions(recent_df)
    assert_same_rows(recent_df, scan_since(spark, small_data))


def test_latest_batch_is_balanced_across_connections(spark):
    def make_quote(quote_id: int, batch_id: int) -> dict:
        write_date = DEFAULT_CLOCK + timedelta(days=batch_id)
        return {
            "quote_id": quote_id,
            "api_call_id": f"run/{batch_id}",
            "write_date": write_date,
        }

    quotes = [*(make_quote(n, n // 200) for n in range(1, 4000)), make_quote(0, 19)]
    batch_df = read_latest_batch(
        spark, create_database(spark, RAW_FLIGHT_QUOTES, quotes)
    )
    with rows_moved(spark) as metrics:
        assert values(batch_df, "quote_id") == [0, *range(3800, 4000)]
    assert metrics["read"] == 201
    assert_balanced_partitions(batch_df)
