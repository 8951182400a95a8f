"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import get_executed_plan, settings
from wanderscore.functions.dates import timestamp_literal
from wanderscore.plans.exchange.summary import compute_rate_stats
from wanderscore.plans.flights import fares
from wanderscore.plans.flights.batches import get_latest_batch
from wanderscore.plans.flights.queries import fares_in_local_currency
from wanderscore.plans.flights.quotes import read_quotes
from wanderscore.plans.flights.round_trips import compute_airport_fares
from wanderscore.plans.places.matching import read_histories
from wanderscore.plans.places.scores import place_snapshot, read_scored_places
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import PLACE_STATIC, RAW_CLIMATE, RAW_EXCHANGE, WEATHER_HISTORY
from wanderscore.sources.locations import read_table


@pytest.fixture(autouse=True)
def only_summaries_fit_a_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        yield


def get_validated_plan(df) -> str:
    """Return the final plan, asserting it has no Python UDFs, Cartesian or nested loop joins."""
    plan = get_executed_plan(df).partition("\n+- == Initial Plan ==")[0]
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    return plan


def count_shuffles(plan: str) -> int:
    return len(re.findall("Exchange (?:hash|range)partitioning", plan))


def test_rates_are_limited_to_latest_500_before_single_shuffle(spark, medium_data):
    plan = get_validated_plan(
        compute_rate_stats(read_table(spark, medium_data, RAW_EXCHANGE))
    )
    assert count_shuffles(plan) == 1
    assert re.search(r"WindowGroupLimit .* 500, Partial", plan)
    assert "transfer_buying" not in plan


def test_pushes_down_latest_batch_and_departure_window_filters(spark, medium_data):
    batch_df = get_latest_batch(read_quotes(spark, medium_data))
    plan = get_validated_plan(
        compute_airport_fares(batch_df, timestamp_literal(DEFAULT_CLOCK))
    )
    assert plan.count("EqualTo(api_call_id,") == plan.count("FileScan") == 2
    assert "GreaterThan(quote_first_departure_date," in plan


def test_places_are_not_shuffled_when_current_scores_fit_in_broadcast(
    spark, medium_data
):
    assert (
        count_shuffles(
            get_validated_plan(read_scored_places(spark, medium_data, DEFAULT_CLOCK))
        )
        == 0
    )


def test_route_median_join_does_not_shuffle_quotes(spark, medium_data):
    assert (
        count_shuffles(
            get_validated_plan(fares.find_outliers(read_quotes(spark, medium_data)))
        )
        == 0
    )


def test_currency_conversion_scans_quotes_once(spark, medium_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_validated_plan(fares_in_local_currency(spark, medium_data))
    assert plan.count("raw_flight_quotes") == 1 and count_shuffles(plan) == 0


def test_id_assignment_avoids_single_partition(spark, medium_data):
    places_df = read_table(spark, medium_data, PLACE_STATIC)
    plan = get_validated_plan(
        place_snapshot(places_df, read_histories(spark, medium_data), DEFAULT_CLOCK)
    )
    assert "SinglePartition" not in plan
