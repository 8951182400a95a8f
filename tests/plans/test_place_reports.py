"""Boundary tests for the place reports, with hand-computed expected values."""

from datetime import datetime

from tests.plans.test_places import (
    CREATED_FIELDS,
    write_input_tables,
    make_places,
    weather,
)
from tests.support import assert_same_rows, write_input_file, values
from wanderscore.plans.places import queries
from wanderscore.schemas import (
    EXCHANGE_HISTORY,
    FLIGHT_PRICE_HISTORY,
    RAW_CLIMATE,
    RAW_EXCHANGE,
    RAW_FLIGHT_QUOTES,
)


def rate(
    unit: str | None, run_stamp: str, score: float | None = 90, **overrides
) -> dict:
    return {
        "exchange_id": f"{unit}_{run_stamp:0<14}",
        "currency_unit": unit,
        "score": score,
    } | overrides


def test_pareto_frontier_keeps_tied_places(spark, source):
    destinations = [("JA", "A"), ("JA", "A"), ("JA", "B"), ("TH", "A"), ("US", "B")]
    places = [
        {"country_code": country, "airport1": airport}
        for country, airport in destinations
    ]
    write_input_tables(
        source, places, [weather("JA", 80), weather("TH", 79), weather("US", 81)]
    )
    fares = [
        CREATED_FIELDS
        | {
            "flight_price_id": airport,
            "airport_id": airport,
            "flight_today_minimum": fare,
        }
        for airport, fare in (("A", 100), ("B", 101))
    ]
    write_input_file(source, FLIGHT_PRICE_HISTORY, fares)
    frontier_df = queries.destination_frontier(spark, source)
    assert values(frontier_df, "place_id", "unbeaten_worldwide") == [
        ("p0", True),
        ("p1", True),
        ("p3", False),
        ("p4", True),
    ]


def test_best_month_is_earliest_when_truncated_scores_tie(spark, source):
    write_input_tables(source, make_places("JA", "XX"))
    region = {"country": "JA", "state": "no_state"}
    mean_temps = {2: -8.1, 3: -8, 4: 7.1, 5: 7.9}
    monthly_rows = [
        {"measure_date": datetime(2020, month, 1), "average_monthly_temp": mean}
        for month, mean in mean_temps.items()
    ]
    write_input_file(source, RAW_CLIMATE, [region | row for row in monthly_rows])
    columns = ("place_id", "month_scores", "best_month", "best_score", "n_good_months")
    assert values(queries.place_best_months(spark, source), *columns) == [
        ("p0", [None, 79, 80, 95, 95, *[None] * 7], 4, 95, 3),
        ("p1", [None] * 12, None, None, 0),
    ]


def test_breakdown_includes_snapshot_id_when_score_is_imputed(spark, source):
    places = [*make_places("JA", "JA", "TH"), {"currency_unit": "EUR"}]
    rates = [rate("EUR", "2020"), rate("EUR", "2021", None)]
    write_input_tables(source, places, [weather("JA", 90), weather("TH", 60)], rates)
    columns = ("place_id", "exchange_id", "exchange_score", "weather_score", "n_filled")
    assert values(queries.place_score_breakdown(spark, source), *columns)[2:] == [
        ("p2", None, 100, 60, 2),
        ("p3", "EUR_20210000000000", 100, 80, 3),
    ]


def test_source_gaps_distinguish_formatting_mismatch_from_unknown_code(spark, source):
    matched_place = {"country_code": "JA", "airport1": "NRT", "currency_unit": "JPY"}
    write_input_tables(
        source, [matched_place, {"airport1": " nrt", "currency_unit": "JPX"}]
    )
    write_input_file(source, RAW_CLIMATE, [{"country": "JA", "state": "no_state"}])
    write_input_file(source, RAW_EXCHANGE, [{"currency_unit": "JPY(100)"}])
    write_input_file(source, RAW_FLIGHT_QUOTES, [{"query_destination_place": "NRT"}])
    assert values(
        queries.place_source_gaps(spark, source), "place_id", "source", "gap"
    ) == [
        ("p1", "exchange", "unknown"),
        ("p1", "flight", "spelling"),
        ("p1", "weather", "no_code"),
    ]


def test_scenarios_count_score_changes_against_default_weights(spark, source):
    write_input_tables(source, [*make_places("JA"), {}], [weather("JA", 45)])
    scenarios_df = queries.place_weight_scenarios(spark, source)
    columns = ("exchange_tenths", "weather_tenths", "best_score", "n_higher", "n_lower")
    actual = values(scenarios_df, *columns)
    assert len(actual) == 36
    assert {(2, 5, 72, 1, 0), (2, 6, 67, 0, 0), (2, 7, 61, 0, 1)} < set(actual)


def test_run_log_does_not_count_reappearing_key_as_new(spark, source):
    runs = {"1": ["EUR", "USD"], "2": ["USD", "USD", "JPY", None], "3": ["EUR"]}
    write_input_tables(
        source, [], exchange=[rate(unit, run) for run in runs for unit in runs[run]]
    )
    columns = ("run_stamp", "n_rows", "n_keyless", "n_keys", "n_new", "n_lost")
    assert [
        row[1:] for row in values(queries.snapshot_run_log(spark, source), *columns)
    ] == [
        (2, 0, 2, 2, 0),
        (4, 1, 2, 1, 1),
        (1, 0, 1, 0, 2),
    ]


def test_snapshot_is_stale_when_older_than_seven_days(spark, source):
    rates = [rate("EUR", "20240124"), rate("USD", "20240123235959")]
    write_input_tables(
        source, [{"currency_unit": "EUR"}, {"currency_unit": "USD"}], exchange=rates
    )
    assert values(
        queries.stale_place_scores(spark, source), "place_id", "age_days"
    ) == [("p1", 8)]


def test_upsert_merges_late_arriving_snapshots_without_overwriting_newer_ones(
    spark, source, target
):
    def upsert_and_collect() -> list[tuple]:
        current_df = queries.current_scores_upsert(spark, source, target=target)
        return values(current_df.where("source = 'exchange'"), "code", "score")

    places = [{"currency_unit": "EUR", "country_code": "JA"}]
    latest_snapshot = rate("USD", "2024", 70, created=datetime(2024, 1, 28))
    write_input_tables(source, places, [weather("JA", 90)], [latest_snapshot])
    assert upsert_and_collect() == [("USD", 70)]
    write_input_file(
        source,
        EXCHANGE_HISTORY,
        [CREATED_FIELDS | rate(unit, "2020", 50) for unit in ("EUR", "USD")],
    )
    assert upsert_and_collect() == upsert_and_collect() == [("EUR", 50), ("USD", 70)]
    scores_from_current_df = queries.place_scores(spark, source, current=target)
    assert_same_rows(scores_from_current_df, queries.place_scores(spark, source))
