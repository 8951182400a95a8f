"""Boundary tests for the fare reports, with hand-computed expected values."""

from datetime import date, datetime, timedelta

from tests.support import write_input_file, values
from wanderscore.plans.flights import queries
from wanderscore.schemas import (
    FLIGHT_PRICE_HISTORY,
    PLACE_STATIC,
    RAW_EXCHANGE,
    RAW_FLIGHT_QUOTES,
)

MIDNIGHT = datetime(2024, 1, 30)
NOON = datetime(2024, 1, 30, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


def quote(
    route: str = "ICN NRT", july: float = 24, price: float | None = 100, **overrides
) -> dict:
    origin, destination = route.split()
    return {
        "api_call_id": "b",
        "write_date": NOON,
        "query_origin_place": origin,
        "query_destination_place": destination,
        "quote_first_departure_date": datetime(2024, 6, 30) + timedelta(days=july),
        "min_price": price,
    } | overrides


def write_quotes(folder: str, quotes: list[dict]) -> None:
    write_input_file(
        folder,
        RAW_FLIGHT_QUOTES,
        [{"quote_id": n} | row for n, row in enumerate(quotes)],
    )


def write_snapshots(folder: str, snapshots: list[tuple]) -> None:
    columns = ("flight_price_id", "airport_id", "created", "flight_today_minimum")
    write_input_file(
        folder, FLIGHT_PRICE_HISTORY, [dict(zip(columns, row)) for row in snapshots]
    )


def test_round_trip_pairs_exclude_midnight_and_window_bounds(spark, source):
    excluded = [quote(write_date=MIDNIGHT), quote(july=22), quote(july=37)]
    included = [quote(write_date=MIDNIGHT + ONE_MICROSECOND), quote(july=23)]
    write_quotes(
        source,
        [*excluded, *included, quote("NRT ICN", 31, 70), quote("NRT ICN", 31, 1)],
    )
    columns = ("quote_id", "return_quote_id", "round_trip_date", "round_trip_price")
    assert values(queries.round_trip_pairs(spark, source), *columns) == [
        (3, 5, "2024-07-24 00:00:00_2024-07-31 00:00:00", 170),
        (4, None, "2024-07-23 00:00:00no", None),
    ]


def test_flexible_return_picks_earliest_flight_seven_to_ten_days_later(spark, source):
    outbound = [quote(july=july) for july in (23, 24, 27, 28, 29)]
    write_quotes(
        source, [*outbound, quote("NRT ICN", 35, 1), quote("NRT ICN", 34, None)]
    )
    columns = ("quote_id", "return_quote_id", "stay_days", "round_trip_price")
    assert values(queries.round_trips_flexible_return(spark, source), *columns) == [
        (1, 6, 10, None),
        (2, 6, 7, None),
        (3, 5, 7, 101),
    ]


def test_cheapest_trip_covers_three_to_fourteen_days_and_breaks_ties_by_earliest(
    spark, source
):
    returns = [quote("NRT ICN", july, 50) for july in (3, 4.9, 5, 16, 17)]
    write_quotes(source, [quote(july=2), quote(july=1.9), *returns])
    columns = (
        "stay_days",
        "outbound_quote_id",
        "return_quote_id",
        "trip_price",
        "n_departure_days",
    )
    assert values(queries.cheapest_trip_by_stay(spark, source), *columns) == [
        (3, 1, 3, 150, 2),
        (4, 1, 4, 150, 1),
        (14, 0, 5, 150, 1),
    ]


def test_batch_requires_thirty_quotes_and_highest_id_is_latest(spark, source):
    first_batch = [quote(api_call_id="a")] * 29 + [
        quote(api_call_id="a", write_date=MIDNIGHT)
    ]
    write_quotes(source, first_batch + [quote()] * 29)
    columns = ("api_call_id", "n_quotes", "enough", "n_latest_day", "is_latest")
    assert values(queries.quote_batch_gate(spark, source), *columns) == [
        ("a", 30, True, 29, False),
        ("b", 29, False, 29, True),
    ]


def test_batch_changes_skip_batch_below_minimum_size(spark, source):
    def make_batch(call_id: str, prices: dict[int, int], size: int) -> list[dict]:
        cheapest_quotes = [
            quote(july=july, price=price, api_call_id=call_id)
            for july, price in prices.items()
        ]
        return cheapest_quotes + [quote(july=1, price=999, api_call_id=call_id)] * (
            size - len(cheapest_quotes)
        )

    before = {1: 50, 2: 50, 3: 50, 4: 50}
    after = {1: 50, 2: 49, 3: 51, 5: 50, 6: 50}
    write_quotes(
        source,
        make_batch("a", before, 30)
        + make_batch("b", {1: 1}, 29)
        + make_batch("c", after, 30),
    )
    count_columns = ("n_new", "n_gone", "n_cheaper", "n_dearer", "n_same")
    changes_df = queries.quote_batch_changes(spark, source)
    assert values(changes_df, "api_call_id", "previous_call_id", *count_columns) == [
        ("c", "a", 2, 1, 1, 1, 1)
    ]


def test_booking_curve_second_lead_week_starts_on_day_seven(spark, source):
    prices = {9: 1, 10: 100, 16: 200, 17: 400}
    quoted_at = datetime(2024, 7, 10, 23)
    write_quotes(
        source,
        [
            quote("ICN NRT", *day_price, write_date=quoted_at)
            for day_price in prices.items()
        ],
    )
    columns = ("lead_weeks", "n_quotes", "lowest_price", "median_price", "price_index")
    assert values(queries.fare_booking_curve(spark, source), *columns) == [
        (0, 2, 100, 150, 0.75),
        (1, 1, 400, 400, 2),
    ]


def test_fare_at_exactly_three_times_median_is_not_an_outlier(spark, source):
    eligible_quotes = [quote(price=price) for price in (99, 100, *[300] * 6, 900, 901)]
    small_sample_quotes = [
        quote("ICN BKK", price=price) for price in (*[300] * 8, 9000)
    ]
    write_quotes(source, eligible_quotes + small_sample_quotes)
    assert values(queries.fare_outliers(spark, source), "min_price", "verdict") == [
        (99, "too_low"),
        (901, "too_high"),
    ]


def test_reverting_to_earlier_price_starts_new_period(spark, source):
    observations = [(1, 100), (1, 500), (4, 100), (5, 90), (9, 100)]
    write_quotes(
        source,
        [
            quote(price=price, write_date=datetime(2024, 1, day))
            for day, price in observations
        ],
    )
    columns = ("valid_from", "valid_to", "price", "previous_price", "n_days")
    assert values(queries.fare_price_periods(spark, source), *columns) == [
        (date(2024, 1, 1), date(2024, 1, 5), 100, None, 2),
        (date(2024, 1, 5), date(2024, 1, 9), 90, 100, 1),
        (date(2024, 1, 9), None, 100, 90, 1),
    ]


def test_as_of_rate_lookup_is_inclusive_and_never_expires(spark, source):
    times = (
        MIDNIGHT - ONE_MICROSECOND,
        MIDNIGHT,
        NOON - ONE_MICROSECOND,
        NOON,
        datetime(2030, 1, 1),
    )
    write_quotes(
        source, [*(quote(write_date=time) for time in times), quote("ICN BKK")]
    )
    write_input_file(
        source,
        PLACE_STATIC,
        [{"airport1": "NRT", "currency_unit": u} for u in ("USD", "JPY")],
    )
    columns = ("raw_exchange_id", "currency_unit", "rate_date", "basic_rate")
    rates = [("a", "JPY(100)", MIDNIGHT, "1,000"), ("b", "JPY", NOON, "20")]
    rates += [("c", "JPY", NOON, "0")]
    write_input_file(source, RAW_EXCHANGE, [dict(zip(columns, rate)) for rate in rates])
    converted = values(
        queries.fares_in_local_currency(spark, source), "quote_id", "local_price"
    )
    assert [price for _, price in converted] == [None, 10, 10, 5, 5, None]


def test_history_score_counts_equal_earlier_fares(spark, source):
    fares = [
        (str(n), "NRT", NOON, fare) for n, fare in enumerate([99, 100, 300, 100, None])
    ]
    write_snapshots(source, [*fares, ("9", "BKK", NOON, 7)])
    columns = ("airport_id", "current_minimum", "n_earlier", "usual_minimum", "score")
    assert values(queries.fare_history_score(spark, source), *columns) == [
        ("BKK", 7, 0, None, 100),
        ("NRT", 100, 3, 100, 66),
    ]


def test_month_ago_comparison_looks_back_thirty_calendar_days(spark, source):
    created_by_id = {
        "a": datetime(2024, 1, 1, 23),
        "b": NOON,
        "c": datetime(2024, 1, 31),
    }
    write_snapshots(
        source,
        [
            (snapshot_id, "NRT", time, time.day)
            for snapshot_id, time in created_by_id.items()
        ],
    )
    columns = ("flight_price_id", "month_ago_id", "minimum_change")
    assert values(queries.flight_month_ago_comparison(spark, source), *columns) == [
        ("a", None, None),
        ("b", None, None),
        ("c", "a", 30),
    ]


def test_late_arriving_quote_is_merged_into_daily_sketch_once(spark, source, target):
    def run_and_collect_counts() -> list[tuple]:
        estimates_df = queries.approx_distinct_offers(spark, source, target=target)
        return values(estimates_df, "n_quotes", "offers_day")

    first_file = write_input_file(
        source, RAW_FLIGHT_QUOTES, [quote(july=n % 5) for n in range(20)]
    )
    assert run_and_collect_counts() == [(20, 5)]
    first_file.unlink()
    write_quotes(source, [quote(july=9)])
    assert run_and_collect_counts() == run_and_collect_counts() == [(21, 6)]
