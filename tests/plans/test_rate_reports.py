"""Boundary tests for the exchange rate reports, with hand-computed expected values."""

import math
from datetime import date, datetime, timedelta
from statistics import stdev

import pytest

from tests.support import write_input_file, values
from wanderscore.plans.exchange import queries
from wanderscore.schemas import RAW_EXCHANGE


def day(day_number: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=day_number - 1)


def write_rates(folder: str, rates, unit: str = "EUR", **overrides: str) -> None:
    """Write (day number, rate) pairs with ascending IDs, counting 2024-01-01 as day 1."""
    rows = [
        {
            "raw_exchange_id": f"{unit}{index:03d}",
            "currency_unit": unit,
            "rate_date": None if day_number is None else day(day_number),
            "basic_rate": str(rate),
            **overrides,
        }
        for index, (day_number, rate) in enumerate(rates)
    ]
    write_input_file(folder, RAW_EXCHANGE, rows)


def test_recent_rate_list_has_latest_twenty_rates_including_nulls(spark, source):
    write_rates(source, [(None, 99), *((n, n) for n in range(1, 21)), (20, "N/A")])
    columns = ("rate_list", "n_entries", "first_date", "last_date")
    assert values(queries.recent_rate_list(spark, source), *columns) == [
        ([*range(2, 21), None], 20, day(2), day(20))
    ]


def test_calendar_forward_fills_rates_through_run_date(spark, source):
    write_rates(source, [(1, 10), (24, 19), (24, 20), (24, 0), (32, 99)])
    columns = ("calendar_day", "rate", "age_days", "week_ago_rate", "month_ago_rate")
    actual = values(queries.rate_calendar_fill(spark, source), *columns)
    assert len(actual) == 31
    assert [actual[day_number - 1][1:] for day_number in (7, 8, 24, 30, 31)] == [
        (10, 6, None, None),
        (10, 7, 10, None),
        (20, 0, 10, None),
        (20, 6, 10, None),
        (20, 7, 20, 10),
    ]


def test_monthly_summary_compares_only_consecutive_months(spark, source):
    rates = [(1, 20), (15, 40), (31, 10), (32, 5), (92, 8)]
    write_rates(source, rates, transfer_selling="6", transfer_buying="2")
    columns = (
        "month_start",
        "open_rate",
        "close_rate",
        "high_rate",
        "mean_spread",
        "close_ratio",
    )
    assert values(queries.rate_monthly_summary(spark, source), *columns) == [
        (date(2024, 1, 1), 20, 10, 40, pytest.approx(0.7 / 3), None),
        (date(2024, 2, 1), 5, 5, 5, 0.8, 0.5),
        (date(2024, 4, 1), 8, 8, 8, 0.5, None),
    ]


def test_correlation_requires_twenty_overlapping_returns(spark, source):
    usd_rates = [(n, 4 if n % 2 else 2) for n in range(1, 22)]
    write_rates(source, usd_rates, "USD")
    write_rates(source, [(n, 8 / rate) for n, rate in usd_rates], "EUR")
    write_rates(source, usd_rates[:20], "GBP")
    profiles_df = queries.rate_risk_profile(spark, source)
    assert values(
        profiles_df, "currency_unit", "n_moves", "max_drawdown", "usd_correlation"
    ) == [
        ("EUR", 20, 0.5, pytest.approx(-1)),
        ("GBP", 19, 0.5, None),
        ("USD", 20, 0.5, pytest.approx(1)),
    ]
    assert values(profiles_df, "volatility")[0] == pytest.approx(
        stdev([1, -1] * 10) * math.log(2)
    )


def test_backtest_evaluates_signal_against_rate_twenty_rows_ahead(spark, source):
    write_rates(source, enumerate([10, 20, 5, *[7] * 17, 10, 10, 10], 1))
    columns = ("rate_level", "n_days", "n_rose", "n_fell", "mean_ratio")
    assert values(queries.rate_signal_backtest(spark, source), *columns) == [
        ("fair", 1, 0, 0, 1),
        ("high", 1, 0, 1, 0.5),
        ("low", 1, 1, 0, 2),
    ]


def test_uptrend_is_detected_at_sixth_row_and_sustained_from_eleventh(spark, source):
    write_rates(source, [(2 * n, n) for n in range(1, 13)])
    columns = ("start_date", "end_date", "trend", "n_dates")
    assert values(queries.rate_trend_spells(spark, source), *columns) == [
        (day(2), day(10), "steady", 5),
        (day(12), day(20), "rose", 5),
        (day(22), day(24), "keeps_rising", 2),
    ]
