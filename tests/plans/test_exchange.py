"""Tests for the exchange rate jobs, using short histories with hand-computed expected values."""

import json
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    write_input_file,
    plans_run,
    collect_records,
    stop_before_commit,
    values,
)
from wanderscore.plans.exchange import queries
from wanderscore.plans.exchange.feed import RateFeed
from wanderscore.schemas import EXCHANGE_HISTORY, RATE_STRING_COLUMNS, RAW_EXCHANGE
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.formats import CORRUPT_RECORD_COLUMN
from wanderscore.sources.locations import read_table

FIRST_DAY = datetime(2024, 1, 1)
PUBLISHED_COLUMNS = (
    "today_rate",
    "week_ago_rate",
    "month_ago_rate",
    "score",
    "rate_description",
)


def write_rates(folder: str, rates, first_day: int = 0) -> None:
    """Write one USD rate per day, oldest first."""
    rows = [
        {
            "raw_exchange_id": f"r{day:03d}",
            "currency_unit": "USD",
            "currency_name": f"name {day}",
            "basic_rate": str(rate),
            "rate_date": FIRST_DAY + timedelta(day),
        }
        for day, rate in enumerate(rates, first_day)
    ]
    write_input_file(folder, RAW_EXCHANGE, rows)


def test_summary_and_momentum_for_steadily_rising_rate(spark, source):
    write_rates(source, [f"{rate:,}" for rate in range(1001, 1026)])
    assert collect_records(queries.exchange_summary(spark, source)) == [
        {
            "exchange_id": "exchange_0001_20240131093000",
            "currency_unit": "USD",
            "currency_name": "name 24",
            "score": 95,
            "today_rate": 1025,
            "week_ago_rate": 1021,
            "month_ago_rate": 1006,
            "rate_title": None,
            "rate_description": "환율이 높은 편이에요. 환율이 계속 오르고 있어요.",
            "created": datetime(2024, 1, 31, 9, 30),
            "date_to_show": datetime(2024, 1, 31),
        }
    ]
    moving_averages = values(
        queries.rate_momentum(spark, source), "mv5", "mv10", "mv20", "mv60", "mv500"
    )
    assert moving_averages == [(1023, 1020.5, 1015.5, 1013, 1013)]


def test_short_history_falls_back_to_oldest_rate(spark, source):
    write_rates(source, [30, 20, 10])
    assert values(queries.exchange_summary(spark, source), *PUBLISHED_COLUMNS) == [
        (10, 30, 30, 100, "환율이 낮은 편이에요. 환율이 큰 변화가 없어요.")
    ]


def test_unparseable_rate_is_ranked_but_excluded_from_averages(spark, source):
    write_rates(source, [100, 10, 20, 30, 40, "N/A"])
    assert values(queries.exchange_summary(spark, source), *PUBLISHED_COLUMNS) == [
        (None, 10, 100, 100, "환율이 적절해요. 환율이 최근 내렸어요.")
    ]
    assert values(queries.rate_momentum(spark, source), "mv5", "mv10") == [(25, 40)]


def test_appends_one_snapshot_per_run_timestamp(spark, source, target):
    write_rates(source, [1])
    for day in (1, 2, 2):
        snapshot_df = queries.exchange_summary(
            spark, source, target=target, clock=datetime(2024, 2, day)
        )
        assert snapshot_df.count() == 1
    assert values(read_table(spark, target, EXCHANGE_HISTORY), "exchange_id") == [
        "exchange_0001_20240201000000",
        "exchange_0001_20240202000000",
    ]


def test_backfill_overwrites_only_covered_dates(spark, source, target):
    write_rates(f"{source}/first", [10, 20])
    write_rates(f"{source}/second", [25, 30], first_day=1)
    for folder in ("first", "second", "second"):
        backfill_df = queries.exchange_summary_backfill(
            spark, f"{source}/{folder}", target=target
        )
    assert values(backfill_df, "today_rate") == [10, 25, 30]


def write_feed(folder: str, filename: str, lines: list) -> None:
    defaults = {
        "result_code": 1,
        "currency_unit": "USD",
        "rate_date": "2024-01-02T00:00:00",
    }
    Path(folder).mkdir(exist_ok=True)
    json_lines = (
        json.dumps(defaults | line) if isinstance(line, dict) else line
        for line in lines
    )
    Path(folder, filename).write_text("\n".join(json_lines), encoding="utf-8")


def test_feed_quarantines_invalid_rows_unchanged(spark, source, target):
    # The last line is intentionally truncated.
    lines = [
        {"raw_exchange_id": "1", "basic_rate": " 1,163.5"},
        {"raw_exchange_id": "2", "basic_rate": "12원"},
        {"raw_exchange_id": "3", "basic_rate": "0"},
        {"raw_exchange_id": "4", "result_code": None, "currency_unit": None},
        {"raw_exchange_id": "5", "currency_unit": None, "rate_date": None},
        {"raw_exchange_id": "6", "rate_date": None},
        '{"raw_exchange_id": "7", "basic',
    ]
    write_feed(source, "rates.json", lines)
    assert queries.load_rate_feed(spark, source, target=target).count() == len(lines)

    feed = RateFeed(spark, target)
    assert values(feed.rates.read(), "raw_exchange_id", "basic_rate") == [("1", 1163.5)]
    assert values(
        feed.quarantine.read(), "status", "basic_rate", CORRUPT_RECORD_COLUMN
    ) == [
        ("bad_rate", "0", None),
        ("bad_rate", "12원", None),
        ("failed_call", None, None),
        ("no_date", None, None),
        ("no_unit", None, None),
        ("unreadable", None, lines[-1]),
    ]


def test_feed_loads_each_file_exactly_once_after_interruption(spark, source, target):
    valid_and_invalid_rows = [
        {"raw_exchange_id": "1", "basic_rate": "1"},
        {"raw_exchange_id": "2"},
    ]
    write_feed(source, "a.json", valid_and_invalid_rows)
    with stop_before_commit("exchange_rates"):
        queries.load_rate_feed(spark, source, target=target)
    write_feed(source, "b.json", [{"raw_exchange_id": "3", "basic_rate": "1"}])
    for _ in range(2):
        loaded_df = queries.load_rate_feed(spark, source, target=target)
        assert values(loaded_df, "raw_exchange_id") == ["1", "2", "3"]


def test_feed_scans_input_once_without_caching(spark, source, target):
    write_feed(source, "a.json", [{"raw_exchange_id": "1", "basic_rate": "1"}, {}])
    with plans_run(spark) as plans:
        RateFeed(spark, target).load(source)
    # A streaming micro-batch appears in the plan as an ExistingRDD scan.
    assert sum("Scan ExistingRDD" in plan for plan in plans) == 1
    operators = {
        op for plan in plans for op in re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    }
    assert "WriteFiles" in operators
    assert not operators & {"InMemoryTableScan", "Sort", "Exchange"}


def test_feed_preserves_duplicate_and_edge_case_rows_with_all_columns(
    spark, source, target
):
    # Synthetic values, some intentionally malformed.
    raw_rates = dict(
        zip(
            RATE_STRING_COLUMNS,
            ["", None, " 1,163.5", "NaN", "12d", "-2e1", "1e999", "0"],
        )
    )
    parsed_rates = dict(
        zip(RATE_STRING_COLUMNS, [None, None, 1163.5, None, None, -20.0, None, 0.0])
    )
    valid_row = {
        "raw_exchange_id": "1",
        "currency_unit": "",
        "currency_name": " 원 ",
        **raw_rates,
    }
    null_id_row = valid_row | {"raw_exchange_id": None}
    failed_row = valid_row | {"result_code": 2}
    write_feed(
        source,
        "a.json",
        [valid_row, valid_row, "", null_id_row, failed_row, failed_row],
    )
    write_feed(source, "b.json", [valid_row | {"write_date": "never"}])
    assert queries.load_rate_feed(spark, source, target=target).count() == 6

    base_row = dict.fromkeys(RAW_EXCHANGE.schema.names) | valid_row
    base_row |= {"result_code": 1, "rate_date": datetime(2024, 1, 2)}
    parsed_row = base_row | parsed_rates
    rates_df = FolderTable(spark, f"{target}/exchange_rates").read()
    assert_same_rows(
        rates_df, [parsed_row, parsed_row, parsed_row | {"raw_exchange_id": None}]
    )

    rejected_row = base_row | {
        "result_code": 2,
        CORRUPT_RECORD_COLUMN: None,
        "status": "failed_call",
    }
    corrupt_row = base_row | {
        CORRUPT_RECORD_COLUMN: Path(source, "b.json").read_text(),
        "status": "unreadable",
    }
    quarantine_df = FolderTable(spark, f"{target}/exchange_quarantine").read()
    assert_same_rows(quarantine_df, [rejected_row, rejected_row, corrupt_row])


@pytest.mark.parametrize(
    ("rates", "statuses"), [([], []), (["1"], ["ok"]), (["0"], ["bad_rate"])]
)
def test_feed_continues_after_file_that_leaves_a_table_empty(
    spark, source, target, rates, statuses
):
    write_feed(source, "a.json", [{"basic_rate": rate} for rate in rates])
    assert (
        values(queries.load_rate_feed(spark, source, target=target), "status")
        == statuses
    )
    write_feed(source, "b.json", [{"basic_rate": "0"}, {"basic_rate": "1"}])
    loaded_df = queries.load_rate_feed(spark, source, target=target)
    assert values(loaded_df, "status") == ["bad_rate", *statuses, "ok"]
