"""Tests for the weather history repair job, with hand-computed expected values."""

from datetime import datetime

import pytest

from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import (
    assert_same_rows,
    write_input_file,
    collect_records,
    stop_before_commit,
    values,
)
from wanderscore.functions.dates import run_stamp
from wanderscore.plans.weather.queries import weather_history_repair
from wanderscore.plans.weather.repair import WEATHER_QUARANTINE, repair_history
from wanderscore.schemas import WEATHER_HISTORY
from wanderscore.sources.database import create_embedded_database
from wanderscore.sources.locations import open_table, read_table

REFRESHED_AT = datetime(2024, 1, 26)
DECEMBER = datetime(2021, 12, 31, 23, 59, 59)
NOVEMBER = datetime(2021, 11, 5)
INVALID_RUN_STAMPS = [
    "20230229000000",
    "20230101240000",
    "20230101000060",
    "00000101000000",
    "2023010100000\N{FULLWIDTH DIGIT ONE}",
    "2023010100000\n",
    "202301010000",
]


def snapshot(id_prefix: str, run_time: datetime, **overrides) -> dict:
    defaults = {
        "country": "JA",
        "state": "",
        "target_month": 1,
        "reason_bad": "snow",
        "score": 50,
    }
    return (
        {"weather_id": f"{id_prefix}_{run_stamp(run_time)}", "created": REFRESHED_AT}
        | defaults
        | overrides
    )


ROWS = [
    snapshot(
        "a", DECEMBER, target_month=None, reason_bad="Rain", high_temp_penalty=10.0
    ),
    snapshot("Z", DECEMBER, score=99),
    snapshot("b", NOVEMBER, created=NOVEMBER, date_to_show=NOVEMBER),
    snapshot("c", NOVEMBER, state="x", target_month=13, reason_bad=None, score=80),
    snapshot("d", DST_GAP_TIMESTAMP, country="ja", reason_bad="", score=None),
    snapshot("e", NOVEMBER, country=None),
    snapshot("f", NOVEMBER, state=None),
    *(snapshot("g", NOVEMBER, weather_id=f"g_{stamp}") for stamp in INVALID_RUN_STAMPS),
]
REJECTION_REASONS = [
    "no_country",
    *["no_stamp"] * len(INVALID_RUN_STAMPS),
    "no_state",
    "superseded",
]


def test_repair_restores_timestamps_months_and_labels(spark, source):
    write_input_file(source, WEATHER_HISTORY, ROWS)
    repaired_df = weather_history_repair(spark, source)
    assert values(
        repaired_df, "created", "target_month", "reason_bad", "score", "is_current"
    ) == [
        (NOVEMBER, 1, "snow", 50, False),
        (NOVEMBER, 12, "good", 80, True),
        (DECEMBER, 1, "tempHigh", 50, True),
        (DST_GAP_TIMESTAMP, 1, "justNotGood", None, True),
    ]
    assert read_table(spark, source, WEATHER_HISTORY).count() == len(ROWS)


@pytest.mark.parametrize("in_database", [False, True])
def test_repair_reports_counts_and_is_idempotent(spark, source, in_database):
    write_input_file(source, WEATHER_HISTORY, ROWS)
    originals_by_id = {
        row["weather_id"]: row
        for row in collect_records(read_table(spark, source, WEATHER_HISTORY))
    }
    location = create_embedded_database(spark) if in_database else source
    history = open_table(spark, location, WEATHER_HISTORY, copy_of=source)
    quarantine = open_table(spark, location, WEATHER_QUARANTINE)

    row_counts = {"kept": 4, "quarantined": len(REJECTION_REASONS) - 1, "superseded": 1}
    repair_counts = {
        "created": 3,
        "date_to_show": 3,
        "target_month": 2,
        "reason_bad": 3,
    }
    assert repair_history(history, quarantine) == row_counts | repair_counts
    first_run_rows = collect_records(history.read())
    assert list(first_run_rows[0]) == WEATHER_HISTORY.schema.names
    assert repair_history(history, quarantine) == dict.fromkeys(
        row_counts | repair_counts, 0
    ) | {"kept": 4}
    assert_same_rows(history.read(), first_run_rows)

    quarantined_rows = collect_records(quarantine.read())
    assert sorted(row.pop("reason") for row in quarantined_rows) == REJECTION_REASONS
    assert all(row == originals_by_id[row["weather_id"]] for row in quarantined_rows)


@pytest.mark.parametrize("table", [WEATHER_QUARANTINE.name, WEATHER_HISTORY.name])
def test_interrupted_repair_does_not_lose_or_duplicate_rows(spark, source, table):
    write_input_file(source, WEATHER_HISTORY, ROWS)
    with stop_before_commit(table):
        weather_history_repair(spark, source, target=source)
    assert weather_history_repair(spark, source, target=source).count() == 4
    assert (
        values(read_table(spark, source, WEATHER_QUARANTINE), "reason")
        == REJECTION_REASONS
    )
