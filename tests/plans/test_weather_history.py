"""Tests for the month-end weather score backfill, with hand-computed expected values."""

from datetime import date, datetime

from tests.support import write_input_file, values
from wanderscore.plans.weather.queries import weather_summary_backfill
from wanderscore.schemas import RAW_CLIMATE


def make_weather_record(
    measure_date: str, temperature: float | None, stored: str | None = None
) -> dict:
    return {
        "country": "JA",
        "state": "x",
        "measure_date": datetime.fromisoformat(measure_date),
        "average_monthly_temp": temperature,
        "write_date": stored and datetime.fromisoformat(stored),
    }


def test_backfill_uses_records_available_as_of_each_month_end(spark, source):
    rows = [
        make_weather_record("2016-05-01", 90.0),
        make_weather_record("2020-05-01", 20.0),
        make_weather_record("2020-05-31", 24.0, stored="2021-04-30 23:59:59"),
        make_weather_record("2020-05-01", 28.0, stored="2021-05-01"),
        make_weather_record("2022-05-01", None, stored="2019-01-01"),
        make_weather_record("2022-05-01", 30.0, stored="2024-01-01"),
        make_weather_record("2023-01-01", 10.0),
        make_weather_record("2023-02-01", 10.0),
        make_weather_record("2021-07-01", None),
    ]
    write_input_file(source, RAW_CLIMATE, rows)
    scores_df = weather_summary_backfill(spark, source)
    assert values(
        scores_df, "score_day", "target_month", "n_rows", "score", "observed_score"
    ) == [
        (date(2021, 4, 30), 5, 2, 98.0, None),
        (date(2022, 4, 30), 5, 3, 97.0, 94.0),
        (date(2023, 4, 30), 5, 4, 97.0, None),
        (date(2023, 12, 31), 1, 1, 98.0, None),
    ]


def test_rerun_overwrites_covered_dates_including_those_without_rows(
    spark, tmp_path, target
):
    write_input_file(
        tmp_path / "first", RAW_CLIMATE, [make_weather_record("2020-05-01", 20.0)]
    )
    write_input_file(
        tmp_path / "second", RAW_CLIMATE, [make_weather_record("2021-05-01", 22.0)]
    )
    weather_summary_backfill(spark, str(tmp_path / "first"), target=target)
    scores_df = weather_summary_backfill(
        spark, str(tmp_path / "second"), target=target, clock=datetime(2023, 4, 30)
    )
    assert values(scores_df, "score_day", "score") == [
        (date(2022, 4, 30), 98.0),
        (date(2023, 4, 30), 99.0),
    ]
