"""Boundary tests for the climate and Seoul weather reports, with hand-computed expected values."""

import math
from datetime import date, datetime

import pytest

from tests.support import write_input_file, values
from wanderscore.plans.climate import queries
from wanderscore.schemas import MEASURES, RAW_CLIMATE, RAW_SEOUL_WEATHER


def make_weather_record(
    year: int, month: int, temperature: float | None, station="s", **overrides
) -> dict:
    return {
        "station_id": station,
        "country": "JA",
        "state": "no_state",
        "measure_date": datetime(year, month, 1),
        "average_monthly_temp": temperature,
    } | overrides


def write_readings(folder: str, columns: tuple[str, ...], rows: list[tuple]) -> None:
    readings = [
        dict(zip(columns, row), raw_weather_seoul_id=f"r{n}")
        for n, row in enumerate(rows)
    ]
    write_input_file(folder, RAW_SEOUL_WEATHER, readings)


def test_anomalies_are_row_weighted_and_start_after_cutoff(spark, source):
    rows = [
        make_weather_record(2020, 12, 0),
        make_weather_record(2020, 12, 0),
        make_weather_record(2021, 12, 9),
    ]
    rows += [make_weather_record(2016, 12, 99, measure_date=datetime(2016, 12, 30))]
    write_input_file(
        source, RAW_CLIMATE, [row | {"total_monthly_precipitation": 0} for row in rows]
    )
    columns = ("month_start", "n_rows", "temp_anomaly", "precipitation_ratio")
    assert values(queries.climate_anomalies(spark, source), *columns) == [
        (date(2020, 12, 1), 2, -3, None),
        (date(2021, 12, 1), 1, 6, None),
    ]


def test_coverage_counts_only_stations_with_non_null_values(spark, source):
    readings = [(3, "a"), (-1, "a"), (None, "b"), (8, None)]
    write_input_file(
        source,
        RAW_CLIMATE,
        [make_weather_record(2014, 1, *reading) for reading in readings],
    )
    columns = ("n_rows", "n_values", "n_stations", "lowest", "highest")
    empty_measures = [(4, 0, 0, None, None)] * (len(MEASURES) - 1)
    actual = values(queries.climate_coverage(spark, source), *columns)
    assert actual == [*empty_measures, (4, 3, 1, -1, 8)]


def test_gap_fill_prefers_station_over_region(spark, source):
    station_rows = [make_weather_record(2020, 1, 1), make_weather_record(2021, 2, 2)]
    write_input_file(
        source,
        RAW_CLIMATE,
        [
            *station_rows,
            make_weather_record(2019, 2, 20, "t"),
            make_weather_record(2019, 3, 30, "t"),
        ],
    )
    filled_df = queries.climate_gap_fill(spark, source).where("station_id = 's'")
    actual = [
        row[1:] for row in values(filled_df, "month_start", "temperature", "basis")
    ]
    assert actual[:4] == [
        (1, "observed"),
        (2, "station"),
        (30, "region"),
        (None, "none"),
    ]
    assert actual[12:] == [(1, "station"), (2, "observed")]


def test_outage_ends_at_last_complete_month(spark, source):
    readings = [
        (2023, 6, 1),
        (2023, 7, None),
        (2023, 9, 1),
        (2023, 10, 1),
        (2024, 1, 1),
    ]
    write_input_file(
        source,
        RAW_CLIMATE,
        [
            *(make_weather_record(*reading) for reading in readings),
            make_weather_record(2023, 12, 1, "t"),
        ],
    )
    columns = ("first_month", "last_month", "n_months", "ongoing")
    assert values(queries.climate_station_outages(spark, source), *columns) == [
        (date(2023, 7, 1), date(2023, 8, 1), 2, False),
        (date(2023, 11, 1), date(2023, 12, 1), 2, True),
    ]


def test_warming_trend_compares_only_same_calendar_month(spark, source):
    warming_rows = [
        make_weather_record(2014, 1, 0),
        make_weather_record(2016, 1, 1),
        make_weather_record(2023, 7, 30),
    ]
    sparse_rows = [
        make_weather_record(2014, 1, 0, country="US"),
        make_weather_record(2023, 7, 30, country="US"),
    ]
    write_input_file(source, RAW_CLIMATE, warming_rows + sparse_rows)
    trends_df = queries.climate_warming_trend(spark, source)
    assert values(trends_df, "country", "degrees_per_decade") == [
        ("JA", 5),
        ("US", None),
    ]


def test_detects_fahrenheit_in_any_year_and_with_null_mean(spark, source):
    baseline_rows = [
        make_weather_record(2020, 7, 20, average_max_temp=25, average_min_temp=15)
    ] * 5
    outlier_rows = [
        make_weather_record(2015, 7, 68, "old"),
        make_weather_record(2020, 7, None, "by maximum", average_max_temp=77),
        make_weather_record(2020, 7, None, "by minimum", average_min_temp=59),
        make_weather_record(2020, 7, 36, "just hot"),
    ]
    write_input_file(source, RAW_CLIMATE, baseline_rows + outlier_rows)
    suspects_df = queries.climate_fahrenheit_suspects(spark, source)
    assert values(suspects_df, "station_id", "as_celsius", "usual_temp") == [
        ("by maximum", 25, 25),
        ("by minimum", 15, 15),
        ("old", 20, 20),
    ]
