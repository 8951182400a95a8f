"""Tests for climate record and place cleaning, with hand-computed expected values."""

import math
from datetime import datetime

import pytest

from tests.support import write_input_file, delivered, rows_moved, settings, values
from wanderscore import schemas
from wanderscore.operators import statistics
from wanderscore.plans.climate.cleaning import clean_records
from wanderscore.plans.climate.queries import clean_climate_records, climate_penalties
from wanderscore.plans.places.cleaning import find_normalised_duplicates
from wanderscore.plans.places.queries import place_catalog_cleaning
from wanderscore.schemas import PLACE_STATIC, RAW_CLIMATE
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.locations import read_table

MAY = datetime(2020, 5, 1)


def make_weather_record(
    station: str | None, temperature: float | None, **overrides
) -> dict:
    defaults = {
        "station_id": station,
        "country": "JA",
        "state": "x",
        "measure_date": MAY,
    }
    return defaults | {"average_monthly_temp": temperature} | overrides


def test_cleaning_handles_and_counts_each_data_quality_issue(spark, source, target):
    rows = [
        make_weather_record("corrected", 40.0),
        make_weather_record("corrected", 15.0, write_date=MAY),
        *[make_weather_record("repeated", 15.0)] * 2,
        *[make_weather_record(None, 15.0)] * 2,
        make_weather_record("tie", math.nan),
        make_weather_record("tie", 15.0, max_temp_month=math.inf),
        make_weather_record(
            "fahrenheit", 59.0, min_temp_month=41.0, average_wind_speed=59.0
        ),
        make_weather_record("no state", 15.0, state=None),
        make_weather_record("old", 15.0, measure_date=datetime(2015, 6, 1)),
    ]
    write_input_file(source, RAW_CLIMATE, rows)
    changes_df, row_counts = clean_records(
        read_table(spark, source, RAW_CLIMATE), target
    )

    assert row_counts == {"kept": 7, "quarantined": 1, "superseded": 3, "converted": 1}
    raw_mean = (40 + 6 * 15 + 59) / 8
    assert values(changes_df, *changes_df.columns[2:]) == [
        (5, 6, 1, 100 - (raw_mean - 18) / 2, 100.0),
        (6, 1, 0, None, None),
    ]
    cleaned_df = read_table(spark, f"{target}/cleaned", RAW_CLIMATE)
    assert set(values(cleaned_df, "average_monthly_temp", "max_temp_month")) == {
        (15.0, None)
    }
    converted_df = cleaned_df.where("station_id = 'fahrenheit'")
    assert values(converted_df, "min_temp_month", "average_wind_speed") == [(5.0, 59.0)]
    quarantine = FolderTable(spark, f"{target}/climate_quarantine")
    assert values(quarantine.read(), "station_id") == ["no state"]


def test_converts_all_temperature_columns_if_any_is_fahrenheit(spark, source, target):
    rows = [make_weather_record(f"s{n}", -40.0, max_temp_month=10.0) for n in range(3)]
    write_input_file(
        source,
        RAW_CLIMATE,
        [*rows, make_weather_record("odd", -31.0, max_temp_month=50.0)],
    )
    assert values(
        clean_climate_records(spark, source, target=target), "n_converted"
    ) == [1]
    converted_df = read_table(spark, f"{target}/cleaned", RAW_CLIMATE).where(
        "station_id = 'odd'"
    )
    assert values(converted_df, "average_monthly_temp", "max_temp_month") == [
        (-35.0, 10.0)
    ]


def test_cleaning_scans_input_at_most_five_times(spark, medium_data):
    with rows_moved(spark) as metrics:
        n_groups = len(clean_climate_records(spark, medium_data).collect())
    assert (
        metrics["read"]
        <= 5 * delivered(medium_data, RAW_CLIMATE).num_rows + 6 * n_groups
    )


def test_records_without_temperature_skip_median_aggregation_and_join(spark, source):
    n_with_temp, n_without_temp = 100, 300
    rows = [make_weather_record(f"warm {n}", 15.0) for n in range(n_with_temp)]
    rows += [
        make_weather_record(f"wet {n}", None, total_monthly_precipitation=9.0)
        for n in range(n_without_temp)
    ]
    write_input_file(source, RAW_CLIMATE, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with rows_moved(spark) as metrics:
            assert values(clean_climate_records(spark, source), "n_rows") == [len(rows)]
    # Allow two extra reads: one for the single group's medians and one for its raw score.
    assert metrics["read"] <= 5 * n_with_temp + 4 * n_without_temp + 2
    assert metrics["shuffled"] < 2 * n_with_temp + 1.1 * n_without_temp


@pytest.mark.parametrize("fits_in_a_task", [3, 100])
def test_cleaning_rules_apply_to_records_without_temperature(
    spark, source, target, monkeypatch, fits_in_a_task
):
    monkeypatch.setattr(statistics, "_FITS_IN_A_TASK", fits_in_a_task)
    rows = [
        *(make_weather_record(station, 15.0) for station in "ab"),
        make_weather_record("fahrenheit", 59.0),
        make_weather_record("withdrawn", 59.0),
        make_weather_record("withdrawn", None, write_date=MAY),
        make_weather_record("filled in", None),
        make_weather_record("filled in", 15.0, write_date=MAY),
        *[make_weather_record("repeated", math.nan, max_temp_month=math.inf)] * 2,
        *[make_weather_record(None, None)] * 2,
        *[make_weather_record("no date", None, measure_date=None)] * 2,
        make_weather_record(
            "rain only", None, state="", total_monthly_precipitation=0.0
        ),
    ]
    write_input_file(source, RAW_CLIMATE, rows)
    changes_df, row_counts = clean_records(
        read_table(spark, source, RAW_CLIMATE), target
    )

    assert row_counts == {"kept": 9, "quarantined": 2, "superseded": 3, "converted": 1}
    assert values(changes_df, "state", "n_rows", "n_converted", "clean_score") == [
        ("", 1, 0, 100.0),
        ("x", 8, 1, 100.0),
    ]
    cleaned_df = FolderTable(spark, f"{target}/cleaned/{RAW_CLIMATE.name}").read()
    assert cleaned_df.columns == [*RAW_CLIMATE.schema.names, "converted"]
    assert values(
        cleaned_df.where("average_monthly_temp IS NULL"), "station_id", "converted"
    ) == [
        (station, False)
        for station in (None, None, "rain only", "repeated", "withdrawn")
    ]


@pytest.mark.parametrize(
    ("rows", "kept", "quarantined"),
    [
        ([], 0, 0),
        ([make_weather_record("a", 15.0, country=None)], 0, 1),
        ([make_weather_record("a", None)], 1, 0),
    ],
)
def test_cleaning_reports_counts_when_no_rows_need_conversion(
    spark, source, target, rows, kept, quarantined
):
    write_input_file(source, RAW_CLIMATE, rows)
    changes_df, row_counts = clean_records(
        read_table(spark, source, RAW_CLIMATE), target
    )
    assert row_counts == {
        "kept": kept,
        "quarantined": quarantined,
        "superseded": 0,
        "converted": 0,
    }
    assert (
        values(changes_df, "n_rows", "raw_score", "clean_score")
        == [(1, None, None)] * kept
    )


def test_cleaning_rerun_overwrites_output_read_by_climate_jobs(spark, source):
    for rows in (
        [make_weather_record("a", 20.0)],
        [make_weather_record("a", 22.0, write_date=MAY)],
    ):
        write_input_file(source, RAW_CLIMATE, rows)
        clean_climate_records(spark, source, target=source)
    assert values(climate_penalties(spark, f"{source}/cleaned"), "score") == [98.0]
    assert read_table(spark, source, RAW_CLIMATE).count() == 2


def test_places_are_deduplicated_normalised_and_imputed(spark, source, target):
    columns = (
        "place_id",
        "title_eng",
        "country_code",
        "state_code",
        "airport1",
        "currency_unit",
    )
    places = [
        ("a", "Bay", "JA", None, "ZZZ", "JPY"),
        ("b", "BAY", "JA", None, "ZZZ", "JPY"),
        ("c", "Cape", " ja", "no_state", "kix ", ""),
        ("d", "Dune", "JA", " ", None, None),
        ("e", "Edge", "JA", "n", None, "usd"),
        ("f", "Ford", None, None, None, None),
        ("g", "Glen", "", None, "AAA", "EUR"),
    ]
    write_input_file(
        source, PLACE_STATIC, [dict(zip(columns, row), created=MAY) for row in places]
    )
    weather = dict(
        weather_id="w", country="JA", state="no_state", target_month=2, score=50
    )
    write_input_file(source, schemas.WEATHER_HISTORY, [weather])
    write_input_file(
        source,
        schemas.EXCHANGE_HISTORY,
        [dict(exchange_id="e", currency_unit="JPY", score=0)],
    )
    write_input_file(source, schemas.FLIGHT_PRICE_HISTORY, [])

    for _ in range(2):
        changes_df = place_catalog_cleaning(spark, source, target=target)
    assert values(changes_df, *changes_df.columns) == [
        ("a", "JA", None, "ZZZ", "JPY", 1, 50, 50),
        ("c", "JA", None, "KIX", "JPY", 0, 70, 50),
        ("d", "JA", None, "KIX", "JPY", 0, 70, 50),
        ("e", "JA", "N", None, "USD", 0, 70, 70),
        ("f", None, None, None, None, 0, 70, 70),
        ("g", None, None, "AAA", "EUR", 0, 70, 70),
    ]
    cleaned_df = read_table(spark, f"{target}/cleaned", PLACE_STATIC)
    assert values(cleaned_df, "title_eng") == [
        "Bay",
        "Cape",
        "Dune",
        "Edge",
        "Ford",
        "Glen",
    ]
    merged_df = FolderTable(spark, f"{target}/merged_places").read()
    assert values(merged_df, "place_id", "original_id") == [("b", "a")]


def test_duplicate_detection_normalises_keys_and_skips_missing_country_or_title(
    spark, source
):
    columns = ("place_id", "country_code", "state_code", "title_kor", "title_eng")
    places = [
        ("a", "JA", None, None, "Bay"),
        ("b", " ja", "no_state", " ", "bay "),
        *((place_id, "", None, None, "Cape") for place_id in "cd"),
        *((place_id, "JA", None, "", " ") for place_id in "ef"),
    ]
    write_input_file(
        source, PLACE_STATIC, [dict(zip(columns, row), created=MAY) for row in places]
    )
    duplicates_df = find_normalised_duplicates(read_table(spark, source, PLACE_STATIC))
    assert values(duplicates_df, "place_id", "original_id") == [("b", "a")]
