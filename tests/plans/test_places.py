"""Tests for the place jobs, using small input datasets."""

import json
import unicodedata
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import write_input_file, values
from wanderscore.plans.places import queries
from wanderscore.plans.snapshots import with_sequence_ids
from wanderscore.rules import DEFAULT_CLOCK
from wanderscore.schemas import (
    EXCHANGE_HISTORY,
    FLIGHT_PRICE_HISTORY,
    PLACE_SCORE_HISTORY,
    PLACE_STATIC,
    WEATHER_HISTORY,
)
from wanderscore.sources.folders import FolderTable

CREATED_FIELDS = {"created": datetime(2020, 1, 1)}


def write_input_tables(
    folder: str, places: list[dict], weather=(), exchange=()
) -> None:
    places_with_ids = [
        {"place_id": f"p{index}"} | CREATED_FIELDS | place
        for index, place in enumerate(places)
    ]
    write_input_file(folder, PLACE_STATIC, places_with_ids)
    write_input_file(folder, WEATHER_HISTORY, list(weather))
    write_input_file(
        folder, EXCHANGE_HISTORY, [CREATED_FIELDS | snapshot for snapshot in exchange]
    )
    write_input_file(folder, FLIGHT_PRICE_HISTORY, [])


def weather(
    country: str, score, month: int = 2, number: int = 1, year: int = 2020
) -> dict:
    return CREATED_FIELDS | {
        "weather_id": f"weather_{country}{month}{number}_{year}0101000000",
        "country": country,
        "state": "no_state",
        "target_month": month,
        "score": score,
    }


def make_places(*countries: str) -> list[dict]:
    return [{"country_code": country} for country in countries]


def collect_scores(df) -> list:
    return [score for _, score in values(df, "place_id", "score")]


def test_missing_weather_is_imputed_with_mean_over_places_not_regions(spark, source):
    write_input_tables(
        source, make_places("A", "A", "B", "C"), [weather("A", 90), weather("B", 60)]
    )
    assert collect_scores(queries.place_scores(spark, source)) == [94, 94, 76, 88]


def test_scores_are_null_without_weather_for_target_month(spark, source):
    write_input_tables(source, make_places("A"), [weather("A", 90, month=3)])
    assert collect_scores(queries.place_scores(spark, source)) == [None]
    assert queries.place_ranking(spark, source).isEmpty()


def test_id_timestamp_determines_latest_snapshot_after_refresh(spark, source):
    snapshots = [
        weather("A", 0, number=9, year=2021),
        weather("A", 100, number=1, year=2022),
    ]
    write_input_tables(source, make_places("A"), snapshots)
    assert collect_scores(queries.place_scores(spark, source)) == [100]


def test_multiple_units_of_same_currency_do_not_duplicate_place(spark, source):
    rates = [
        {"exchange_id": "e1", "currency_unit": "JPY", "score": 100},
        {"exchange_id": "e2", "currency_unit": "JPY(100)", "score": 50},
    ]
    place = {"country_code": "A", "currency_unit": "JPY"}
    write_input_tables(source, [place], [weather("A", 100)], rates)
    assert collect_scores(queries.place_scores(spark, source)) == [90]


def test_december_run_uses_january_weather(spark, source):
    write_input_tables(
        source, make_places("A"), [weather("A", 50, month=1), weather("A", 100)]
    )
    assert collect_scores(
        queries.place_scores(spark, source, clock=datetime(2023, 12, 1))
    ) == [70]


def test_duplicate_detection_ignores_case_whitespace_and_unicode_form(spark, source):
    original = {"country_code": "JA", "title_kor": "도쿄", "title_eng": "Tokyo"}
    duplicate = original | {
        "title_kor": unicodedata.normalize("NFD", "도쿄"),
        "title_eng": "TOKYO ",
    }
    write_input_tables(
        source, [original, duplicate, original | {"country_code": "US"}, {}, {}]
    )
    duplicates_df = queries.duplicate_places(spark, source)
    assert values(duplicates_df, "place_id", "original_id") == [("p1", "p0")]


def test_sequence_ids_can_exceed_four_digits(spark):
    df = with_sequence_ids(
        spark.range(1, 12_346), PLACE_SCORE_HISTORY, ["id"], DEFAULT_CLOCK
    )
    assert values(df.where(F.col("id").isin(7, 12_345)), "place_main_desc_id") == [
        "placeMainDesc_0007_20240131093000",
        "placeMainDesc_12345_20240131093000",
    ]


def test_export_fully_overwrites_previous_export(spark, small_data, source, target):
    queries.place_cards_export(spark, small_data, target=target)
    write_input_tables(
        source, [{"country_code": "A", "title_kor": "도쿄"}], [weather("A", 90)]
    )
    queries.place_cards_export(spark, source, target=target)

    (folder,) = FolderTable(spark, f"{target}/place_cards").live_folders()
    text = "".join(
        file.read_text(encoding="utf-8") for file in Path(folder).glob("*.json")
    )
    document = json.loads(text)
    assert document["title_kor"] == "도쿄"
    assert document["weather_card"]["score"] == 90
    assert document["flight_card"] is None


def test_backfill_preserves_other_years_and_is_idempotent(spark, source, target):
    write_input_tables(source, make_places("A"))
    for year in (2023, 2024, 2024):
        run_time = datetime(year, 1, 1)
        backfill_df = queries.place_score_backfill(
            spark, source, target=target, clock=run_time
        )
    days = values(backfill_df, "score_day")
    assert len(days) == len(set(days)) == 24
