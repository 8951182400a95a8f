"""Tests for the climate region models against reference profiles computed with NumPy."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from tests.support import write_input_file, collect_records, run_sql, values
from wanderscore.models import queries, regions
from wanderscore.plans.climate.sql import CLIMATE_NORMALS
from wanderscore.rules import WEATHER_RULES
from wanderscore.schemas import RAW_CLIMATE
from wanderscore.sources.locations import read_table


def compute_standardized_profiles(data_dir: str) -> dict[tuple, np.ndarray]:
    features = defaultdict(list)
    for row in run_sql(data_dir, f"{CLIMATE_NORMALS} ORDER BY month_of_year"):
        temperature = row["average_monthly_temp"]
        precipitation = row["total_monthly_precipitation"]
        if temperature is not None and precipitation is not None:
            features[row["country"], row["state"]] += [
                temperature,
                np.log1p(max(precipitation, 0)),
            ]
    complete_profiles = {
        region: vector for region, vector in features.items() if len(vector) == 24
    }
    matrix = np.array(list(complete_profiles.values()))
    std = matrix.std(axis=0)
    return dict(
        zip(complete_profiles, (matrix - matrix.mean(axis=0)) / np.where(std, std, 1))
    )


def test_similar_regions_are_approximate_nearest_neighbours(spark, tables):
    profiles = compute_standardized_profiles(tables)
    rows = collect_records(queries.similar_climate_regions(spark, tables))
    assert len(rows) == len(profiles) * min(5, len(profiles) - 1)
    for row in rows:
        region, neighbour = (row["country"], row["state"]), (
            row["other_country"],
            row["other_state"],
        )
        distances = {
            key: np.linalg.norm(profiles[region] - profiles[key]) for key in profiles
        }
        assert neighbour != region
        assert row["distance"] == pytest.approx(distances[neighbour])
        assert (
            row["distance"]
            <= 1.2 * sorted(distances.values())[row["neighbour_rank"]] + 1e-9
        )


def test_six_zones_explain_most_variance(spark, medium_data, target):
    profiles = compute_standardized_profiles(medium_data)
    zones_df = queries.climate_zones(spark, medium_data, target=target)
    rows = values(zones_df, "country", "state", "climate_zone")
    assert [row[:2] for row in rows] == sorted(profiles)

    points = np.array([profiles[row[:2]] for row in rows])
    zones = np.array([row[2] for row in rows])
    assert set(zones) == set(range(6))
    centroids = np.array([points[zones == zone].mean(axis=0) for zone in range(6)])
    assert ((points - centroids[zones]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == zones
    ).mean() >= 0.95

    # The saved model must assign a region the same zone when it is scored on its own.
    country, state, zone = rows[-1]
    raw_df = read_table(spark, medium_data, RAW_CLIMATE)
    region_df = regions.build_region_profiles(
        raw_df.where((raw_df.country == country) & (raw_df.state == state))
    )
    saved_model = regions.ClimateZones.load(spark, f"{target}/climate_zones")
    assert values(saved_model.assign(region_df), "climate_zone") == [zone]


def write_climates(data_dir: str, climates: dict[str, tuple]) -> None:
    """Write one region per country from (mean temperature, seasonal amplitude, monthly precipitation)."""
    rows = [
        {
            "country": country,
            "state": "no_state",
            "measure_date": datetime(2020, month, 1),
            "average_monthly_temp": mean_temp - amplitude * np.cos(month * np.pi / 6),
            "total_monthly_precipitation": precipitation,
        }
        for country, (mean_temp, amplitude, precipitation) in climates.items()
        for month in range(1, 13)
    ]
    write_input_file(data_dir, RAW_CLIMATE, rows)


def test_zones_are_limited_to_distinct_profiles_and_numbered_coldest_first(
    spark, source
):
    write_climates(source, {"A": (27, 1, 50), "B": (5, 9, 50), "C": (5, 9, 50)})
    zones = values(queries.climate_zones(spark, source), "country", "climate_zone")
    assert zones == [("A", 1), ("B", 0), ("C", 0)]


def test_suggests_only_unlisted_tropical_regions(spark, source):
    listed = {"TH": (28, 2, 150), "SG": (27, 1, 200), "ID": (26, 1, 180)}
    tropical = {"PH": (27, 1, 190), "KH": (28, 2, 140)}
    temperate = {
        f"T{mean_temp}": (mean_temp, 10, 60 + 3 * mean_temp)
        for mean_temp in range(0, 18, 2)
    }
    write_climates(source, listed | tropical | temperate)
    suggestions = dict(
        values(
            queries.summer_profile_suggestions(spark, source), "country", "suggested"
        )
    )
    assert suggestions == dict.fromkeys(tropical, True) | dict.fromkeys(
        temperate, False
    )


def test_suggests_held_out_summer_countries(spark, medium_data):
    profiles_df = regions.build_region_profiles(
        read_table(spark, medium_data, RAW_CLIMATE)
    )
    held_out = WEATHER_RULES.summer_countries[:2]
    listed = WEATHER_RULES.summer_countries[2:]
    suggestions_df = regions.suggest_summer_regions(
        profiles_df, replace(WEATHER_RULES, summer_countries=listed)
    )
    assert set(
        values(
            suggestions_df.where(suggestions_df.country.isin(*held_out)), "suggested"
        )
    ) == {True}
    assert set(
        values(suggestions_df.where("coldest_month_temp < 10"), "suggested")
    ) == {False}


def test_suggests_nothing_without_listed_regions(spark, source):
    write_climates(source, {"A": (27, 1, 190), "B": (5, 9, 50)})
    assert values(queries.summer_profile_suggestions(spark, source), "suggested") == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.climate_zones,
        queries.similar_climate_regions,
        queries.summer_profile_suggestions,
    ],
)
def test_empty_input_returns_no_rows(spark, source, query):
    write_climates(source, {})
    assert query(spark, source).collect() == []
