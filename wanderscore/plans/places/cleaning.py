"""Deduplicate places, and normalise and impute the codes used to join them to snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.text import normalize_code
from wanderscore.operators.joins import lookup_join
from wanderscore.plans.places.quality import find_duplicates
from wanderscore.plans.places.scores import score_places
from wanderscore.rules import NO_STATE
from wanderscore.sources.scratch import materialize

CODE_COLUMNS = ("country_code", "state_code", "airport1", "currency_unit")


def find_normalised_duplicates(places: DataFrame) -> DataFrame:
    """Map each duplicate ``place_id`` to its ``original_id`` after normalising codes and titles.

    Places with no country, or with neither title, are never treated as duplicates.
    """
    titles = {
        name: F.nullif(F.trim(name), F.lit("")) for name in ("title_kor", "title_eng")
    }
    with_country = _normalise_codes(places).where(F.isnotnull("country_code"))
    return find_duplicates(with_country.withColumns(titles)).select(
        "place_id", "original_id"
    )


def clean_places(places: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop ``duplicates`` from ``places``, then normalise codes and impute missing ones.

    A missing airport is imputed with the region's mode, and a missing currency with the
    country's. Codes that are present but match no snapshot are not replaced.
    """
    normalised = _normalise_codes(
        lookup_join(places, duplicates, ["place_id"], "left_anti")
    )
    airport_modes = _mode_by_area(
        normalised, "airport1", ["country_code", "state_code"]
    )
    currency_modes = _mode_by_area(normalised, "currency_unit", ["country_code"])
    imputed = _impute_code(
        normalised, "airport1", ["country_code", "state_code"], airport_modes
    )
    return _impute_code(
        imputed, "currency_unit", ["country_code"], currency_modes
    ).select(places.columns)


def score_changes(
    places: DataFrame,
    cleaned: DataFrame,
    duplicates: DataFrame,
    latest_scores: DataFrame,
) -> DataFrame:
    """Return each cleaned place's codes, duplicate count, and score before and after cleaning."""
    scores_before = score_places(places, latest_scores).select(
        "place_id", F.col("score").alias("score_before")
    )
    duplicate_counts = duplicates.groupBy(
        F.col("original_id").alias("place_id")
    ).count()
    return (
        score_places(cleaned, latest_scores)
        .join(scores_before, "place_id")
        .join(duplicate_counts, "place_id", "left")
        .select(
            "place_id",
            *CODE_COLUMNS,
            F.zeroifnull("count").alias("n_merged"),
            "score_before",
            F.col("score").alias("score_after"),
        )
    )


def _normalise_codes(places: DataFrame) -> DataFrame:
    codes = {
        name: F.nullif(normalize_code(F.col(name)), F.lit("")) for name in CODE_COLUMNS
    }
    codes["state_code"] = F.nullif(codes["state_code"], F.lit(NO_STATE.upper()))
    return places.withColumns(codes)


def _mode_by_area(
    places: DataFrame, code_col: str, area_cols: Sequence[str]
) -> DataFrame:
    """Return the most frequent code per ``area`` as ``usual``, breaking ties by lowest code.

    ``area`` is a struct, so its null fields compare equal in joins.
    """
    return materialize(
        places.na.drop(subset=["country_code", code_col])
        .groupBy(F.struct(*area_cols).alias("area"), code_col)
        .count()
        .groupBy("area")
        .agg(F.min_by(code_col, F.struct(-F.col("count"), code_col)).alias("usual"))
    )


def _impute_code(
    places: DataFrame, code_col: str, area_cols: Sequence[str], modes: DataFrame
) -> DataFrame:
    joined = lookup_join(
        places.withColumn("area", F.struct(*area_cols)), modes, ["area"]
    )
    return joined.withColumn(code_col, F.coalesce(code_col, "usual")).drop(
        "area", "usual"
    )
