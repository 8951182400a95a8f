"""Data quality checks on places and their score inputs, covering issues that no job reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.dates import timestamp_literal
from wanderscore.functions.text import normalize_code, normalize_title
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.rows import union_all
from wanderscore.plans.places.matching import (
    KEY,
    SOURCE_KEY,
    SOURCES,
    get_keyed_snapshots,
    place_key,
)
from wanderscore.plans.snapshots import extract_run_stamp
from wanderscore.sources.scratch import materialize


def find_source_gaps(
    places: DataFrame, raw_rates: DataFrame, quotes: DataFrame, raw_climate: DataFrame
) -> DataFrame:
    """Return (place, source) pairs whose key is absent from the raw data, with the likely cause."""
    raw_by_source = {
        "exchange": raw_rates,
        "flight": quotes.withColumnRenamed("destination", "airport_id"),
        "weather": raw_climate,
    }
    source_keys = materialize(
        union_all(
            get_keyed_snapshots(df, source, month=None).select(
                F.lit(source).alias("source"), *KEY
            )
            for source, df in raw_by_source.items()
        ).distinct()
    )
    place_keys = places.select(
        "place_id", F.inline(F.array(*map(_source_join_key, SOURCES)))
    )
    unmatched = lookup_join(place_keys, source_keys, SOURCE_KEY, "anti")

    normalised_cols = {name: normalize_code(F.col(name)) for name in KEY}
    normalised_keys = (
        source_keys.withColumns(normalised_cols)
        .distinct()
        .withColumn("gap", F.lit("spelling"))
    )
    fallback_reason = F.when(F.col("code").isNull(), "no_code").otherwise("unknown")
    return lookup_join(
        unmatched.withColumns(normalised_cols), normalised_keys, SOURCE_KEY
    ).select("place_id", "source", F.coalesce("gap", fallback_reason).alias("gap"))


def _source_join_key(source: str) -> Column:
    key_cols = (column.alias(name) for name, column in place_key(source).items())
    return F.struct(F.lit(source).alias("source"), *key_cols)


def find_duplicates(places: DataFrame) -> DataFrame:
    """Return duplicate places by region and titles, with the earliest match as ``original_id``."""
    dedup_key = F.struct(
        "country_code",
        "state_code",
        *(
            normalize_title(F.col(name)).alias(name)
            for name in ("title_kor", "title_eng")
        ),
    )
    with_title = places.na.drop(how="all", subset=["title_kor", "title_eng"])
    keyed_places = materialize(
        with_title.select("place_id", "created", dedup_key.alias("identity"))
    )
    earliest_id = F.min_by("place_id", F.struct("created", "place_id"))
    duplicate_groups = (
        keyed_places.groupBy("identity")
        .agg(earliest_id.alias("original_id"), F.count("*").alias("n_entries"))
        .where(F.col("n_entries") > 1)
    )
    return (
        lookup_join(keyed_places, materialize(duplicate_groups), ["identity"], "inner")
        .where(F.col("place_id") != F.col("original_id"))
        .select("place_id", "original_id", "n_entries")
    )


def find_stale_components(
    scored_places: DataFrame, clock: datetime, max_age_days: int = 7
) -> DataFrame:
    """Return (place, source) pairs whose snapshot is older than ``max_age_days`` as of ``clock``.

    Refreshes overwrite ``created``, so snapshots are dated by the run timestamp in their ID.
    """
    components = (
        F.struct(
            F.lit(source).alias("source"),
            F.col(f"{source}_snapshot").alias("snapshot_id"),
        )
        for source in SOURCES
    )
    run_date = F.regexp_extract(
        extract_run_stamp("snapshot_id"), r"\A([0-9]{8})[0-9]{6}\z", 1
    )
    return (
        scored_places.select("place_id", F.inline(F.array(*components)))
        .withColumn(
            "age_days",
            F.datediff(timestamp_literal(clock), F.try_to_date(run_date, "yyyyMMdd")),
        )
        .where(F.col("age_days") > max_age_days)
    )
