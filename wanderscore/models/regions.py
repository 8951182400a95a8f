"""Compare regions by their monthly climate profiles.

A region's ``profile`` is a vector of 24 features: twelve monthly mean temperatures followed by
twelve log-transformed monthly precipitation means. Regions missing any of them are excluded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.weather import climate_profile
from wanderscore.models.linear import fit_logistic
from wanderscore.models.storage import ModelParameters
from wanderscore.operators.joins import attach_scalar
from wanderscore.operators.neighbours import find_nearest_neighbours
from wanderscore.plans.climate.normals import (
    PRECIPITATION,
    REGION,
    REGION_MONTH,
    TEMPERATURE,
    get_observations,
)
from wanderscore.rules import WEATHER_RULES, WeatherRules
from wanderscore.sources.scratch import materialize

# The summer lists contain few regions, so train on these summary features rather than all 24.
_SUMMARY_COLUMNS = ("annual_temp", "coldest_month_temp", "annual_wetness")


def build_region_profiles(raw_climate: DataFrame) -> DataFrame:
    """Build and eagerly materialize each region's ``profile`` and summary features."""
    months = F.sort_array(
        F.collect_list(F.struct("month_of_year", "temperature", "wetness"))
    )
    return materialize(
        get_observations(raw_climate)
        .groupBy(*REGION_MONTH)
        .agg(
            F.avg(TEMPERATURE).alias("temperature"),
            F.avg(PRECIPITATION).alias("precipitation"),
        )
        .na.drop()
        .withColumn("wetness", F.log1p(F.greatest("precipitation", F.lit(0.0))))
        .groupBy(*REGION)
        .agg(
            F.concat(months["temperature"], months["wetness"]).alias("profile"),
            F.avg("temperature").alias("annual_temp"),
            F.min("temperature").alias("coldest_month_temp"),
            F.avg("wetness").alias("annual_wetness"),
        )
        .where(F.size("profile") == 24)
    )


def fit_profile_scaler(profiles: DataFrame) -> tuple[list[float], list[float]]:
    """Compute each profile feature's mean and scale factor (1 / stddev, or 0 if constant)."""
    has_variance = F.min("number") < F.max("number")
    factor = F.when(has_variance, F.try_divide(F.lit(1.0), F.stddev_pop("number")))
    feature_stats = (
        profiles.select(F.posexplode("profile").alias("index", "number"))
        .groupBy("index")
        .agg(F.avg("number").alias("mean"), F.zeroifnull(factor).alias("factor"))
    )
    sorted_stats = sorted(feature_stats.collect())
    return [row.mean for row in sorted_stats], [row.factor for row in sorted_stats]


def standardise_profile(means: list[float], factors: list[float]) -> Column:
    """Centre and scale the ``profile`` column."""
    centred = F.zip_with(
        "profile", _array_literal(means), lambda value, mean: value - mean
    )
    return F.zip_with(
        centred, _array_literal(factors), lambda value, factor: value * factor
    )


def _array_literal(values: list[float]) -> Column:
    return F.lit(values).cast("array<double>")


def find_similar_regions(
    profiles: DataFrame, k: int = 5, tolerance: float = 1.2
) -> DataFrame:
    """Find each region's ``k`` nearest neighbours within ``tolerance`` times the nearest distance."""
    points = profiles.withColumn(
        "point", standardise_profile(*fit_profile_scaler(profiles))
    )
    return find_nearest_neighbours(points, REGION, "point", k, tolerance).select(
        *REGION,
        F.col("rank").alias("neighbour_rank"),
        F.col("other.country").alias("other_country"),
        F.col("other.state").alias("other_state"),
        "distance",
    )


@dataclass(frozen=True)
class ClimateZones(ModelParameters):
    """K-means cluster centres, ordered coldest first, and the scaling parameters used to fit them."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, n_zones: int = 6, seed: int = 0) -> ClimateZones:
        """Cluster the profiles with k-means. Too few distinct profiles produce fewer zones."""
        means, factors = fit_profile_scaler(profiles)
        if not means:
            return cls(means, factors, centres=[])
        points = profiles.select(
            array_to_vector(standardise_profile(means, factors)).alias("features")
        )
        # The block solver fails when there are fewer distinct points than zones.
        k_means = KMeans(k=n_zones, seed=seed, maxIter=100, tol=0.01, solver="row")
        fitted_centres = k_means.fit(points).clusterCenters()
        centres = sorted(
            (centre.tolist() for centre in fitted_centres),
            key=lambda centre: sum(centre[:12]),
        )
        return cls(means, factors, centres)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``climate_zone``, the zero-based index of the nearest cluster centre."""

        def squared_distance(centre: list[float]) -> Column:
            squared_diffs = F.zip_with(
                "point", _array_literal(centre), lambda a, b: (a - b) * (a - b)
            )
            return F.aggregate(
                squared_diffs, F.lit(0.0), lambda acc, value: acc + value
            )

        distances = F.array(*map(squared_distance, self.centres)).cast("array<double>")
        nearest_index = F.array_position("distances", F.array_min("distances")) - 1
        return (
            profiles.withColumn("point", standardise_profile(self.means, self.factors))
            .withColumn("distances", distances)
            .withColumn("climate_zone", nearest_index.cast("int"))
            .drop("point", "distances")
        )


def suggest_summer_regions(
    profiles: DataFrame, rules: WeatherRules = WEATHER_RULES
) -> DataFrame:
    """Score each unlisted region by its similarity (``likeness``) to those on the summer lists.

    A region is ``suggested`` if its climate is at least twice as likely among listed regions as
    among the rest. The lists also match a few cold regions whose state code collides with that of
    a tropical state. A first model detects these false positives, and the second no longer treats
    them as positive examples.
    """
    is_listed = climate_profile(F.col("country"), F.col("state"), rules) == "summer"
    is_positive = is_listed & (_fit_similarity_score(profiles, is_listed) >= 0.5)
    similarity = _fit_similarity_score(profiles, is_positive)
    return profiles.where(~is_listed).select(
        *REGION,
        "annual_temp",
        "coldest_month_temp",
        similarity.alias("likeness"),
        (similarity >= 2 / 3).alias("suggested"),
    )


def _fit_similarity_score(profiles: DataFrame, is_positive: Column) -> Column:
    """Fit a classifier and return a 0 to 1 score of similarity to the positive examples.

    The other regions are unlabelled rather than true negatives, as some are tropical but were
    never listed. Class weights are therefore balanced so both classes have the same total weight.
    """
    positive_rate = profiles.agg(F.avg(is_positive.cast("double")).alias("share"))
    weight = 1 / F.when(is_positive, F.col("share")).otherwise(1 - F.col("share"))
    features = {name: F.col(name) for name in _SUMMARY_COLUMNS}
    train_df = attach_scalar(profiles, positive_rate)
    model = fit_logistic(train_df, features, is_positive, ridge=0.01, weight=weight)
    return model.probability(features)
