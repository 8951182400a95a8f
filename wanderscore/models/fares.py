"""Models that predict expected fares and the probability of a price drop."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wanderscore.functions.numbers import clamp
from wanderscore.models.linear import (
    Features,
    LinearModel,
    fit_least_squares,
    fit_logistic,
)
from wanderscore.operators.joins import attach_scalar, lookup_join
from wanderscore.operators.statistics import exact_median
from wanderscore.plans.flights.quotes import OFFER, ROUTE
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.scratch import Workspace, materialize

# Clamp labels and predictions to between half and twice the route median. This limits the
# influence of mistyped fares and prevents extreme predictions for unusual dates.
_MAX_LOG_RATIO = math.log(2)


@dataclass(frozen=True)
class FareModel:
    """Model a fare as the route median times a factor for weekday, season and booking lead time.

    ``medians`` has one row per route, plus a fallback row with a null route for unseen routes.
    """

    medians: DataFrame
    factor: LinearModel

    @classmethod
    def fit(cls, offers: DataFrame) -> FareModel:
        """Fit the model on offers with a ``write_day`` and a positive ``min_price``."""
        medians = _compute_route_medians(offers)
        label = _clamp_log_ratio(F.log("min_price") - F.log("median"))
        return cls(
            medians,
            fit_least_squares(
                lookup_join(offers, medians, ROUTE), _calendar_features(), label
            ),
        )

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add ``baseline_price`` and ``predicted_price`` to offers with a ``write_day``.

        Both are null if the training set was empty.
        """
        global_median = self.medians.where("origin IS NULL").select(
            F.col("median").alias("overall")
        )
        factor = F.exp(_clamp_log_ratio(self.factor.predict(_calendar_features())))
        return (
            attach_scalar(lookup_join(offers, self.medians, ROUTE), global_median)
            .withColumn("baseline_price", F.coalesce("median", "overall"))
            .withColumn("predicted_price", F.col("baseline_price") * factor)
            .drop("median", "overall")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path``."""
        FolderTable(spark, f"{path}/medians").replace(self.medians)
        self.factor.save(spark, f"{path}/factor")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FareModel:
        """Load the latest model saved under ``path``."""
        medians = FolderTable(spark, f"{path}/medians").read()
        return cls(medians, LinearModel.load(spark, f"{path}/factor"))


def _compute_route_medians(offers: DataFrame) -> DataFrame:
    """Compute the per-route and global ``median`` fares with a single scan of the offers."""
    null_route = F.struct(*(F.lit(None).cast("string").alias(name) for name in ROUTE))
    with Workspace() as workspace:
        price_counts = workspace.materialize(
            offers.groupBy(*ROUTE, "min_price").count()
        )
        expanded_counts = price_counts.withColumn(
            "route", F.explode(F.array(F.struct(*ROUTE), null_route))
        )
        medians = exact_median(
            expanded_counts, ["route"], "min_price", frequency="count"
        )
        return materialize(medians.select("route.*", "median"))


def _clamp_log_ratio(log_ratio: Column) -> Column:
    return clamp(log_ratio, -_MAX_LOG_RATIO, _MAX_LOG_RATIO)


def _calendar_features() -> Features:
    """Build lead time, weekday and seasonality features. Every feature is bounded."""
    lead_days = F.greatest(F.datediff("departure", "write_day"), F.lit(0))
    weekday = F.weekday("departure")
    annual_phase = F.dayofyear("departure") * (2 * math.pi / 365.25)
    features = {
        f"within_{days}_days": F.exp(-lead_days / days) for days in (7, 30, 120)
    }
    features |= {
        f"weekday_{day}": (weekday == day).cast("double") for day in range(1, 7)
    }
    for harmonic in range(1, 5):
        features[f"season_sin_{harmonic}"] = F.sin(annual_phase * harmonic)
        features[f"season_cos_{harmonic}"] = F.cos(annual_phase * harmonic)
    return features


def compute_price_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the approximate median absolute log error of the model and of the baseline."""
    errors = [
        F.percentile_approx(
            F.abs(F.log(name) - F.log("min_price")), 0.5, accuracy=1000
        ).alias(name)
        for name in ("predicted_price", "baseline_price")
    ]
    return predictions.agg(*errors).first().asDict()


@dataclass(frozen=True)
class PriceDropModel:
    """Model the probability that an offer is cheaper on its next observed day.

    Fares tend to revert to the mean, so the probability is high when a price exceeds the fare
    model's prediction or the offer's own earlier prices.
    """

    fares: FareModel
    odds: LinearModel

    @classmethod
    def fit(cls, daily_prices: DataFrame) -> PriceDropModel:
        """Fit the fare model, then the classifier on daily prices that have a later observation."""
        fare_model = FareModel.fit(daily_prices.withColumnRenamed("price", "min_price"))
        train_df = materialize(
            _with_reference_prices_and_label(daily_prices, fare_model).where(
                F.col("fell").isNotNull()
            )
        )
        return cls(
            fare_model, fit_logistic(train_df, _price_level_features(), F.col("fell"))
        )

    def predict(self, daily_prices: DataFrame) -> DataFrame:
        """Return each daily price with its ``fall_probability`` and the actual outcome, ``fell``."""
        probability = self.odds.probability(_price_level_features()).alias(
            "fall_probability"
        )
        return _with_reference_prices_and_label(daily_prices, self.fares).select(
            *OFFER, "write_day", "price", "fell", probability
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path``."""
        self.fares.save(spark, path)
        self.odds.save(spark, f"{path}/odds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceDropModel:
        """Load the latest model saved under ``path``."""
        return cls(FareModel.load(spark, path), LinearModel.load(spark, f"{path}/odds"))


def _with_reference_prices_and_label(
    daily_prices: DataFrame, fare_model: FareModel
) -> DataFrame:
    """Add reference prices and the ``fell`` label, which is true if the next price is lower."""
    offer_window = Window.partitionBy(*OFFER).orderBy("write_day")
    labelled_prices = daily_prices.withColumns(
        {
            "fell": F.lead("price").over(offer_window) < F.col("price"),
            "previous_price": F.lag("price").over(offer_window),
            "usual_price": F.exp(F.avg(F.log("price")).over(offer_window)),
        }
    )
    return fare_model.predict(labelled_prices)


def _price_level_features() -> Features:
    """Build quote count and relative price features. None uses data from later days."""
    features = {"n_quotes": F.log("n_quotes")}
    for name in ("predicted_price", "previous_price", "usual_price"):
        log_ratio = F.zeroifnull(F.log("price") - F.log(name))
        features[f"above_{name}"] = F.tanh(log_ratio / 0.2)
    return features


def compute_roc_auc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of price drop predictions, ignoring unlabelled rows."""
    labelled = predictions.where(F.col("fell").isNotNull()).withColumn(
        "label", F.col("fell").cast("double")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="fall_probability").evaluate(
        labelled
    )
