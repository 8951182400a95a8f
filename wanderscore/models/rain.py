"""Estimate monthly rainy days from precipitation, for stations that do not report them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.numbers import clamp
from wanderscore.models.linear import Features, LinearModel, fit_least_squares
from wanderscore.operators.joins import attach_scalar
from wanderscore.plans.climate.normals import PRECIPITATION

RAINY_DAYS = "days_precipitation_over00"


def fit(records: DataFrame) -> LinearModel:
    """Fit the model on records that have both precipitation and a rainy day count."""
    return fit_least_squares(
        _drop_null_precipitation(records), _features(), F.col(RAINY_DAYS)
    )


def predict_rainy_days(model: LinearModel, records: DataFrame) -> DataFrame:
    """Return ``observed_days`` and ``predicted_days`` for records with non-null precipitation."""
    return _drop_null_precipitation(records).select(
        "station_id",
        "measure_date",
        PRECIPITATION,
        F.col(RAINY_DAYS).alias("observed_days"),
        clamp(model.predict(_features()), 0.0, 31.0).alias("predicted_days"),
    )


def compute_errors(
    predictions: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute error, in days, of the model and of a training-mean baseline."""
    baseline = _drop_null_precipitation(train_df).agg(
        F.avg(RAINY_DAYS).alias("training_mean")
    )
    mean_errors = [
        F.avg(F.abs(F.col(name) - F.col("observed_days"))).alias(name)
        for name in ("predicted_days", "training_mean")
    ]
    return attach_scalar(predictions, baseline).agg(*mean_errors).first().asDict()


def _drop_null_precipitation(records: DataFrame) -> DataFrame:
    return records.where(F.col(PRECIPITATION).isNotNull())


def _features() -> Features:
    """Build features that saturate at different scales, since rainy days per month are bounded."""
    precipitation = F.greatest(F.col(PRECIPITATION), F.lit(0.0))
    min_rainy_days = F.try_divide(precipitation, "highest_daily_precipitation")
    return {
        **{
            f"toward_{scale}_mm": F.tanh(precipitation / scale)
            for scale in (10, 40, 160, 640)
        },
        "fewest_days": clamp(min_rainy_days, 0.0, 31.0),
        "fewest_days_unknown": min_rainy_days.isNull().cast("double"),
    }
