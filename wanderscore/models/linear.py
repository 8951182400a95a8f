"""Linear and logistic regression on named features. Feature values must not be null."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.numbers import sum_columns
from wanderscore.models.storage import ModelParameters

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel(ModelParameters):
    """A linear model with an intercept and one weight per feature.

    If the training set was empty, all coefficients are zero and ``trained`` is false.
    """

    intercept: float
    weights: dict[str, float]
    trained: bool

    def predict(self, features: Features) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum_columns([F.lit(self.intercept), *terms])

    def probability(self, features: Features) -> Column:
        """Return the positive-class probability for a logistic model."""
        return 1 / (1 + F.exp(-self.predict(features)))


def fit_least_squares(
    df: DataFrame, features: Features, label: Column, ridge: float = 1e-4
) -> LinearModel:
    """Fit a linear regression. The ridge penalty avoids failures on constant or collinear features."""
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=ridge)
    return _fit(estimator, df, features, label, F.lit(1))


def fit_logistic(
    df: DataFrame,
    features: Features,
    label: Column,
    ridge: float = 1e-3,
    weight: Column | None = None,
) -> LinearModel:
    """Fit a logistic regression on a boolean label."""
    estimator = LogisticRegression(family="binomial", regParam=ridge, tol=1e-4)
    return _fit(estimator, df, features, label, F.lit(1) if weight is None else weight)


def _fit(
    estimator: GeneralizedLinearRegression | LogisticRegression,
    df: DataFrame,
    features: Features,
    label: Column,
    weight: Column,
) -> LinearModel:
    train_df = df.where(label.isNotNull()).select(
        array_to_vector(F.array(*features.values())).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    if train_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(features, 0.0), trained=False)
    fitted = estimator.setWeightCol("weight").fit(train_df)
    weights = dict(zip(features, fitted.coefficients.toArray().tolist(), strict=True))
    return LinearModel(fitted.intercept, weights, trained=True)
