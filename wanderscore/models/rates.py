"""Forecast a currency's next daily rate from its recent log returns.

All currencies share one model, so a new currency can be forecast from its first day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.numbers import clamp
from wanderscore.models.linear import Features, LinearModel, fit_least_squares
from wanderscore.plans.exchange.daily import daily_rate_window, with_log_returns

_LAGS = 3

# Larger returns come from revaluations or gaps in the feed and do not predict the next day.
_MAX_LOG_RETURN = 0.03


def fit(daily_rates: DataFrame) -> LinearModel:
    """Fit an autoregressive model that predicts the next log return from lagged returns."""
    train_df = _with_lagged_returns(daily_rates).where(F.col("next_rate").isNotNull())
    next_log_return = _clamp_log_return(F.log("next_rate") - F.log("rate"))
    return fit_least_squares(train_df, _features(), next_log_return, ridge=1e-6)


def forecast(model: LinearModel, daily_rates: DataFrame) -> DataFrame:
    """Return each daily rate with its ``predicted_rate`` and the actual ``next_rate``."""
    predicted = F.col("rate") * F.exp(_clamp_log_return(model.predict(_features())))
    return _with_lagged_returns(daily_rates).select(
        "currency_unit",
        "rate_day",
        "rate",
        "next_rate",
        predicted.alias("predicted_rate"),
    )


def errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute relative error of the forecast and of a no-change baseline."""
    predictions = {"forecast": F.col("predicted_rate"), "no_change": F.col("rate")}
    mean_errors = [
        F.avg(F.abs(prediction / F.col("next_rate") - 1)).alias(name)
        for name, prediction in predictions.items()
    ]
    return forecasts.agg(*mean_errors).first().asDict()


def _with_lagged_returns(daily_rates: DataFrame) -> DataFrame:
    lagged_returns = {
        f"move_{lag}": F.lag("move", lag).over(daily_rate_window())
        for lag in range(_LAGS)
    }
    return with_log_returns(daily_rates).withColumns(
        {**lagged_returns, "next_rate": F.lead("rate").over(daily_rate_window())}
    )


def _features() -> Features:
    return {
        f"move_{lag}": _clamp_log_return(F.zeroifnull(f"move_{lag}"))
        for lag in range(_LAGS)
    }


def _clamp_log_return(log_return: Column) -> Column:
    return clamp(log_return, -_MAX_LOG_RETURN, _MAX_LOG_RETURN)
