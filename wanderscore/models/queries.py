"""Model training and scoring jobs.

Jobs that take ``since`` train only on data before that cutoff, predict on data from the cutoff
onward, and log evaluation metrics. Models are saved under ``target``; with ``reuse``, a job loads
its previously saved model instead of training a new one.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import timestamp_literal
from wanderscore.models import fares, rain, rates, regions
from wanderscore.models.linear import LinearModel
from wanderscore.plans.climate.normals import REGION
from wanderscore.plans.exchange.daily import get_daily_rates
from wanderscore.plans.flights.quotes import (
    compute_daily_prices,
    read_quotes,
    filter_usable_quotes,
)
from wanderscore.schemas import RAW_CLIMATE, RAW_EXCHANGE
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.locations import output_folder, read_table
from wanderscore.sources.scratch import materialize

logger = logging.getLogger(__name__)


def _store(predictions: DataFrame, model_path: str) -> DataFrame:
    table = FolderTable(predictions.sparkSession, f"{model_path}_predictions")
    table.replace(predictions)
    return table.read()


def fare_price_model(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    since: datetime = datetime(2024, 1, 15),
    reuse: bool = False,
) -> DataFrame:
    """Predict expected fares from route and dates, so that any flight can be priced."""
    quotes = filter_usable_quotes(read_quotes(spark, source))
    path = f"{output_folder(spark, target)}/fare_model"
    is_holdout = F.col("write_date") >= timestamp_literal(since)
    if not reuse:
        fares.FareModel.fit(quotes.where(~is_holdout)).save(spark, path)
    model = fares.FareModel.load(spark, path)

    holdout_quotes = quotes.where(is_holdout & F.lit(model.factor.trained))
    columns = ("quote_id", "min_price", "baseline_price", "predicted_price")
    predictions = _store(model.predict(holdout_quotes).select(*columns), path)
    logger.info(
        "median logarithmic fare errors: %s", fares.compute_price_errors(predictions)
    )
    return predictions


def fare_buy_or_wait(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    since: datetime = datetime(2024, 1, 15),
    reuse: bool = False,
) -> DataFrame:
    """Predict whether a fare will be lower at its next observation, to advise buying or waiting."""
    daily_prices = materialize(compute_daily_prices(read_quotes(spark, source)))
    path = f"{output_folder(spark, target)}/fall_model"
    is_holdout = F.col("write_day") >= timestamp_literal(since)
    if not reuse:
        fares.PriceDropModel.fit(daily_prices.where(~is_holdout)).save(spark, path)
    model = fares.PriceDropModel.load(spark, path)

    predictions = _store(model.predict(daily_prices).where(is_holdout), path)
    logger.info(
        "area under the curve for falling fares: %s", fares.compute_roc_auc(predictions)
    )
    return predictions


def rate_forecast(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    since: datetime = datetime(2024, 1, 1),
    reuse: bool = False,
) -> DataFrame:
    """Forecast each currency's next daily rate from its recent log returns."""
    daily_rates = materialize(get_daily_rates(read_table(spark, source, RAW_EXCHANGE)))
    path = f"{output_folder(spark, target)}/rate_model"
    is_holdout = F.col("rate_day") >= timestamp_literal(since)
    if not reuse:
        rates.fit(daily_rates.where(~is_holdout)).save(spark, path)
    model = LinearModel.load(spark, path)

    forecasts = _store(rates.forecast(model, daily_rates).where(is_holdout), path)
    logger.info("mean relative rate errors: %s", rates.errors(forecasts))
    return forecasts


def rain_days_model(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    since: datetime = datetime(2023, 1, 1),
    reuse: bool = False,
) -> DataFrame:
    """Estimate rainy days from precipitation; the weather job reports missing counts as 0."""
    raw_climate = read_table(spark, source, RAW_CLIMATE)
    path = f"{output_folder(spark, target)}/rain_model"
    is_holdout = F.col("measure_date") >= timestamp_literal(since)
    if not reuse:
        rain.fit(raw_climate.where(~is_holdout)).save(spark, path)
    model = LinearModel.load(spark, path)

    predictions = _store(
        rain.predict_rainy_days(
            model, raw_climate.where(is_holdout & F.lit(model.trained))
        ),
        path,
    )
    logger.info(
        "mean errors in rainy days: %s",
        rain.compute_errors(predictions, raw_climate.where(~is_holdout)),
    )
    return predictions


def climate_zones(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    seed: int = 0,
    reuse: bool = False,
) -> DataFrame:
    """Cluster regions into six climate zones, a finer grouping than the summer/normal split."""
    profiles = regions.build_region_profiles(read_table(spark, source, RAW_CLIMATE))
    path = f"{output_folder(spark, target)}/climate_zones"
    if not reuse:
        regions.ClimateZones.fit(profiles, seed=seed).save(spark, path)
    model = regions.ClimateZones.load(spark, path)
    return model.assign(profiles).select(*REGION, "annual_temp", "climate_zone")


def similar_climate_regions(spark: SparkSession, source: str) -> DataFrame:
    """Find up to five nearest neighbours for each region by monthly climate profile."""
    return regions.find_similar_regions(
        regions.build_region_profiles(read_table(spark, source, RAW_CLIMATE))
    )


def summer_profile_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest regions to add to the summer lists based on similarity to those already listed."""
    profiles = regions.build_region_profiles(read_table(spark, source, RAW_CLIMATE))
    return regions.suggest_summer_regions(profiles)
