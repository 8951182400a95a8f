"""Tests for the forecasting models: holdout accuracy, data leakage and model reloading."""

import math
from collections import defaultdict
from datetime import date, datetime
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    write_input_file,
    delivered,
    collect_records,
    run_sql,
    values,
)
from wanderscore.models import fares, queries, rain, rates
from wanderscore.models.linear import LinearModel
from wanderscore.plans.exchange.daily import get_daily_rates
from wanderscore.plans.exchange.sql import DAILY_CTE
from wanderscore.plans.flights.quotes import (
    compute_daily_prices,
    read_quotes,
    filter_usable_quotes,
)
from wanderscore.plans.flights.sql import QUOTES_CTE
from wanderscore.schemas import RAW_CLIMATE, RAW_EXCHANGE, RAW_FLIGHT_QUOTES
from wanderscore.sources.locations import read_table


def without(rows: list[dict], column: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def test_fare_model_beats_route_medians_and_can_be_reloaded(spark, medium_data, target):
    rows = collect_records(queries.fare_price_model(spark, medium_data, target=target))

    def compute_median_log_error(column: str) -> float:
        return median(abs(math.log(row[column] / row["min_price"])) for row in rows)

    assert compute_median_log_error("predicted_price") < 0.7 * compute_median_log_error(
        "baseline_price"
    )

    # Dropping the label from the holdout quotes must not change the predictions.
    holdout_df = filter_usable_quotes(read_quotes(spark, medium_data)).where(
        "write_day >= '2024-01-15'"
    )
    rescored_df = fares.FareModel.load(spark, f"{target}/fare_model").predict(
        holdout_df.drop("min_price")
    )
    expected = without(rows, "min_price")
    assert_same_rows(rescored_df.select(*expected[0]), expected)


def test_every_holdout_quote_has_baseline_and_positive_prediction(
    spark, awkward_data, source
):
    unseen_route_quote = {
        "quote_id": -1,
        "write_date": datetime(2024, 1, 15),
        "query_origin_place": "NEW",
        "query_destination_place": "FAR",
        "quote_first_departure_date": datetime(1990, 1, 1),
        "min_price": 5,
    }
    write_input_file(
        source, RAW_FLIGHT_QUOTES, delivered(awkward_data, RAW_FLIGHT_QUOTES)
    )
    write_input_file(source, RAW_FLIGHT_QUOTES, [unseen_route_quote])
    train_prices = defaultdict(list)
    holdout_routes = {}
    for quote in run_sql(source, f"{QUOTES_CTE} FROM usable"):
        route = quote["origin"], quote["destination"]
        if quote["write_day"] < date(2024, 1, 15):
            train_prices[route].append(quote["min_price"])
        else:
            holdout_routes[quote["quote_id"]] = route
    all_prices = [price for prices in train_prices.values() for price in prices]

    rows = collect_records(queries.fare_price_model(spark, source))
    assert sorted((row["quote_id"], row["baseline_price"]) for row in rows) == [
        (quote_id, median(train_prices.get(route, all_prices)))
        for quote_id, route in sorted(holdout_routes.items())
    ]
    assert all(0 < row["predicted_price"] < math.inf for row in rows)


def test_price_drop_model_separates_classes_without_leakage(spark, medium_data, target):
    predictions_df = queries.fare_buy_or_wait(spark, medium_data, target=target)
    positives, negatives = (
        np.array(values(predictions_df.where(f), "fall_probability"))
        for f in ("fell", "NOT fell")
    )
    assert (positives[:, None] > negatives).mean() > 0.7
    assert fares.compute_roc_auc(predictions_df) == pytest.approx(
        (positives[:, None] > negatives).mean(), abs=0.01
    )

    history_df = compute_daily_prices(
        read_quotes(spark, medium_data).where("write_date < '2024-01-23'")
    )
    rescored_df = fares.PriceDropModel.load(spark, f"{target}/fall_model").predict(
        history_df
    )
    assert_same_rows(
        rescored_df.where("write_day >= '2024-01-15'").drop("fell"),
        predictions_df.where("write_day < '2024-01-23'").drop("fell"),
    )


def test_every_holdout_offer_day_has_label_and_probability(spark, awkward_data):
    rows = collect_records(queries.fare_buy_or_wait(spark, awkward_data))
    expected_sql = f"""{QUOTES_CTE}
        SELECT origin, destination, departure, write_day, min(min_price) AS price,
            lead(price) OVER (PARTITION BY origin, destination, departure ORDER BY write_day)
                < price AS fell
        FROM usable GROUP BY 1, 2, 3, 4 QUALIFY write_day >= '2024-01-15'"""
    assert_same_rows(
        without(rows, "fall_probability"), run_sql(awkward_data, expected_sql)
    )
    assert all(0 <= row["fall_probability"] <= 1 for row in rows)


def test_rate_forecast_beats_naive_baseline_without_leakage(spark, medium_data, target):
    forecasts_df = queries.rate_forecast(spark, medium_data, target=target)
    rows = collect_records(forecasts_df.where("next_rate IS NOT NULL"))
    errors = {
        name: fmean(abs(row[column] / row["next_rate"] - 1) for row in rows)
        for name, column in {"forecast": "predicted_rate", "no_change": "rate"}.items()
    }
    assert errors["forecast"] < errors["no_change"]
    assert rates.errors(forecasts_df) == pytest.approx(errors)

    is_cutoff = F.col("rate_day") == "2024-01-10"
    daily_df = get_daily_rates(read_table(spark, medium_data, RAW_EXCHANGE))
    model = LinearModel.load(spark, f"{target}/rate_model")
    rescored_df = rates.forecast(model, daily_df.where("rate_day <= '2024-01-10'"))
    assert_same_rows(
        rescored_df.where(is_cutoff).drop("next_rate"),
        forecasts_df.where(is_cutoff).drop("next_rate"),
    )


def test_every_holdout_daily_rate_has_positive_forecast(spark, awkward_data):
    rows = collect_records(queries.rate_forecast(spark, awkward_data))
    expected_sql = f"""{DAILY_CTE}
        SELECT currency_unit, rate_day, rate,
            lead(rate) OVER (PARTITION BY currency_unit ORDER BY rate_day) AS next_rate
        FROM daily QUALIFY rate_day >= '2024-01-01'"""
    assert_same_rows(
        without(rows, "predicted_rate"), run_sql(awkward_data, expected_sql)
    )
    assert all(0 < row["predicted_rate"] < math.inf for row in rows)


def test_rain_model_beats_training_mean_without_day_count_columns(
    spark, medium_data, target
):
    predictions_df = queries.rain_days_model(spark, medium_data, target=target)
    raw_df = read_table(spark, medium_data, RAW_CLIMATE)
    errors = rain.compute_errors(
        predictions_df, raw_df.where("measure_date < '2023-01-01'")
    )
    pairs = values(
        predictions_df.na.drop(subset="observed_days"),
        "predicted_days",
        "observed_days",
    )
    assert errors["predicted_days"] == pytest.approx(
        fmean(abs(a - b) for a, b in pairs)
    )
    assert errors["predicted_days"] < 0.4 * errors["training_mean"]

    count_cols = [
        name for name in raw_df.columns if name.startswith("days_precipitation")
    ]
    masked_df = raw_df.withColumns(dict.fromkeys(count_cols, F.lit(0.0))).where(
        "measure_date >= '2023-01-01'"
    )
    rescored_df = rain.predict_rainy_days(
        LinearModel.load(spark, f"{target}/rain_model"), masked_df
    )
    assert_same_rows(
        rescored_df.drop("observed_days"), predictions_df.drop("observed_days")
    )


def test_every_holdout_precipitation_record_has_prediction_in_range(
    spark, awkward_data
):
    rows = collect_records(queries.rain_days_model(spark, awkward_data))
    expected_sql = """
        SELECT station_id, measure_date, total_monthly_precipitation,
            days_precipitation_over00 AS observed_days
        FROM raw_climate
        WHERE measure_date >= '2023-01-01' AND total_monthly_precipitation IS NOT NULL"""
    assert_same_rows(
        without(rows, "predicted_days"), run_sql(awkward_data, expected_sql)
    )
    assert all(0 <= row["predicted_days"] <= 31 for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        queries.fare_price_model,
        queries.fare_buy_or_wait,
        queries.rate_forecast,
        queries.rain_days_model,
    ],
)
def test_reused_model_predicts_without_training_data(spark, small_data, target, job):
    first_run_df = job(spark, small_data, target=target)
    rescored_df = job(
        spark, small_data, target=target, since=datetime(1900, 1, 1), reuse=True
    )
    assert not first_run_df.isEmpty()
    assert first_run_df.exceptAll(rescored_df).isEmpty()


def test_empty_training_set_yields_empty_or_neutral_predictions(spark, small_data):
    early_cutoff = {"since": datetime(1900, 1, 1)}
    assert queries.fare_price_model(spark, small_data, **early_cutoff).isEmpty()
    assert queries.rain_days_model(spark, small_data, **early_cutoff).isEmpty()
    predictions_df = queries.fare_buy_or_wait(spark, small_data, **early_cutoff)
    assert set(values(predictions_df, "fall_probability")) == {0.5}
    forecasts_df = queries.rate_forecast(spark, small_data, **early_cutoff)
    assert values(forecasts_df, "predicted_rate") == values(forecasts_df, "rate")
