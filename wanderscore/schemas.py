"""Schemas of the jobs' input and output tables. All timestamps are naive local time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wanderscore.errors import MissingColumnsError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. Parallel JDBC reads are range-partitioned on ``split_by``."""

    name: str
    schema: StructType
    split_by: str

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema, raising if any column is missing."""
        actual_types = {field.name: field.dataType for field in df.schema}
        missing_cols = [name for name in self.schema.names if name not in actual_types]
        if missing_cols:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing_cols)}"
            )
        expected_types = [(field.name, field.dataType) for field in self.schema]
        if list(actual_types.items()) == expected_types:
            return df
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype.simpleString()}) AS {name}"
                for name, dtype in expected_types
            )
        )


@dataclass(frozen=True)
class HistorySpec(TableSpec):
    """A history table to which each job run appends one snapshot."""

    id_prefix: str

    @property
    def id_column(self) -> str:
        return self.schema.names[0]


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# Monthly station measures: temperatures in °C, day counts, rain and snow in mm, wind in m/s.
TEMPERATURES = (
    "average_max_temp",
    "average_min_temp",
    "average_monthly_temp",
    "max_temp_month",
    "min_temp_month",
)
MEASURES = (
    *TEMPERATURES,
    "cooling_degree_days",
    "heating_degree_days",
    "days_max_temp_over21",
    "days_max_temp_over32",
    "days_max_temp_under00",
    "days_max_temp_under_minus17",
    "days_min_temp_under00",
    "days_precipitation_over00",
    "days_precipitation_over12",
    "days_precipitation_over25",
    "highest_daily_precipitation",
    "total_monthly_precipitation",
    "days_snow_depth_over25",
    "days_snow_fall_over25",
    "highest_daily_snow_depth",
    "highest_daily_snow_fall",
    "total_monthly_snowfall",
    "average_wind_speed",
)

# The bank delivers these numbers as strings with thousands separators.
RATE_STRING_COLUMNS = (
    "transfer_buying",
    "transfer_selling",
    "basic_rate",
    "book_rate",
    "year_rate",
    "ten_days_rate",
    "kor_basic_rate",
    "kor_book_rate",
)

RAW_CLIMATE = TableSpec(
    "raw_climate",
    _columns(
        station_id=TEXT,
        country=TEXT,
        state=TEXT,
        measure_date=TIME,
        **dict.fromkeys(MEASURES, DOUBLE),
        write_date=TIME,
    ),
    split_by="measure_date",
)

RAW_FLIGHT_QUOTES = TableSpec(
    "raw_flight_quotes",
    _columns(
        quote_id=LONG,
        api_call_id=TEXT,
        write_date=TIME,
        query_origin_place=TEXT,
        query_destination_place=TEXT,
        quote_first_departure_date=TIME,
        min_price=DOUBLE,
    ),
    split_by="quote_id",
)

RAW_EXCHANGE = TableSpec(
    "raw_exchange",
    _columns(
        raw_exchange_id=TEXT,
        result_code=INT,
        currency_unit=TEXT,
        currency_name=TEXT,
        **dict.fromkeys(RATE_STRING_COLUMNS, TEXT),
        write_date=TIME,
        rate_date=TIME,
    ),
    split_by="rate_date",
)

RAW_SEOUL_WEATHER = TableSpec(
    "raw_seoul_weather",
    _columns(
        raw_weather_seoul_id=TEXT,
        temperature=DOUBLE,
        temperature_max=DOUBLE,
        sky_code=INT,
        waterfall_code=INT,
        waterfall_kor=TEXT,
        waterfall_eng=TEXT,
        waterfall_prob=DOUBLE,
        wind_speed=INT,
        wind_direction=INT,
        wind_direction_kor=TEXT,
        wind_direction_eng=TEXT,
        humidity=DOUBLE,
        write_date=TIME,
        forcast_date=TIME,
    ),
    split_by="write_date",
)

PLACE_STATIC = TableSpec(
    "place_static",
    _columns(
        place_id=TEXT,
        country_code=TEXT,
        country_name=TEXT,
        state_code=TEXT,
        state_name=TEXT,
        airport1=TEXT,
        currency_unit=TEXT,
        currency_name=TEXT,
        title_kor=TEXT,
        title_eng=TEXT,
        subtitle=TEXT,
        created=TIME,
    ),
    split_by="created",
)

EXCHANGE_HISTORY = HistorySpec(
    "exchange_history",
    _columns(
        exchange_id=TEXT,
        currency_unit=TEXT,
        currency_name=TEXT,
        score=DOUBLE,
        today_rate=DOUBLE,
        week_ago_rate=DOUBLE,
        month_ago_rate=DOUBLE,
        rate_title=TEXT,
        rate_description=TEXT,
        created=TIME,
        date_to_show=TIME,
    ),
    split_by="created",
    id_prefix="exchange",
)

FLIGHT_PRICE_HISTORY = HistorySpec(
    "flight_price_history",
    _columns(
        flight_price_id=TEXT,
        airport_id=TEXT,
        flight_today_minimum=LONG,
        flight_today_average=LONG,
        flight_price_title=TEXT,
        flight_price_description=TEXT,
        score=LONG,
        created=TIME,
        date_to_show=TIME,
    ),
    split_by="created",
    id_prefix="flightPrice",
)

WEATHER_HISTORY = HistorySpec(
    "weather_history",
    _columns(
        weather_id=TEXT,
        country=TEXT,
        state=TEXT,
        target_month=INT,
        score=LONG,
        reason_bad=TEXT,
        compare_temp_seoul=TEXT,
        rain_days=LONG,
        place_average=LONG,
        seoul_today=DOUBLE,
        low_temp_penalty=DOUBLE,
        high_temp_penalty=DOUBLE,
        snow_penalty=DOUBLE,
        rain_penalty=DOUBLE,
        title=TEXT,
        description=TEXT,
        created=TIME,
        date_to_show=TIME,
    ),
    # Avoid skew: a refresh gives all rows the same ``created``, and most reads cover one month.
    split_by="place_average",
    id_prefix="weather",
)

PLACE_SCORE_HISTORY = HistorySpec(
    "place_score_history",
    _columns(
        place_main_desc_id=TEXT,
        place_id=TEXT,
        score=LONG,
        created=TIME,
        date_to_show=TIME,
    ),
    split_by="created",
    id_prefix="placeMainDesc",
)
