"""Ingestion of the exchange-rate files produced by the collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.numbers import parse_number
from wanderscore.schemas import RATE_STRING_COLUMNS, RAW_EXCHANGE
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.formats import (
    JSON_LINES,
    CORRUPT_RECORD_COLUMN,
    with_corrupt_record_column,
)
from wanderscore.sources.screened import ValidatedTable
from wanderscore.sources.streams import run_stream, stream_files


def feed_status() -> Column:
    """Return a row's validation status: ``ok`` or the first applicable rejection reason."""
    return (
        F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "unreadable")
        .when(~F.col("result_code").eqNullSafe(1), "failed_call")
        .when(F.col("currency_unit").isNull(), "no_unit")
        .when(F.col("rate_date").isNull(), "no_date")
        .when(parse_number(F.col("basic_rate")) > 0, "ok")
        .otherwise("bad_rate")
    )


def parse_rate_columns(df: DataFrame) -> DataFrame:
    """Parse all rate columns from strings to numbers."""
    return df.withColumns(
        {name: parse_number(F.col(name)) for name in RATE_STRING_COLUMNS}
    )


class RateFeed:
    """Loads valid rates into a typed table and quarantines invalid rows with their raw values."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self.rates = ValidatedTable(
            spark, f"{output_dir}/exchange_rates", RAW_EXCHANGE.schema.names
        )
        self.quarantine = FolderTable(spark, f"{output_dir}/exchange_quarantine")

    def load(self, input_dir: str) -> None:
        """Incrementally load new JSON Lines files from ``input_dir``."""
        schema = with_corrupt_record_column(RAW_EXCHANGE.schema)
        stream_df = stream_files(self._spark, input_dir, schema, JSON_LINES)
        run_stream(
            stream_df.withColumn("status", feed_status()), self._store, self.rates.path
        )

    def loaded(self) -> DataFrame:
        """Return all valid and quarantined rows with their parsed rates and validation status."""
        columns = [
            "raw_exchange_id",
            "currency_unit",
            "currency_name",
            "rate_date",
            *RATE_STRING_COLUMNS,
        ]
        valid_df = self.rates.read().select(*columns, F.lit("ok").alias("status"))
        return valid_df.union(
            parse_rate_columns(self.quarantine.read()).select(*columns, "status")
        )

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        is_valid = F.col("status") == "ok"
        # Valid and invalid rows share one write, so parsed and raw values need separate columns.
        cols_to_parse = {
            name: F.when(is_valid, F.col(name)) for name in RATE_STRING_COLUMNS
        }
        raw_text_cols = {
            f"{name}_text": F.when(~is_valid, F.col(name))
            for name in RATE_STRING_COLUMNS
        }
        parsed_df = parse_rate_columns(
            batch_df.withColumns(cols_to_parse | raw_text_cols)
        )
        self.rates.append_where(parsed_df, is_valid, self._set_aside, batch_label)

    def _set_aside(self, rejected_df: DataFrame, batch_label: str) -> None:
        raw_df = rejected_df.withColumns(
            {name: F.col(f"{name}_text") for name in RATE_STRING_COLUMNS}
        )
        columns = [*RAW_EXCHANGE.schema.names, CORRUPT_RECORD_COLUMN, "status"]
        self.quarantine.append(raw_df.select(columns), batch_label)
