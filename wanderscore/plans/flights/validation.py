"""Validate flight quotes and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wanderscore.sources.table import Table

logger = logging.getLogger(__name__)

_AIRPORT_CODE_PATTERN = r"\A[A-Z]{3,4}\z"


def validation_checks() -> dict[str, Column]:
    """Map each error code to its failure condition on a raw quote, in reporting order."""
    origin = F.col("query_origin_place")
    destination = F.col("query_destination_place")
    write_date = F.col("write_date")
    departure = F.col("quote_first_departure_date")
    price = F.col("min_price")
    return {
        "no_batch": F.col("api_call_id").isNull(),
        "no_write_date": write_date.isNull(),
        "bad_origin": origin.isNull() | ~origin.rlike(_AIRPORT_CODE_PATTERN),
        "bad_destination": destination.isNull()
        | ~destination.rlike(_AIRPORT_CODE_PATTERN),
        "same_airport": origin == destination,
        "no_departure": departure.isNull(),
        "departed": F.to_date(departure) < F.to_date(write_date),
        "bad_price": price.isNull() | (price <= 0),
    }


def with_validation_errors(raw_quotes: DataFrame) -> DataFrame:
    """Add a ``faults`` column of comma-separated error codes, empty for valid quotes."""
    errors = [F.when(check, name) for name, check in validation_checks().items()]
    return raw_quotes.withColumn("faults", F.concat_ws(",", *errors))


def write_clean_and_quarantined(
    raw_quotes: DataFrame, clean_table: Table, quarantine_table: Table
) -> dict[str, int]:
    """Write each quote unchanged to the clean or quarantine table and return counts per error."""
    validated = with_validation_errors(raw_quotes)
    is_valid = F.col("faults") == ""
    clean_table.replace(validated.where(is_valid).drop("faults"))

    observation = Observation()
    errors = F.split("faults", ",")
    error_counts = [
        F.count_if(F.array_contains(errors, name)).alias(name)
        for name in validation_checks()
    ]
    quarantine_table.replace(
        validated.where(~is_valid).observe(observation, *error_counts)
    )
    logger.info("faults found: %s", observation.get)
    return observation.get
