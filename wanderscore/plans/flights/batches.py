"""Select the latest collector batch, summarise batch sizes, and compare consecutive batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import truncate_to_day, timestamp_literal
from wanderscore.operators.joins import attach_scalar, lookup_join
from wanderscore.operators.latest import get_latest_row
from wanderscore.operators.numbering import number_rows
from wanderscore.plans.flights.quotes import (
    OFFER,
    ROUTE,
    COLUMN_ALIASES,
    filter_usable_quotes,
)
from wanderscore.rules import FLIGHT_RULES, FlightRules
from wanderscore.schemas import RAW_FLIGHT_QUOTES
from wanderscore.sources.conditions import text_equals
from wanderscore.sources.locations import read_max_candidates, read_table
from wanderscore.sources.scratch import materialize

# Batch IDs are not chronological, so the ID is only a tiebreaker.
BATCH_ORDER = ("last_write", "api_call_id")


def get_latest_batch(quotes: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return all quotes in the latest batch, with its last write time as ``last_write``.

    ``among`` restricts the candidate batches and must include their ``last_write``. The selected
    batch ID is collected first so that the scan can skip the other batches.
    """
    if among is None:
        among = quotes.withColumnRenamed("write_date", "last_write")
    return _load_latest_batch_quotes(
        among, lambda batch_id: quotes.where(F.col("api_call_id") == batch_id)
    )


def read_latest_batch(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest batch from a source, as defined by ``get_latest_batch``.

    For a database source, batch selection is pushed down and only that batch is read, in parallel
    across all connections.
    """

    def read_batch(batch_id: str) -> DataFrame:
        quotes = read_table(
            spark, source, RAW_FLIGHT_QUOTES, text_equals("api_call_id", batch_id)
        )
        return quotes.withColumnsRenamed(COLUMN_ALIASES)

    last_writes = read_max_candidates(spark, source, RAW_FLIGHT_QUOTES, "write_date")
    return _load_latest_batch_quotes(
        last_writes.withColumnRenamed("write_date", "last_write"), read_batch
    )


def _load_latest_batch_quotes(
    batches: DataFrame, load_quotes: Callable[[str], DataFrame]
) -> DataFrame:
    dated_batches = batches.select(*BATCH_ORDER).where(F.col("last_write").isNotNull())
    latest = get_latest_row(dated_batches, BATCH_ORDER).first()
    if latest is None or latest.api_call_id is None:
        return load_quotes("").limit(0).withColumn("last_write", F.col("write_date"))
    return load_quotes(latest.api_call_id).withColumn(
        "last_write", timestamp_literal(latest.last_write)
    )


def compute_batch_totals(quotes: DataFrame) -> DataFrame:
    """Compute ``n_quotes`` and ``last_write`` for each batch."""
    return (
        quotes.where(F.col("api_call_id").isNotNull())
        .groupBy("api_call_id")
        .agg(F.count("*").alias("n_quotes"), F.max("write_date").alias("last_write"))
    )


def with_publishable(totals: DataFrame, rules: FlightRules = FLIGHT_RULES) -> DataFrame:
    """Add ``publishable``: whether a batch has a write time and meets the minimum batch size."""
    meets_min_size = F.col("n_quotes") >= rules.min_batch_size
    return totals.withColumn(
        "publishable", meets_min_size & F.col("last_write").isNotNull()
    )


def summarise_batches(
    quotes: DataFrame, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Summarise each batch's size and time range, and flag if it is the latest or large enough."""
    write_date = F.col("write_date")
    batches = materialize(
        quotes.groupBy("api_call_id", F.to_date(write_date))
        .agg(
            F.count("*").alias("n_quotes"),
            F.min(write_date).alias("first_write"),
            F.max(write_date).alias("last_write"),
            F.count_if(write_date > truncate_to_day(write_date)).alias(
                "n_after_midnight"
            ),
        )
        .groupBy("api_call_id")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            (F.sum("n_quotes") >= rules.min_batch_size).alias("enough"),
            F.min("first_write").alias("first_write"),
            F.max("last_write").alias("last_write"),
            F.zeroifnull(F.max_by("n_after_midnight", "last_write")).alias(
                "n_latest_day"
            ),
        )
    )
    latest = get_latest_row(batches.where(F.col("last_write").isNotNull()), BATCH_ORDER)
    batches_with_id = batches.where(F.col("api_call_id").isNotNull())
    return (
        attach_scalar(
            batches_with_id, latest.select(F.col("api_call_id").alias("latest_id"))
        )
        .withColumn("is_latest", F.col("api_call_id").eqNullSafe(F.col("latest_id")))
        .drop("latest_id")
    )


def count_batch_changes(
    quotes: DataFrame, rules: FlightRules = FLIGHT_RULES
) -> DataFrame:
    """Count offers added, removed or repriced since the previous batch, per batch and route."""
    usable_quotes = filter_usable_quotes(quotes)
    eligible_batches = compute_batch_totals(usable_quotes).where(
        F.col("n_quotes") >= rules.min_batch_size
    )
    numbered_batches = number_rows(eligible_batches, BATCH_ORDER, "number").select(
        "api_call_id", "number"
    )
    previous_batches = numbered_batches.select(
        F.col("api_call_id").alias("previous_call_id"),
        (F.col("number") + 1).alias("number"),
    )

    # Each price is compared twice: as "now" in its own batch and as "before" in the next batch.
    prices = usable_quotes.groupBy("api_call_id", *OFFER).agg(
        F.min("min_price").alias("price")
    )
    batch_offset = F.col("step")
    current_price = F.col("now")
    previous_price = F.col("before")
    change_conditions = {
        "n_new": previous_price.isNull(),
        "n_gone": current_price.isNull(),
        "n_cheaper": current_price < previous_price,
        "n_dearer": current_price > previous_price,
        "n_same": current_price == previous_price,
    }
    changes = (
        lookup_join(prices, numbered_batches, ["api_call_id"], "inner")
        .withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy((F.col("number") + batch_offset).alias("number"), *OFFER)
        .agg(
            F.min(F.when(batch_offset == 0, F.col("price"))).alias("now"),
            F.min(F.when(batch_offset == 1, F.col("price"))).alias("before"),
        )
        .groupBy("number", *ROUTE)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    changes_with_ids = lookup_join(
        changes, numbered_batches.join(previous_batches, "number"), ["number"], "inner"
    )
    return changes_with_ids.select(
        "api_call_id", *ROUTE, "previous_call_id", *change_conditions
    )
