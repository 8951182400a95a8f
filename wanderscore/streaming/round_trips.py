"""Incremental publishing of round-trip fares while a collector batch is still arriving."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.functions.dates import timestamp_literal
from wanderscore.operators.latest import get_latest_row
from wanderscore.plans.flights.batches import (
    BATCH_ORDER,
    get_latest_batch,
    with_publishable,
)
from wanderscore.plans.flights.round_trips import (
    preaggregate_quotes,
    compute_preaggregated_fares,
)
from wanderscore.rules import FLIGHT_RULES, FlightRules
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.keyed import KeyedTable, hash_partition
from wanderscore.sources.scratch import Workspace

# Large enough that nearly every collector batch hashes to its own partition.
_NUM_BUCKETS = 4096


class RoundTripFareStore:
    """Stores fares from the latest batch with enough quotes; smaller batches never replace them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: datetime,
        rules: FlightRules = FLIGHT_RULES,
    ):
        self._clock = clock
        self._rules = rules
        self._bundles = FolderTable(
            spark, f"{folder}/fare_board_quotes", ["shelf"], max_commits=16
        )
        self._batches = KeyedTable(
            spark, f"{folder}/fare_board_batches", ["api_call_id"]
        )
        self.published = FolderTable(spark, f"{folder}/fare_board")

    def update(self, quotes: DataFrame, label: str) -> None:
        """Pre-aggregate new quotes and republish, reading only the latest publishable batch."""
        with Workspace() as workspace:
            preaggregated_df = workspace.materialize(preaggregate_quotes(quotes))
            self._bundles.append(_with_bucket(preaggregated_df), label)
            batch_stats = preaggregated_df.groupBy("api_call_id").agg(
                F.sum("n_quotes").alias("n_quotes"),
                F.max("write_date").alias("last_write"),
            )
            self._batches.accumulate(
                batch_stats, {"n_quotes": F.sum, "last_write": F.max}, label
            )

        candidates = with_publishable(self._batches.read(), self._rules).where(
            "publishable"
        )
        latest_batch = get_latest_row(candidates, BATCH_ORDER)
        batch_quotes = get_latest_batch(
            self._bundles.read_partitions_of(_with_bucket(latest_batch)),
            among=latest_batch,
        )
        self.published.replace(
            compute_preaggregated_fares(
                batch_quotes, timestamp_literal(self._clock), self._rules
            ),
            label,
        )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", hash_partition("api_call_id", _NUM_BUCKETS))
