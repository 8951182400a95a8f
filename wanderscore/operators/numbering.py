"""Distributed row numbering that avoids a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import materialize

# ``monotonically_increasing_id`` puts the row index in these low bits and the partition ID above.
_ROW_INDEX_BITS = 33

_SAMPLES_PER_RANGE = 20


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number sorted by ``order``, restarting for each ``within`` group.

    The rows are range-partitioned, sorted and materialized. Each row number is the position in the
    partition plus the sizes of the preceding partitions, so a large group can span many tasks.
    Rows with a null in ``within`` belong to no group and get a null row number.

    This writes a scratch table; use the result inside ``freeing_scratch`` to clean it up.
    """
    ordered = rows.orderBy(*within, *order)
    with_ids = materialize(ordered.withColumn(name, F.monotonically_increasing_id()))

    partition_id = F.shiftright(name, _ROW_INDEX_BITS).cast("int")
    row_index = F.col(name) % 2**_ROW_INDEX_BITS
    numbered = with_ids.withColumn(
        name, _first_row_number(with_ids, partition_id) + row_index
    )
    if not within:
        return numbered

    starts = materialize(numbered.groupBy(*within).agg(F.min(name).alias("_start")))
    group_row_number = F.col(name) - F.col("_start") + 1
    return lookup_join(numbered, starts, within).select(
        *rows.columns, group_row_number.alias(name)
    )


def number_stored_rows(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number by ascending ``keys``, nulls first, without materializing.

    The keys are sampled to define one range per shuffle partition. Each row number is the position
    in the range plus the sizes of the preceding ranges. The keys are scanned twice up front, so
    ``rows`` must be deterministic, as a file-backed DataFrame is.
    """
    with_range_ids = rows.withColumn(name, _range_partition_id(rows.select(*keys)))
    row_index = (
        F.row_number().over(Window.partitionBy(name).orderBy(*keys)).cast("long") - 1
    )
    return with_range_ids.withColumn(
        name, _first_row_number(with_range_ids, F.col(name)) + row_index
    )


def _first_row_number(rows: DataFrame, partition_id: Column) -> Column:
    """Return 1 plus the row count of all preceding partitions. Partition IDs are 0-based."""
    sizes = dict(rows.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    return F.lit(list(accumulate(preceding_sizes, initial=1)))[partition_id]


def _range_partition_id(keys: DataFrame) -> Column:
    """Return each row's range partition ID, using binary search over sampled bounds.

    The ID is non-decreasing in key order for any bounds; they only affect partition balance.
    """
    n_ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*keys.columns)
    sample = keys.orderBy(F.rand(0)).limit(n_ranges * _SAMPLES_PER_RANGE)
    quantiles = F.filter(
        F.sort_array(F.collect_list(key)),
        lambda _, index: (index > 0) & (index % _SAMPLES_PER_RANGE == 0),
    )
    bounds = F.from_json(
        F.lit(sample.agg(F.to_json(quantiles)).first()[0]), ArrayType(keys.schema)
    )

    def advance(offset: Column, step: Column) -> Column:
        return F.when(F.get(bounds, offset + step - 1) <= key, offset + step).otherwise(
            offset
        )

    steps = [2**power for power in reversed(range(n_ranges.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
