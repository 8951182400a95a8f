"""Shared helpers for published snapshots: ids, audit timestamps and ordering within a history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.functions.dates import truncate_to_day, run_stamp, timestamp_literal
from wanderscore.operators.numbering import number_rows, number_stored_rows
from wanderscore.schemas import HistorySpec
from wanderscore.sources.conditions import ends_with
from wanderscore.sources.scratch import freeing_scratch
from wanderscore.sources.table import Table


def extract_run_stamp(id_column: str) -> Column:
    """Extract the ``yyyyMMddHHmmss`` suffix of a snapshot id, which records its build time."""
    return F.right(id_column, F.lit(14))


def recency_order(id_column: str) -> list[Column | str]:
    """Return the sort keys that order snapshots chronologically.

    A weather refresh gives all rows the same ``created``, so the id's run timestamp breaks ties.
    """
    return ["created", extract_run_stamp(id_column), id_column]


def with_audit_columns(df: DataFrame, clock: datetime) -> DataFrame:
    """Set ``created`` to ``clock`` and ``date_to_show`` to the start of that day."""
    run_timestamp = timestamp_literal(clock)
    return df.withColumns(
        {"created": run_timestamp, "date_to_show": truncate_to_day(run_timestamp)}
    )


def with_sequence_ids(
    df: DataFrame,
    spec: HistorySpec,
    order_by: Sequence[str],
    clock: datetime,
    from_files: bool = False,
) -> DataFrame:
    """Add the id ``<prefix>_<number>_<timestamp>``, zero-padding the number to four digits.

    Set ``from_files`` when ``df`` is read directly from files to number it without a scratch table.
    """
    id_format = f"{spec.id_prefix}_%04d_{run_stamp(clock)}"
    add_row_numbers = number_stored_rows if from_files else number_rows
    numbered = add_row_numbers(df, order_by, spec.id_column)
    return numbered.withColumn(
        spec.id_column, F.format_string(id_format, spec.id_column)
    )


def as_snapshot(
    df: DataFrame, spec: HistorySpec, order_by: Sequence[str], clock: datetime
) -> DataFrame:
    """Conform a job's output to its history schema, with ids sequenced by ``order_by``."""
    required_columns = [
        name for name in df.columns if name in spec.schema.names or name in order_by
    ]
    with_ids = with_sequence_ids(df.select(required_columns), spec, order_by, clock)
    return with_audit_columns(with_ids, clock).select(spec.schema.names)


def publish_snapshot(
    history: Table, clock: datetime, build_snapshot: Callable[[], DataFrame]
) -> int:
    """Idempotently build and append the snapshot for ``clock``. Returns the number of rows added.

    The scratch tables of ``build_snapshot`` are released as soon as the snapshot is written.
    """
    if history.has(_run_label(clock)):
        return 0
    with freeing_scratch():
        return history.append(build_snapshot(), _run_label(clock))


def read_run_snapshot(history: Table, spec: HistorySpec, clock: datetime) -> DataFrame:
    """Read the rows published by the run at ``clock``, regardless of when they were last refreshed.

    A recent run has its own folder. Only that folder is scanned unless the history was rewritten.
    """
    return history.read_back(
        _run_label(clock), ends_with(spec.id_column, run_stamp(clock))
    )


def _run_label(clock: datetime) -> str:
    return f"run-{run_stamp(clock)}"
