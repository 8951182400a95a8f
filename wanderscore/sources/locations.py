"""Resolve tables by name and location.

A *location* is a folder, a JDBC URL or a ``Database``. In a folder, a table consists of the Parquet
landing files under ``<name>.parquet`` and the data that jobs have written to ``<name>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.schemas import TableSpec
from wanderscore.sources.conditions import Condition, Month
from wanderscore.sources.database import Database, DatabaseTable
from wanderscore.sources.delivered import IncrementalBatch, LandingTable
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.ledger import ReadCheckpoint
from wanderscore.sources.scratch import scratch_folder
from wanderscore.sources.table import Table

Location = str | Database

_INITIAL_COPY_LABEL = "first-copy"


def is_database(location: Location) -> bool:
    """Return whether a location is accessed over JDBC."""
    return str(location).startswith("jdbc:")


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return the ``target`` folder, or a new scratch folder if it is None."""
    if target is None:
        return scratch_folder(spark)
    if is_database(target):
        raise ValueError("this job writes files, so its target must be a folder")
    return str(target)


def has_table(spark: SparkSession, location: Location, spec: TableSpec) -> bool:
    """Return whether the table exists at ``location``."""
    return _resolve_table(spark, location, spec).exists()


def check_columns(spark: SparkSession, location: Location, spec: TableSpec) -> None:
    """Raise if a table is missing a declared column, without reading or counting its rows."""
    table = _resolve_table(spark, location, spec)
    spec.conform(table.probe() if is_database(location) else table.scan())


def read_table(
    spark: SparkSession,
    location: Location,
    spec: TableSpec,
    where: Condition | None = None,
) -> DataFrame:
    """Read a table and conform it to its declared schema. Raise if a column is missing.

    Unlike a filter applied afterwards, ``where`` also determines how JDBC reads are partitioned.
    """
    if is_database(location):
        check_columns(spark, location, spec)
    return spec.conform(_resolve_table(spark, location, spec).scan(where))


def read_max_candidates(
    spark: SparkSession,
    location: Location,
    spec: TableSpec,
    column: str,
    where: Condition | None = None,
) -> DataFrame:
    """Read at least the rows with the maximum ``column`` value among those matching ``where``.

    For a database, the maximum is pushed down and only those rows are returned.
    """
    if not is_database(location):
        return read_table(spark, location, spec, where)
    check_columns(spark, location, spec)
    return spec.conform(
        _resolve_table(spark, location, spec).scan_greatest(column, where)
    )


def read_incremental(
    spark: SparkSession, location: Location, spec: TableSpec, by: FolderTable
) -> IncrementalBatch:
    """Return the rows that table ``by`` has not yet processed and the checkpoint it should commit.

    Databases have no change tracking, so they always return a full snapshot.
    """
    if is_database(location):
        return IncrementalBatch(
            read_table(spark, location, spec), ReadCheckpoint(spec.name, None, 0), True
        )
    return _resolve_table(spark, location, spec).read_since(by.receipt(spec.name))


def audit_landing_files(
    spark: SparkSession, folder: str, spec: TableSpec, by: FolderTable | None = None
) -> DataFrame:
    """Classify each landing file as ``taken`` (processed), ``new``, ``changed`` or ``gone``.

    Files are compared with those processed by table ``by`` or, by default, with those superseded by
    the table's own overwrites. Unlike a regular job, this hashes every file instead of relying on
    size and modification time.
    """
    if is_database(folder):
        raise ValueError("only files can be audited, so the source must be a folder")
    table = _resolve_table(spark, folder, spec)
    checkpoint = (by or table).receipt(spec.name)
    return table.delivery.audit(checkpoint and checkpoint.files)


def count_by_month(
    spark: SparkSession, location: Location, spec: TableSpec, column: str
) -> dict[Month | None, int]:
    """Count rows per calendar month of ``column``. For a database, the count is pushed down."""
    if is_database(location):
        check_columns(spark, location, spec)
        return _resolve_table(spark, location, spec).count_by_month(column)
    counts = (
        read_table(spark, location, spec)
        .groupBy(F.year(column), F.month(column))
        .count()
    )
    return {
        None if year is None else (year, month): n
        for year, month, n in counts.collect()
    }


def open_table(
    spark: SparkSession,
    target: Location | None,
    spec: TableSpec,
    copy_of: Location | None = None,
) -> Table:
    """Open the table at ``target`` for writing, or a temporary table if there is no target.

    On first use, the table is seeded from ``copy_of``. Only missing rows are copied, so nothing is
    duplicated even if both locations refer to the same table. The source data is left unchanged.
    """
    location = target or scratch_folder(spark)
    table = _resolve_table(spark, location, spec)
    if copy_of is None or _spelling(spark, copy_of) == _spelling(spark, location):
        return table
    if not table.has(_INITIAL_COPY_LABEL) and has_table(spark, copy_of, spec):
        seed_df = read_table(spark, copy_of, spec)
        if table.exists():
            seed_df = seed_df.exceptAll(read_table(spark, location, spec))
        table.append(seed_df, _INITIAL_COPY_LABEL)
    return table


def cleaned_folder(folder: str) -> str:
    """Return the subfolder for cleaned input tables, which other jobs can use as a source."""
    return f"{folder}/cleaned"


def _spelling(spark: SparkSession, location: Location) -> str:
    location = str(location)
    return (
        location if is_database(location) else FileSystem(spark, location).uri(location)
    )


def _resolve_table(
    spark: SparkSession, location: Location, spec: TableSpec
) -> DatabaseTable | LandingTable:
    if is_database(location):
        return DatabaseTable(spark, location, spec.name, spec.split_by)
    return LandingTable(spark, str(location).rstrip("/"), spec)
