"""Read and write relational database tables over JDBC.

Reads are split into balanced range partitions, using row counts that the database computes with
the read's filter applied.

Executors write to a staging table in parallel. A single transaction then claims the next version in
``<table>_writes`` and copies the rows into the target table. Readers never see a partial write, and
a table can be overwritten with data derived from itself.

Connection options and table and column name mappings are passed in a ``Database``, or set in the
session config under ``spark.wanderscore.jdbc.`` and ``spark.wanderscore.names.``.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.errors import ConcurrentWriteError
from wanderscore.sources.conditions import (
    Bound,
    Condition,
    Month,
    compare,
    is_null,
    sql_literal,
)
from wanderscore.sources.scratch import Workspace
from wanderscore.sources.table import Table

SETTINGS_PREFIX = "spark.wanderscore.jdbc."
NAMES_PREFIX = "spark.wanderscore.names."

_DEFAULT_OPTIONS = {
    "numPartitions": "4",
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_STAGING_ATTEMPTS = 3

# Each pass of the partition boundary search splits oversized buckets into _SEARCH_STEPS parts.
_SEARCH_PASSES = 3
_SEARCH_STEPS = 16

# SQLSTATE class for integrity constraint violations, including duplicate primary keys.
_CONSTRAINT_VIOLATION = "23"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with settings that override the session config.

    ``options`` are Spark's JDBC options (``user``, ``password``, ``numPartitions``, ...). ``names``
    maps a logical ``<table>`` or ``<table>.<column>`` to its physical name in the database.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return self.url


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new, empty in-memory Derby database. Requires local mode."""
    master = spark.sparkContext.master
    if master.partition("[")[0] != "local":
        raise ValueError(
            f"executors of {master} cannot share an embedded database; pass a URL"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def _extract_prefixed_settings(
    prefix: str, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings whose keys start with ``prefix``, with the prefix removed."""
    entries = settings.items()
    return {
        key.removeprefix(prefix): value
        for key, value in entries
        if key.startswith(prefix)
    }


class _TableState(NamedTuple):
    """Table state for optimistic concurrency control. The row count detects external writers."""

    version: int
    n_rows: int | None = None


class DatabaseTable(Table):
    """A JDBC table, read in parallel by range partitions on a numeric or timestamp column."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database | str,
        name: str,
        split_by: str | None = None,
    ):
        if isinstance(database, str):
            database = Database(database)
        conf = spark.conf.getAll
        name_mapping = {
            **_extract_prefixed_settings(NAMES_PREFIX, conf),
            **database.names,
        }
        self.name = name_mapping.get(name, name)
        self._stored_names = _extract_prefixed_settings(f"{name}.", name_mapping)
        self._writes = f"{self.name}_writes"
        self._spark = spark
        self._url = database.url
        self._split_by = split_by
        self._last_read: _TableState | None = None
        self._options = {
            **_DEFAULT_OPTIONS,
            **_extract_prefixed_settings(SETTINGS_PREFIX, conf),
            **database.options,
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)

    def exists(self) -> bool:
        return self._table_exists(self.name)

    def has(self, label: str) -> bool:
        if not self._table_exists(self._writes):
            return False
        commit_log_df = self._load(self._writes).toDF("version", "label")
        return not commit_log_df.where(F.col("label") == label).isEmpty()

    def read(self) -> DataFrame:
        self._last_read = _TableState(self._version(), *self._select(["COUNT(*)"]))
        return self.scan()

    def read_back(self, label: str, where: Condition) -> DataFrame:
        return self.scan(where)

    def probe(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, without scanning or counting rows."""
        return self._fetch(None, None).limit(0)

    def scan(self, where: Condition | None = None) -> DataFrame:
        """Read the rows matching ``where``, balanced across JDBC partitions.

        Downstream numeric and timestamp filters are also pushed down. String filters are not, as
        the database collation may ignore case or trailing spaces and codes must match exactly.
        """
        return self._fetch(where, self._ranges(where))

    def scan_greatest(self, column: str, where: Condition | None = None) -> DataFrame:
        """Read the rows with the maximum ``column`` value, computed in SQL. Nulls rank lowest.

        ``where`` must not compare strings, because the database has to evaluate it exactly.
        """
        (max_value,) = self._select([f"MAX({self._quoted(column)})"], where)
        is_max = (
            is_null(column) if max_value is None else compare(column, ">=", max_value)
        )
        return self._fetch(is_max if where is None else where & is_max, None)

    def count_by_month(self, column: str) -> dict[Month | None, int]:
        """Count rows per calendar month of a timestamp column, aggregating in the database."""
        quoted_col = self._quoted(column)
        year = f"{{fn YEAR({quoted_col})}}"
        month = f"{{fn MONTH({quoted_col})}}"
        counts_df = self._load(
            f"(SELECT {year} AS in_year, {month} AS in_month, COUNT(*) AS n_rows"
            f" FROM {self.name} GROUP BY {year}, {month}) answer"
        )
        return {
            None if y is None else (int(y), int(m)): n
            for y, m, n in counts_df.collect()
        }

    def _fetch(
        self, where: Condition | None, predicates: list[str] | None
    ) -> DataFrame:
        """Read rows with logical column names. A no-op concat blocks string filter pushdown."""
        logical_names = {
            physical: logical for logical, physical in self._stored_names.items()
        }
        df = self._load(self.name, predicates).withColumnsRenamed(logical_names)
        string_cols = {
            name: F.concat(name, F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        if where is None:
            return df.withColumns(string_cols)
        return df.where(where.loose).withColumns(string_cols).where(where.exact)

    def _write(self, df: DataFrame, label: str | None, append: bool) -> int:
        df = df.withColumnsRenamed(self._stored_names)
        if not self.exists():
            self._save(df.limit(0), self.name)
        if not self._table_exists(self._writes):
            columns_ddl = "write_version BIGINT PRIMARY KEY, write_label VARCHAR(100)"
            self._execute(f"CREATE TABLE {self._writes} ({columns_ddl})")
        base_state = (
            self._last_read
            if self._last_read and not append
            else _TableState(self._version())
        )
        # A concurrent run may have committed this label just before the version was read.
        if label and self.has(label):
            raise ConcurrentWriteError(self.name)

        # If an executor is lost just after a task commits, the retried task writes duplicates.
        # Validate the staging table's row count and restage on a mismatch.
        with Workspace() as workspace:
            df = workspace.materialize(df)
            n_rows = df.count()
            for _ in range(_STAGING_ATTEMPTS):
                with self._staged(df) as staging_table:
                    if self._select(["COUNT(*)"], table=staging_table)[0] == n_rows:
                        self._move_in(
                            staging_table, df.columns, base_state, label, append
                        )
                        return n_rows
        raise RuntimeError(f"could not stage exactly {n_rows} rows for {self.name}")

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name, and drop it on exit."""
        staging_table = f"{self.name}_{uuid4().hex[:12]}"
        try:
            self._save(df, staging_table)
            yield staging_table
        finally:
            if self._table_exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _move_in(
        self,
        staging_table: str,
        columns: list[str],
        base_state: _TableState,
        label: str | None,
        append: bool,
    ) -> None:
        columns_sql = ", ".join(map(self._dialect.quoteIdentifier, columns))
        with self._transaction() as statement:
            self._claim(statement, base_state.version + 1, label)
            if not append:
                n_deleted = statement.executeLargeUpdate(f"DELETE FROM {self.name}")
                if base_state.n_rows not in (None, n_deleted):
                    raise ConcurrentWriteError(self.name)
            statement.execute(
                f"INSERT INTO {self.name} ({columns_sql}) SELECT {columns_sql} FROM {staging_table}"
            )
        if not append:
            self._last_read = None

    def _claim(self, statement: JavaObject, version: int, label: str | None) -> None:
        try:
            statement.execute(
                f"INSERT INTO {self._writes} VALUES ({version}, '{label or ''}')"
            )
        except Py4JJavaError as error:
            if str(error.java_exception.getSQLState()).startswith(
                _CONSTRAINT_VIOLATION
            ):
                raise ConcurrentWriteError(self.name) from None
            raise

    def _version(self) -> int:
        if not self._table_exists(self._writes):
            return 0
        return self._select(["MAX(write_version)"], table=self._writes)[0] or 0

    def _ranges(self, where: Condition | None) -> list[str] | None:
        """Build disjoint partition predicates covering all rows, including nulls and new values."""
        n_partitions = int(self._options["numPartitions"])
        if self._split_by is None or n_partitions == 1:
            return None
        column = self._quoted(self._split_by)
        bounds = list(map(sql_literal, self._even_cuts(column, where, n_partitions)))
        if not bounds:
            return None
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]

    def _even_cuts(
        self, column: str, where: Condition | None, n_partitions: int
    ) -> list[Bound]:
        """Find balanced partition boundaries for the matching rows, using database row counts."""
        n_rows, low, high = self._select(
            ["COUNT(*)", f"MIN({column})", f"MAX({column})"], where
        )
        if low == high:
            return []
        target_ranks = [n_rows * i / n_partitions for i in range(1, n_partitions)]
        cumulative_counts = {low: 0, high: n_rows}
        for _ in range(_SEARCH_PASSES):
            bounds, counts = zip(*sorted(cumulative_counts.items()))
            bucket_ends = {bisect(counts, rank) for rank in target_ranks}
            candidates = [
                bounds[end - 1]
                + (bounds[end] - bounds[end - 1]) * step // _SEARCH_STEPS
                for end in bucket_ends
                if counts[end] - counts[end - 1] > n_rows / n_partitions / 3
                for step in range(1, _SEARCH_STEPS)
            ]
            if not (candidates := sorted(set(candidates) - cumulative_counts.keys())):
                break
            predicates = (f"{column} >= {sql_literal(bound)}" for bound in candidates)
            count_exprs = [
                f"COUNT(CASE WHEN {predicate} THEN 1 END)" for predicate in predicates
            ]
            counts_at_or_above = self._select(count_exprs, where)
            cumulative_counts |= {
                bound: n_rows - count
                for bound, count in zip(candidates, counts_at_or_above)
            }
        nearest_bounds = {
            min(
                cumulative_counts,
                key=lambda bound: abs(cumulative_counts[bound] - rank),
            )
            for rank in target_ranks
        }
        return sorted(nearest_bounds - {low})

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(self._stored_names.get(column, column))

    def _table_exists(self, table: str) -> bool:
        try:
            self._execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if not self._dialect.isObjectNotFoundException(error.java_exception):
                raise
            return False
        return True

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    def _save(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self._url, table, properties=self._options)

    def _select(
        self,
        aggregates: list[str],
        where: Condition | None = None,
        table: str | None = None,
    ) -> tuple:
        """Compute aggregates in the database over ``table``, which defaults to this table."""
        columns_sql = ", ".join(
            f"{expr} AS value_{i}" for i, expr in enumerate(aggregates)
        )
        query = f"SELECT {columns_sql} FROM {table or self.name}"
        if where is not None:
            query += " WHERE " + re.sub(
                r"\{(\w+)\}", lambda match: self._quoted(match[1]), where.sql
            )
        return self._load(f"({query}) answer").first()

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
