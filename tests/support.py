"""Test helpers for building small input tables and comparing results."""

import importlib
import importlib.util
import itertools
import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wanderscore.sources.database import DatabaseTable
from wanderscore.sources.filesystem import FileSystem


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling omitted columns with nulls."""
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_input_file(folder: str, spec, rows: list[dict] | pa.Table) -> Path:
    """Add one Parquet file to a table in ``folder``."""
    file = Path(folder, f"{spec.name}.parquet", f"{uuid4().hex}.parquet")
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(spec.schema, rows),
        file,
    )
    return file


def delivered(folder: str, spec) -> pa.Table:
    """Read a table's input Parquet files in ``folder`` into an Arrow table."""
    return pq.read_table(Path(folder, f"{spec.name}.parquet"))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    rows = list(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query in its sibling ``sql`` module, if any."""
    module_name = f"{query.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_close, actual_row.values(), expected_row.values())
        ), f"{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    non_float_key = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def stop_before_commit(table: str, after: int = 0):
    """Fail a folder table write after its files are written but before it commits.

    The first ``after`` writes to the table succeed. The block is expected to raise.
    """
    original_publish = FileSystem.publish_text
    commit_counter = itertools.count()

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> None:
        if f"/{table}/" in path and next(commit_counter) >= after:
            raise SimulatedFailure("stopped on purpose")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(FileSystem, "publish_text", publish_or_fail)
        yield


@contextmanager
def database_queries():
    """Capture the SQL queries that the library pushes down to the database within the block."""
    original_load, queries = DatabaseTable._load, []

    def capture_and_load(table: DatabaseTable, relation: str, *ranges):
        if relation.startswith("(SELECT"):
            queries.append(relation)
        return original_load(table, relation, *ranges)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DatabaseTable, "_load", capture_and_load)
        yield queries


@contextmanager
def rows_moved(spark):
    """Count rows ``read`` and ``shuffled`` by this thread's jobs; counts are populated on exit."""
    spark_context = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    spark_context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long sessions evict skipped stages early. They processed no rows, so they are safe to ignore.
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = spark_context._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


@contextmanager
def plans_run(spark):
    """Capture the physical plan of each query run in the block; the list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    start_id = get_next_execution_id()
    yield plans
    for execution in map(
        status_store.execution, range(start_id, get_next_execution_id())
    ):
        plans.append(
            execution.get().physicalPlanDescription() if execution.isDefined() else ""
        )


@contextmanager
def rows_broadcast(spark):
    """Capture the row count of each table broadcast in the block, to three significant digits.

    The list is populated on exit.
    """
    row_counts = []
    with plans_run(spark) as plans:
        yield row_counts
    for plan in plans:
        row_counts.extend(
            map(float, re.findall(r"BroadcastQueryStage.*rowCount=([\d.E+]+)", plan))
        )


def corrupt_files(folder: str | Path, pattern: str) -> None:
    """Corrupt the matching files so that any attempt to read them fails."""
    files = list(Path(folder).glob(pattern))
    assert files
    for file in files:
        file.write_text("ruined")


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its physical plan after adaptive query execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()
