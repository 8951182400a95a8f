"""Streaming reads of input tables, with exactly-once processing of each micro-batch."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wanderscore.operators.rows import union_all
from wanderscore.schemas import TableSpec
from wanderscore.sources.delivered import LandingTable
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.folders import FolderTable
from wanderscore.sources.formats import JSON_LINES, PARQUET, FileFormat
from wanderscore.sources.scratch import freeing_scratch

# Caps the micro-batch size, which bounds the work lost when a query is interrupted.
BATCH_BYTES_SETTING = "spark.wanderscore.stream.maxBytesPerTrigger"
_DEFAULT_BATCH_BYTES = 256 * 2**30

# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_COMMIT_FIELDS = "version long, added array<string>, replaced boolean"


def stream_files(
    spark: SparkSession, path: str, schema: StructType, file_format: FileFormat
) -> DataFrame:
    """Read existing and new files at ``path`` as a stream with an explicit schema."""
    if FileSystem(spark, path).is_file(path):
        path = _to_glob_pattern(path)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    reader = file_format.reader(spark.readStream, schema)
    return reader.load(path, maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE)


def stream_tables(
    spark: SparkSession,
    folder: str,
    specs: Sequence[TableSpec],
    handler: Callable[..., object],
    table_path: str,
    trigger_interval: str | None = None,
    with_replacements: bool = False,
) -> None:
    """Like ``run_stream``, but call ``handler`` with each table's new rows, followed by the label.

    New rows come from landing files and from appends committed by jobs. Set ``with_replacements``
    to include rows from overwrites too, provided the handler can safely reprocess a row.
    """
    tables = [LandingTable(spark, folder, spec) for spec in specs]

    def dispatch_batch(batch_df: DataFrame, label: str) -> None:
        commits = []
        if any(table.has_commits() for table in tables):
            commits = batch_df.where("commit IS NOT NULL").select("commit.*").collect()

        def read_new_rows(table: LandingTable) -> DataFrame:
            landing_df = batch_df.where(F.col(table.name).isNotNull()).select(
                f"{table.name}.*"
            )
            table_commits = [commit for commit in commits if commit.table == table.name]
            folders = _new_folders(table_commits, with_replacements)
            return (
                landing_df.unionByName(table.read_commits(folders))
                if folders
                else landing_df
            )

        handler(*map(read_new_rows, tables), label)

    streams = (
        read_stream(spark, table)
        for table in tables
        for read_stream in (_stream_landing_rows, _stream_commits)
    )
    run_stream(union_all(streams), dispatch_batch, table_path, trigger_interval)


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    table_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Run a streaming query that passes each micro-batch and its label to ``handler``.

    A batch replayed after a restart keeps its label, so writes using that label are idempotent.
    The checkpoint is stored in the target table's folder. Returns once all available files are
    processed, unless ``trigger_interval`` (such as ``'5 minutes'``) keeps the query polling.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with freeing_scratch():
            handler(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{table_path}/_stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    # If no files have arrived yet, process an empty batch so the output tables exist for readers.
    spark = stream_df.sparkSession
    if not FolderTable(spark, table_path).exists():
        handler(spark.read.schema(stream_df.schema).parquet(), "no-files-yet")


def _stream_landing_rows(spark: SparkSession, table: LandingTable) -> DataFrame:
    """Stream rows from landing files, each wrapped in a struct named after the table.

    The schema of existing files is validated first, since a missing column would be read as nulls.
    """
    path = table.delivery.path
    if FileSystem(spark, path).holds_data(path):
        table.spec.conform(spark.read.parquet(path))
    elif table.has_commits():
        path = _to_glob_pattern(path)
    stream_df = stream_files(spark, path, table.spec.schema, PARQUET)
    return stream_df.select(F.struct(*table.spec.schema.names).alias(table.name))


def _stream_commits(spark: SparkSession, table: LandingTable) -> DataFrame:
    """Stream one row per commit, as soon as its manifest is published."""
    schema = StructType.fromDDL(_COMMIT_FIELDS)
    manifests = stream_files(spark, table.manifest_path(), schema, JSON_LINES)
    return manifests.select(
        F.struct(F.lit(table.name).alias("table"), "*").alias("commit")
    )


def _new_folders(commits: list[Row], with_replacements: bool) -> list[str]:
    """Return the folders added by ``commits``. An included overwrite supersedes earlier commits."""
    folders = []
    for commit in sorted(commits, key=lambda commit: commit.version):
        if not commit.replaced:
            folders += commit.added
        elif with_replacements:
            folders = list(commit.added)
    return folders


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, since the file source rejects single files and missing folders."""
    folder, name = posixpath.split(path)
    return posixpath.join(folder, f"{{{name}}}")
