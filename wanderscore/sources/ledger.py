"""Track processed landing files in a ledger that Spark stores and joins to the file listing.

The ledger has one row per file: its ``name`` relative to the landing path, ``size``, ``modified``
time and ``content`` hash. Files are identified by content. Size and modification time only avoid
rehashing, so a file is hashed once on arrival and again whenever its metadata changes.

- A processed file that is touched, restored, renamed or copied with its folder is not reprocessed.
- A duplicate of a file that still exists is treated as new data.
- A processed file whose content changed is rejected, as its earlier rows cannot be retracted.

Only the paths of new and modified files are collected to the driver. Use ``audit``, which reads
every file, to detect changes that preserve both size and modification time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wanderscore.errors import ChangedFileError
from wanderscore.schemas import TableSpec
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.scratch import materialize

LEDGER_COLUMNS = "name string, size long, modified long, content long"

_FILE_IDENTITY_COLUMNS = ["name", "size", "modified"]
_FILE_FIELDS = ("file_path", "file_size", "file_modification_time")


class ReadCheckpoint(NamedTuple):
    """Read progress for a ``table``: the ledger of processed ``files`` and the ``version`` read."""

    table: str
    files: DataFrame | None
    version: int


class LandingFiles:
    """The Parquet file, or folder of files, where a table's source data lands."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.path = path
        self._spark = spark
        self._spec = spec
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def listing(self) -> DataFrame:
        """List each file's ``name``, ``size``, ``modified`` and ``uri`` without opening it."""
        df = self._spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        # Coalesce, or Spark would launch as many tasks as a full read of the files needs.
        return df.coalesce(self._spark.sparkContext.defaultParallelism).select(
            self._described()
        )

    def read_except(
        self, ledger: DataFrame | None
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the rows of unprocessed files (None if there are none) and the updated ledger."""
        if not self.exists():
            return None, ledger
        if ledger is None:
            if not self._files.holds_data(self.path):
                return None, None
            raw_df = self._spark.read.parquet(self.path)
            return self._spec.conform(raw_df), self._entries(raw_df)

        listing = self.listing()
        unmatched_uris = _collect_uris(
            listing.join(ledger, _FILE_IDENTITY_COLUMNS, "left_anti")
        )
        if not unmatched_uris:
            return None, ledger
        hashes_df = self._entries(self._scan(unmatched_uris)).unionByName(ledger)
        files_df = materialize(_reconcile(listing, hashes_df, ledger))
        if changed_uris := _collect_uris(files_df.where("status = 'changed'").limit(5)):
            raise ChangedFileError(list(map(unquote, changed_uris)))
        new_uris = _collect_uris(files_df.where("status = 'new'"))
        return (
            self._spec.conform(self._scan(new_uris)) if new_uris else None
        ), files_df.select(ledger.columns)

    def audit(self, ledger: DataFrame | None) -> DataFrame:
        """Return the ``name``, ``size`` and ``status`` of every file in storage or in ``ledger``.

        Files are compared by content hash. The status is ``taken`` (processed), ``new``,
        ``changed`` or ``gone`` (processed but now missing). Nothing is collected to the driver.
        """
        empty_df = self._spark.read.schema(LEDGER_COLUMNS).parquet()
        if self.exists() and self._files.holds_data(self.path):
            listing = self.listing()
            hashes_df = self._entries(self._spark.read.parquet(self.path))
        else:
            listing = empty_df.select(
                *_FILE_IDENTITY_COLUMNS, F.col("name").alias("uri")
            )
            hashes_df = empty_df
        files_df = _reconcile(
            listing, hashes_df, empty_df if ledger is None else ledger
        )
        return files_df.select("name", "size", "status")

    def _scan(self, uris: Sequence[str]) -> DataFrame:
        reader = self._spark.read
        if not self._files.is_file(self.path):
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris)
        )

    def _entries(self, df: DataFrame) -> DataFrame:
        """Build a ledger entry for each non-empty file scanned by ``df``."""
        self._spec.conform(df)
        # xxhash64 skips nulls, so hash an explicit null flag for each column.
        hash_inputs = (f"{name}, isnull({name})" for name in self._spec.schema.names)
        content_hash = F.expr(
            f"bit_xor(xxhash64(_metadata.row_index, {', '.join(hash_inputs)})) AS content"
        )
        metadata = F.struct(*(f"_metadata.{field}" for field in _FILE_FIELDS)).alias(
            "_metadata"
        )
        return (
            df.groupBy(metadata)
            .agg(content_hash)
            .select(*self._described(), "content")
            .drop("uri")
        )

    def _described(self) -> list[Column]:
        depth = urlparse(self._files.uri(self.path)).path.count("/")
        root_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}"
        return [
            F.regexp_replace("_metadata.file_path", root_pattern, "").alias("name"),
            F.col("_metadata.file_size").alias("size"),
            F.unix_millis("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_path").alias("uri"),
        ]


def _reconcile(
    listing: DataFrame, hashes_df: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Assign each file a ``status``: ``taken`` (processed), ``new``, ``changed`` or ``gone``.

    A new file with the same content as a missing file is treated as a rename.
    """
    current_df = listing.join(hashes_df, _FILE_IDENTITY_COLUMNS, "left").withColumn(
        "content", F.zeroifnull("content")
    )
    known_df = ledger.select("name", F.struct("*").alias("known"))
    status = (
        F.when(F.isnull("known"), "new")
        .when(F.isnull("uri"), "gone")
        .when(F.col("content") != F.col("known.content"), "changed")
        .otherwise("taken")
    )
    coalesced_cols = {
        name: F.coalesce(name, f"known.{name}") for name in ledger.columns
    }
    files_df = current_df.join(known_df, "name", "full").withColumns(
        {"status": status, **coalesced_cols}
    )

    by_content = Window.partitionBy("content")
    is_new = F.col("status") == "new"
    is_missing = F.col("status") == "gone"
    n_moved = F.least(
        F.count_if(is_new).over(by_content), F.count_if(is_missing).over(by_content)
    )
    row_num = F.row_number().over(
        Window.partitionBy("content", "status").orderBy("name")
    )
    return (
        files_df.withColumn("has_moved", (is_new | is_missing) & (row_num <= n_moved))
        .where(~(is_missing & F.col("has_moved")))
        .withColumn(
            "status", F.when(F.col("has_moved"), "taken").otherwise(F.col("status"))
        )
    )


def _collect_uris(files_df: DataFrame) -> list[str]:
    return [uri for (uri,) in files_df.select("uri").collect()]
