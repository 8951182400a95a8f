"""A table that appends valid rows and routes rejected rows to a handler, in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wanderscore.sources.filesystem import TemporaryFolder
from wanderscore.sources.folders import COMMIT, FolderTable, Manifest

logger = logging.getLogger(__name__)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class ValidatedTable(FolderTable):
    """An unpartitioned table of ``columns`` whose input is validated on write.

    Two filtered writes would have to compute the input twice, or cache all of it. Instead, a single
    write partitions the rows by validity, and the accepted files are committed without a rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        super().__init__(spark, path)
        self._columns = list(columns)

    def append_where(
        self,
        df: DataFrame,
        is_valid: Column,
        write_rejected: Callable[[DataFrame, str], object],
        label: str,
    ) -> int:
        """Pass invalid rows to ``write_rejected``, then append the rest and return their count.

        The callback receives all input columns and the label. Columns outside the table's schema
        remain in the committed files but are never read, so ideally they are null in valid rows.
        """
        if self._is_written(label):
            return 0
        base_manifest = self._manifest()
        projected_df = df.select(self._columns)
        if base_manifest.schema:
            projected_df = self._fit(
                projected_df, StructType.fromJson(base_manifest.schema)
            )
        commit_folder = f"{COMMIT}={base_manifest.version + 1:010d}-{uuid4().hex[:8]}"
        observation = Observation()
        observed_df = df.observe(observation, F.count_if(is_valid).alias("rows"))

        # Stage under the table's path, since files cannot be moved between file systems.
        staging = TemporaryFolder(self._spark, f"{self.path}/_drafts")
        try:
            staged_df = _write_partitioned_by_validity(
                observed_df, is_valid, f"{staging.path}/rows"
            )
            write_rejected(staged_df.where(~staged_df.accepted).drop("accepted"), label)
            staging.keep("rows/accepted=true", f"{self.path}/{commit_folder}")
        finally:
            staging.remove()
        self._publish(
            Manifest(
                version=base_manifest.version + 1,
                label=label,
                folders=[*base_manifest.folders, commit_folder],
                schema=projected_df.schema.jsonValue(),
                taken=base_manifest.taken,
                added=[commit_folder],
            )
        )
        logger.info("%s: wrote %d rows", self.name, observation.get["rows"])
        return observation.get["rows"]


def _write_partitioned_by_validity(
    df: DataFrame, is_valid: Column, path: str
) -> DataFrame:
    """Write rows partitioned by ``is_valid``, without a shuffle or sort, and read them back.

    This temporarily overrides a session config. Streaming micro-batches run in their own session,
    so the override does not affect other queries there.
    """
    spark = df.sparkSession
    flagged_df = df.withColumn("accepted", is_valid.eqNullSafe(True))
    original_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    # A task falls back to sorting by partition once this many files are open. We only need two.
    spark.conf.set(_OPEN_FILES_SETTING, 3)
    try:
        flagged_df.write.parquet(path, partitionBy="accepted")
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_max_writers)
    return spark.read.schema(flagged_df.schema).parquet(path)
