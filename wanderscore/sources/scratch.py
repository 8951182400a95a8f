"""Scratch storage that survives executor loss, under the shared ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wanderscore.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_enclosing_workspace: ContextVar[Workspace | None] = ContextVar(
    "enclosing_workspace", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wanderscore-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that lasts until ``freeing_scratch`` or the application exits."""
    return (_enclosing_workspace.get() or Workspace()).new_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in a ``scratch_folder`` and read them back.

    This truncates the lineage and gives Spark accurate size statistics. A small result is then
    broadcast in the initial plan, which avoids shuffling the other side of a join.
    """
    return (_enclosing_workspace.get() or Workspace()).materialize(rows)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    An operator that returns a lazy result cannot know when its intermediate tables are safe to
    delete, so cleanup is up to the caller. Write or collect the result inside the block.
    """
    with Workspace() as workspace:
        token = _enclosing_workspace.set(workspace)
        try:
            yield
        finally:
            _enclosing_workspace.reset(token)


class Workspace:
    """Intermediate tables that are deleted at the end of a ``with`` block or loop iteration."""

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._free(keep=0)

    def new_folder(self, spark: SparkSession) -> str:
        """Create an empty folder in this workspace and return its path."""
        self._folders.append(folder := TemporaryFolder(spark, shared_folder(spark)))
        return folder.path

    def materialize(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Eagerly write ``rows`` to Parquet in this workspace and read them back.

        Pass ``partition_by`` to enable partition pruning on that column.
        """
        spark = rows.sparkSession
        path = f"{self.new_folder(spark)}/rows"
        rows.write.parquet(path, partitionBy=partition_by)
        return spark.read.schema(rows.schema).parquet(path)

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Materialize one iteration's result, then delete all earlier tables in this workspace."""
        materialized_df = self.materialize(rows)
        self._free(keep=1)
        return materialized_df

    def _free(self, keep: int) -> None:
        while len(self._folders) > keep:
            self._folders.pop(0).remove()
