"""Tables that combine landing files with data appended by jobs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.errors import ConcurrentWriteError
from wanderscore.schemas import TableSpec
from wanderscore.sources.conditions import Condition
from wanderscore.sources.folders import FolderTable, Manifest
from wanderscore.sources.ledger import LandingFiles, ReadCheckpoint

# Compact older commits once a table exceeds this many folders; the latest few are excluded.
MOST_FOLDERS = 32
NEWEST_KEPT = 8

_MERGED_FILE_BYTES = 128 * 2**20


class IncrementalBatch(NamedTuple):
    """A table's new ``rows`` and the checkpoint (``receipt``) to commit with the derived output.

    If ``is_whole`` is true, the batch is a full snapshot and earlier results must be discarded.
    """

    rows: DataFrame
    receipt: ReadCheckpoint
    is_whole: bool


class LandingTable(FolderTable):
    """The union of the landing files in ``<name>.parquet`` and the folder table ``<name>/``.

    Landing files are never modified. An overwrite records the files it supersedes in a ledger,
    so each file is counted exactly once regardless of when it arrives.

    Every append adds a folder. Older folders of similar size are compacted to keep the file count
    and the manifest from growing with the number of runs.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        super().__init__(spark, f"{folder}/{spec.name}")
        self.spec = spec
        self.delivery = LandingFiles(spark, f"{self.path}.parquet", spec)
        self._last_receipt: ReadCheckpoint | None = None

    def exists(self) -> bool:
        return self.has_commits() or self.delivery.exists()

    def has_commits(self) -> bool:
        """Return whether any job has written to the table."""
        return super().exists()

    def read(self) -> DataFrame:
        return self.read_since(None).rows

    def scan(self, where: Condition | None = None) -> DataFrame:
        """Return rows matching ``where``. Spark raises if there are no landing files or commits."""
        df = (
            self.read()
            if self.has_commits()
            else self._spark.read.parquet(self.delivery.path)
        )
        df = self.spec.conform(df)
        return df if where is None else df.where(where.exact)

    def read_since(self, checkpoint: ReadCheckpoint | None) -> IncrementalBatch:
        """Read rows added since ``checkpoint``, or a full snapshot if the table was overwritten."""
        if not self.exists():
            raise FileNotFoundError(f"nothing was delivered to {self.delivery.path}")
        manifest = self._manifest()
        folders = checkpoint and self._appended_since(checkpoint.version, manifest)
        if is_full_snapshot := folders is None:
            folders = manifest.folders
            checkpoint = self._receipt(manifest, self.name)

        df, ledger = self.delivery.read_except(checkpoint and checkpoint.files)
        if folders:
            committed_df = self.spec.conform(self._rows(manifest, folders))
            df = committed_df if df is None else committed_df.unionByName(df)
        if df is None:
            df = self._spark.read.schema(self.spec.schema).parquet()
        self._last_read, self._last_receipt = manifest, ReadCheckpoint(
            self.name, ledger, manifest.version
        )
        return IncrementalBatch(df, self._last_receipt, is_full_snapshot)

    def read_commits(self, folders: Collection[str]) -> DataFrame:
        """Read the given commit folders, as listed in the manifests' ``added`` field."""
        return self.spec.conform(self._rows(self._manifest(), folders))

    def state(self) -> int:
        """Return a fingerprint that changes on a commit or an added, removed or modified file."""
        version = self._manifest().version
        if not self.delivery.exists():
            return version
        listing_hash = F.zeroifnull(F.bit_xor(F.xxhash64("name", "size", "modified")))
        return self.delivery.listing().agg(listing_hash).first()[0] ^ version

    def _appended_since(self, version: int, manifest: Manifest) -> list[str] | None:
        """Return the folders appended after ``version``, or None after an overwrite or reset."""
        later_commits = [
            self._manifest(v) for v in range(version + 1, manifest.version + 1)
        ]
        if version > manifest.version or any(
            commit.replaced for commit in later_commits
        ):
            return None
        return [folder for commit in later_commits for folder in commit.added]

    def _compact_piles(self) -> None:
        manifest = self._manifest()
        if len(manifest.folders) <= MOST_FOLDERS:
            return
        candidates = manifest.folders[:-NEWEST_KEPT]
        sizes = {
            folder: self._files.size(f"{self.path}/{folder}") for folder in candidates
        }
        if folders_to_compact := select_folders_to_compact(sizes):
            n_files = 1 + sum(map(sizes.get, folders_to_compact)) // _MERGED_FILE_BYTES
            df = self._rows(manifest, folders_to_compact).coalesce(n_files)
            with suppress(ConcurrentWriteError):
                self._commit(df, manifest.without(folders_to_compact))

    def _superseded(self) -> list[ReadCheckpoint]:
        if self._last_read is None and self.delivery.exists():
            self.read()
        return [self._last_receipt] if self._last_read else []


def select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select as many folders as possible, smallest first, with none larger than the rest combined.

    Each compaction at least doubles the size of a row's folder, so write amplification is
    logarithmic and a large folder is never rewritten just to absorb small ones.
    """
    selected = sorted(sizes, key=sizes.get)
    while selected and 2 * sizes[selected[-1]] > sum(map(sizes.get, selected)):
        selected.pop()
    return selected if len(selected) > 1 else []
