"""File-based tables with versioned manifests.

Spark's ``overwrite`` deletes the target before writing, which destroys a table that is also the
input, and ``append`` duplicates rows when a job is restarted. Instead, every write goes to a new
subfolder and is committed by publishing a small manifest that lists it::

    landed_quotes/commit=0000000002-9f1c03aa/write_day=2024-01-31/part-*.parquet
    landed_quotes/_manifests/0000000002.json
    landed_quotes/_labels/batch-1/0000000002

Only one writer can publish each manifest version. Marker files in ``_labels`` map a label (an
idempotency key) to its attempted versions, and ``_ledgers`` tracks the processed input files.

Nothing is ever deleted. Commits not listed by ``live_folders`` can be expired separately.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wanderscore.errors import ConcurrentWriteError, CorruptTableError
from wanderscore.sources.conditions import Condition
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.formats import PARQUET, FileFormat
from wanderscore.sources.ledger import LEDGER_COLUMNS, ReadCheckpoint
from wanderscore.sources.table import Table

COMMIT = "commit"

# Spark's partition value for nulls and empty strings.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table's state after a commit.

    ``folders`` lists the live data folders. ``taken`` maps each input table to its checkpoint: the
    ``version`` read and the path of its ``ledger``. For incremental readers, ``added`` lists the
    folders written by an append or, if ``replaced`` is true, by an overwrite.
    """

    version: int = 0
    label: str | None = None
    folders: Sequence[str] = ()
    schema: dict | None = None
    taken: Mapping[str, dict] = field(default_factory=dict)
    added: Sequence[str] = ()
    replaced: bool = False

    def by_partition(self) -> dict[str, list[str]]:
        """Group the folders by partition, oldest first."""
        partitions = defaultdict(list)
        for folder in self.folders:
            partitions[unquote(folder.partition("/")[2])].append(folder)
        return partitions

    def lists(self, folders: Iterable[str]) -> bool:
        return set(self.folders).issuperset(folders)

    def without(self, folders: Iterable[str]) -> Manifest:
        return replace(self, folders=sorted(set(self.folders).difference(folders)))


class FolderTable(Table):
    """A table stored in a folder. ``partition_by`` enables partition pruning on reads.

    A partition is compacted once it has more than ``max_commits`` commits. Rows are shuffled before
    writing to reduce the number of files per partition; disable ``rebalance`` for tables with only
    a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        max_commits: int | None = None,
        rebalance: bool = True,
    ):
        self.path = path.rstrip("/")
        self.name = posixpath.basename(self.path)
        self._spark = spark
        self._partition_by = list(partition_by)
        self._format = file_format
        self._max_commits = max_commits
        self._rebalance = rebalance and bool(partition_by)
        self._files = FileSystem(spark, path)
        self._last_read: Manifest | None = None
        self._known_version = 0

    def exists(self) -> bool:
        return self._files.exists(self.manifest_path(1)) or self._newest_version() > 0

    def has(self, label: str) -> bool:
        return self._written_as(label) is not None

    def read(self) -> DataFrame:
        self._last_read = manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._rows(manifest, manifest.folders)

    def read_back(self, label: str, batch_filter: Condition) -> DataFrame:
        commit = self._written_as(label)
        manifest = self._manifest()
        if not commit or not commit.added:
            return self.read().where(batch_filter.exact)
        if manifest.lists(commit.added):
            return self._rows(manifest, commit.added)
        return self._rows(manifest, self._heirs(commit, manifest)).where(
            batch_filter.exact
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, without listing the others."""
        manifest = self._manifest()
        return self._rows(manifest, self._folders_of(df, manifest))

    def live_folders(self) -> list[str]:
        """Return the data folders of the current snapshot, oldest first."""
        return [f"{self.path}/{folder}" for folder in self._manifest().folders]

    def receipt(self, table_name: str) -> ReadCheckpoint | None:
        """Return the committed read checkpoint for an input table, if any."""
        return self._receipt(self._manifest(), table_name)

    def compact(self, max_commits: int = 1) -> int:
        """Rewrite only the partitions that have more than ``max_commits`` commits."""
        manifest = self._manifest()
        groups = (
            group
            for group in manifest.by_partition().values()
            if len(group) > max_commits
        )
        to_compact = [folder for group in groups for folder in group]
        if not to_compact:
            return 0
        return self._commit(
            self._rows(manifest, to_compact), manifest.without(to_compact)
        )

    def manifest_path(self, version: int | None = None) -> str:
        """Return the manifest path for ``version``, or a glob for all versions if it is None."""
        return f"{self.path}/_manifests/{'*' if version is None else f'{version:010d}'}.json"

    def _write(self, df: DataFrame, label: str | None, append: bool) -> int:
        if not append:
            checkpoints = self._superseded()
            snapshot = self._last_read or self._manifest()
            empty_base = Manifest(snapshot.version, taken=snapshot.taken)
            rows_written = self._commit(
                df, empty_base, label, replaced=True, taking=checkpoints
            )
            self._last_read = None
            return rows_written
        rows_written = self._commit(df, self._manifest(), label, replaced=False)
        self._compact_piles()
        return rows_written

    def _superseded(self) -> list[ReadCheckpoint]:
        """Return checkpoints for data outside the table's folders that an overwrite supersedes."""
        return []

    def _compact_piles(self) -> None:
        """Compact after a write. Ignore conflicts so the committed write does not look failed."""
        if self._max_commits:
            with suppress(ConcurrentWriteError):
                self.compact(self._max_commits)

    def _commit(
        self,
        df: DataFrame,
        base: Manifest,
        label: str | None = None,
        replaced: bool | None = None,
        taking: Iterable[ReadCheckpoint] = (),
        rebalance: bool = True,
    ) -> int:
        """Commit ``df`` on top of ``base``. Streams skip the commit if ``replaced`` is None."""
        df = self._to_stored(df)
        if base.schema:
            df = self._fit(df, StructType.fromJson(base.schema))
        attempt_id = f"{base.version + 1:010d}-{uuid4().hex[:8]}"
        commit_folder = f"{COMMIT}={attempt_id}"

        metrics = Observation()
        if rebalance and self._rebalance:
            df = df.hint("rebalance", *self._partition_by)
        observed_df = df.observe(metrics, self._row_count().alias("rows"))
        self._format.write(
            observed_df, f"{self.path}/{commit_folder}", self._partition_by
        )

        partition_glob = "".join(f"/{name}=*" for name in self._partition_by)
        written_paths = self._files.matches(
            f"{self.path}/{commit_folder}{partition_glob}"
        )
        new_folders = [
            commit_folder + path.partition(commit_folder)[2] for path in written_paths
        ]
        self._publish(
            Manifest(
                version=base.version + 1,
                label=label,
                folders=[*base.folders, *new_folders],
                schema=df.schema.jsonValue(),
                taken={
                    **base.taken,
                    **{cp.table: self._store(cp, attempt_id) for cp in taking},
                },
                added=[] if replaced is None else new_folders,
                replaced=bool(replaced),
            )
        )
        return metrics.get["rows"]

    def _publish(self, manifest: Manifest) -> None:
        if manifest.label:
            # Another run may have committed the label just before this one chose its version.
            if self.has(manifest.label):
                raise ConcurrentWriteError(self.name)
            self._files.touch(
                f"{self.path}/_labels/{manifest.label}/{manifest.version:010d}"
            )
        manifest_json = json.dumps(asdict(manifest))
        try:
            self._files.publish_text(
                self.manifest_path(manifest.version), manifest_json
            )
        except FileExistsError:
            raise ConcurrentWriteError(self.name) from None

    def _written_as(self, label: str) -> Manifest | None:
        for marker_path in self._files.matches(f"{self.path}/_labels/{label}/*"):
            version = int(posixpath.basename(marker_path))
            if self._files.exists(self.manifest_path(version)):
                if (manifest := self._manifest(version)).label == label:
                    return manifest
        return None

    def _heirs(self, commit: Manifest, latest: Manifest) -> list[str]:
        """Trace a commit's rows through compactions and overwrites to their live folders.

        A removed folder never reappears in a later manifest, so binary search finds the commit that
        replaced it. Tracing each rewrite takes a logarithmic number of manifest reads.
        """
        version, folders = commit.version, set(commit.added)

        def any_removed(later_version: int) -> bool:
            return not self._manifest(later_version).lists(folders)

        while not latest.lists(folders):
            version = bisect_left(
                range(latest.version), True, lo=version + 1, key=any_removed
            )
            before, after = (
                set(self._manifest(v).folders) for v in (version - 1, version)
            )
            folders = (folders & after) | (after - before)
        return sorted(folders)

    def _store(self, checkpoint: ReadCheckpoint, attempt_id: str) -> dict:
        ledger_path = None
        if checkpoint.files is not None:
            ledger_path = f"_ledgers/{checkpoint.table}/{attempt_id}"
            checkpoint.files.write.parquet(f"{self.path}/{ledger_path}")
        return {"version": checkpoint.version, "ledger": ledger_path}

    def _receipt(self, manifest: Manifest, table_name: str) -> ReadCheckpoint | None:
        if (entry := manifest.taken.get(table_name)) is None:
            return None
        reader = self._spark.read.schema(LEDGER_COLUMNS)
        ledger_path = entry["ledger"]
        return ReadCheckpoint(
            table_name,
            ledger_path and reader.parquet(f"{self.path}/{ledger_path}"),
            entry["version"],
        )

    def _to_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _row_count(self) -> Column:
        return F.count("*")

    def _fit(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Reorder columns to match the table schema; raise if their names or types differ."""
        expected = {column.name: column.dataType.simpleString() for column in schema}
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"{self.name} has the columns {expected}, not {dict(df.dtypes)}"
            )
        return df if df.columns == schema.names else df.select(schema.names)

    def _folders_of(self, df: DataFrame, manifest: Manifest) -> Sequence[str]:
        """Return the folders of the partitions that the rows of ``df`` belong to."""
        if not self._partition_by or not manifest.folders:
            return manifest.folders
        cols = self._partition_by
        partitions_df = self._to_stored(df).select(
            [F.col(name).cast("string") for name in cols]
        )
        partitions = {
            "/".join(
                f"{name}={value or _NULL_PARTITION_VALUE}"
                for name, value in zip(cols, row)
            )
            for row in partitions_df.distinct().collect()
        }
        partition_folders = manifest.by_partition()
        return sorted(
            folder
            for partition in partitions
            for folder in partition_folders[partition]
        )

    def _rows(self, manifest: Manifest, folders: Collection[str]) -> DataFrame:
        """Read the current rows from folders that make up complete partitions."""
        return self._scan(manifest, folders).drop(COMMIT)

    def _scan(self, manifest: Manifest, folders: Collection[str]) -> DataFrame:
        """Read all rows stored in ``folders``, including the commit column."""
        schema = StructType.fromJson(manifest.schema).add(COMMIT, "string")
        reader = self._format.reader(self._spark.read, schema).option(
            "basePath", self.path
        )
        df = reader.load([f"{self.path}/{folder}" for folder in folders])
        return df.select(schema.names) if df.columns != schema.names else df

    def _manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for ``version``, defaulting to the latest."""
        if not (version := version or self._newest_version()):
            return Manifest()
        return Manifest(
            **json.loads(self._files.read_text(self.manifest_path(version)))
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list them. The search starts at the last
        known version and usually ends after one probe.
        """
        start = self._known_version

        def is_missing(offset: int) -> bool:
            return not self._files.exists(self.manifest_path(start + offset))

        upper = next(2**power for power in count() if is_missing(2**power))
        latest = (
            start
            + bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing)
            - 1
        )
        # Check in this order so a concurrent first commit is not mistaken for corruption.
        if not latest and self._files.matches(self.manifest_path()) and is_missing(1):
            raise CorruptTableError(self.path)
        self._known_version = latest
        return latest
