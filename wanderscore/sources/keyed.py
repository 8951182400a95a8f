"""Folder tables with upserts and merges whose cost scales with the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.operators.joins import lookup_join
from wanderscore.operators.latest import top_n_per_key
from wanderscore.sources.folders import COMMIT, FolderTable, Manifest
from wanderscore.sources.ledger import ReadCheckpoint
from wanderscore.sources.scratch import Workspace

_PARTITION_COLUMN = "part"
_CLEARED = "_cleared"


def hash_partition(column: str, n_partitions: int) -> Column:
    """Return an expression that hashes keys without a date into ``n_partitions`` partitions."""
    return F.pmod(F.xxhash64(column), F.lit(n_partitions))


def date_partition(column: str, period: str) -> Column:
    """Truncate a date or timestamp to its ``week``, ``month`` or ``year`` for partitioning."""
    return F.trunc(F.to_date(column), period)


class KeyedTable(FolderTable):
    """A folder table in which each write supersedes existing rows with the same keys.

    A key may have one row or many. ``partition`` is an expression over the keys with bounded
    cardinality. Upserts write only the changes, which are merged on read until the partition
    exceeds ``max_commits`` commits and is compacted. Unaffected partitions are never shuffled or
    rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: Column | None = None,
        max_commits: int = 16,
    ):
        super().__init__(
            spark,
            path,
            [] if partition is None else [_PARTITION_COLUMN],
            max_commits=max_commits,
        )
        self.keys = list(keys)
        self._partition = partition

    def upsert(
        self, df: DataFrame, label: str | None = None, covering: DataFrame | None = None
    ) -> int:
        """Upsert ``df`` by key and delete any keys in ``covering`` that are absent from ``df``."""
        df = df.withColumn(_CLEARED, F.lit(False))
        if covering is not None:
            tombstones_df = (
                covering.select(self.keys).distinct().withColumn(_CLEARED, F.lit(True))
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self.append(df, label)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the existing rows for its keys. Keys must not be null."""
        if not self.exists():
            return df
        keys_df = df.select(self.keys).distinct()
        existing_df = self.read_partitions_of(df).join(keys_df, self.keys, "left_semi")
        return existing_df.select(df.columns).unionByName(df)

    def accumulate(
        self,
        totals: DataFrame,
        aggregates: Mapping[str, Callable[[str], Column]],
        label: str | None = None,
        taking: Collection[ReadCheckpoint] = (),
    ) -> int:
        """Merge ``totals`` (one row per key) into the stored totals using each column's aggregate.

        Replaying a batch double-counts it. To prevent that, pass a ``label`` or read incrementally
        from the table's checkpoint (``receipt``). Checkpoints in ``taking`` are saved in the same
        commit as the data.
        """
        if self._is_written(label):
            return 0
        base = self._manifest()
        with Workspace() as workspace:
            if base.folders:
                agg_exprs = (
                    aggregate(name).alias(name)
                    for name, aggregate in aggregates.items()
                )
                totals = (
                    self.with_stored(workspace.materialize(totals))
                    .groupBy(self.keys)
                    .agg(*agg_exprs)
                )
            rows_written = self._commit(totals, base, label, taking=taking)
        self._compact_piles()
        return rows_written

    def merge_latest(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        taking: Collection[ReadCheckpoint] = (),
    ) -> int:
        """Merge ``df`` into the table, keeping the row with the greatest ``order_by`` per key.

        Affected partitions are rewritten (copy-on-write), so reads remain plain scans. Only keys in
        ``df`` are ranked; if there are few enough to broadcast, the other existing rows are
        rewritten without a shuffle. Merges are idempotent and order-independent.
        """

        def deduplicate(versions_df: DataFrame) -> DataFrame:
            return top_n_per_key(versions_df, self.keys, order_by, 1).drop("rank")

        base = self._manifest()
        if not base.folders:
            return self._commit(deduplicate(df), base, taking=taking, rebalance=False)
        with Workspace() as workspace:
            df = workspace.materialize(df)
            folders = self._folders_of(df, base)
            existing_df = self._rows(base, folders)
            key_hash = F.xxhash64(*self.keys)
            matched_df, unmatched_df = (
                existing_df.join(
                    df.select(key_hash.alias("_key")), key_hash == F.col("_key"), how
                )
                for how in ("left_semi", "left_anti")
            )
            merged_df = unmatched_df.unionByName(
                deduplicate(matched_df.unionByName(df))
            )
            return self._commit(
                merged_df, base.without(folders), taking=taking, rebalance=False
            )

    def rebuild(
        self,
        df: DataFrame,
        taking: Collection[ReadCheckpoint],
        label: str | None = None,
    ) -> int:
        """Overwrite the table and replace all of its input checkpoints."""
        if self._is_written(label):
            return 0
        return self._commit(
            df, Manifest(self._manifest().version), label, taking=taking
        )

    def _to_stored(self, df: DataFrame) -> DataFrame:
        if _CLEARED not in df.columns:
            df = df.withColumn(_CLEARED, F.lit(False))
        return (
            df
            if self._partition is None
            else df.withColumn(_PARTITION_COLUMN, self._partition)
        )

    def _row_count(self) -> Column:
        return F.count_if(~F.col(_CLEARED))

    def _rows(self, manifest: Manifest, folders: Collection[str]) -> DataFrame:
        folder_groups = replace(manifest, folders=folders).by_partition().values()
        df = self._scan(
            manifest, [group[0] for group in folder_groups if len(group) == 1]
        )
        if to_merge := [group for group in folder_groups if len(group) > 1]:
            # A partition's first commit holds most of its data; only later commits supersede rows.
            key = F.struct(*self.keys).alias("_key")
            delta_df = self._scan(
                manifest, [folder for group in to_merge for folder in group[1:]]
            )
            last_commit_df = delta_df.groupBy(key).agg(F.max(COMMIT).alias("_last"))
            versions_df = self._scan(
                manifest, [folder for group in to_merge for folder in group]
            )
            is_current = F.col(COMMIT) == F.coalesce("_last", COMMIT)
            current_df = lookup_join(
                versions_df.select("*", key), last_commit_df, ["_key"]
            ).where(is_current)
            df = df.union(current_df.select(df.columns))
        return df.where(~F.col(_CLEARED)).drop(COMMIT, _CLEARED, *self._partition_by)
