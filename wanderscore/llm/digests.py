"""SHA-256 digests of results too large to output in full, used to compare runs."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_BATCH = 10_000

# Delimiter after an id: within one side of a group, at the end of side A, at the end of side B.
_DELIMITERS = (",", "|", ";")


def compute_terminal_digests(terminals: DataFrame) -> DataFrame:
    """Return each terminal trie ``node`` with the ``digest`` of its comma-separated ids.

    Partial SHA-256 digests cannot be merged, so a node's id lists are streamed through a single
    hasher in shard order, holding only one list at a time. Null ids are excluded.
    """

    def hash_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(batch["node"], batch["listed"]))
        for node, shards in groupby(rows, key=lambda row: row[0].as_py()):
            hasher = sha256()
            for i, (_, shard_ids) in enumerate(shards):
                hasher.update(b"," * (i > 0) + shard_ids.as_py())
            yield {"node": node, "digest": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(hash_nodes(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows))

    serialized_ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast(
        "binary"
    )
    return (
        terminals.where(F.get("conv_ids", 0).isNotNull())
        .select("node", "shard", serialized_ids.alias("listed"))
        .repartition("node")
        .sortWithinPartitions("node", "shard")
        .mapInArrow(hash_partition, "node binary, digest string")
    )


def group_digests(aligned: pa.RecordBatch) -> pa.Array:
    """Hash each row's alignment groups, serialized as ``a1,a2|b1;a3|b2,b3``; empty if none."""
    columns = aligned.select(["a_ids", "a_cuts", "b_ids", "b_cuts"]).columns
    n_ids = 1 + max(pc.max(ids.flatten()).as_py() or 0 for ids in columns[::2])
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    tokens = pa.concat_arrays(
        [
            pc.binary_join_element_wise(id_strings, delimiter, "")
            for delimiter in _DELIMITERS
        ]
    )

    def hash_row(
        a_ids: np.ndarray, a_cuts: np.ndarray, b_ids: np.ndarray, b_cuts: np.ndarray
    ) -> str:
        if not len(a_ids):
            return ""
        side_ends = np.column_stack(
            [a_cuts + np.append(0, b_cuts[:-1]), a_cuts + b_cuts]
        )
        is_a = np.repeat(
            np.tile([True, False], len(a_cuts)), np.diff(side_ends.ravel(), prepend=0)
        )
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_ids, b_ids
        codes[side_ends - 1] += [n_ids, 2 * n_ids]
        _, offsets, data = tokens.take(codes).buffers()
        return sha256(
            data[: np.frombuffer(offsets, np.int32)[len(codes)] - 1]
        ).hexdigest()

    digests = [
        hash_row(*(cell.values.to_numpy() for cell in row)) for row in zip(*columns)
    ]
    return pa.array(digests, pa.string())
