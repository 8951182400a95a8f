"""Read and write a corpus as binary shards of token ids.

A corpus is a folder with ``shards/*.ids`` (see ``shard_format``) and a Parquet ``manifest`` listing
each shard and its global token offset. Every task attempt writes its own files, and only those in
the manifest are read, so executor loss causes no gaps or duplicates. The folder must be accessible
through ``pyarrow.fs`` from all executors: HDFS, an object store or a shared mount.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path
from urllib.parse import urlencode
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderscore.llm.documents import (
    document_key,
    chunk_batches,
    chunk_bounds,
    release_memory,
    encode_utf8,
)
from wanderscore.llm.shard_format import ShardReader, write_shard
from wanderscore.llm.tokenizing import Encoder
from wanderscore.sources.filesystem import FileSystem
from wanderscore.sources.scratch import Workspace

_SHARD_STATS_SCHEMA = (
    "file string, part long, before long, n_documents long, n_ids long"
)
_MANIFEST_SCHEMA = "file string, start long, n_documents long, n_ids long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Batch size limits for encoding texts and for reading shards.
_LOAD_BYTES = 2**20
_MAX_BATCH_IDS = 2**18
_MAX_BATCH_DOCUMENTS = 2**14

# Hadoop's S3 URI schemes, and a mapping from pyarrow S3 options to Hadoop config keys.
_S3_SCHEMES = ("s3", "s3a", "s3n")
_S3_SETTINGS = {
    "region": "fs.s3a.endpoint.region",
    "endpoint_override": "fs.s3a.endpoint",
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    tokens_per_shard: int = 2**27,
) -> None:
    """Tokenize each row's full text, append ``eos_id``, and write the ids in ``doc_id`` order.

    Null text is treated as empty and produces only ``eos_id``. Null document ids sort last. Rows
    that share an id are all written, ordered by text hash. Empty input produces a corpus with no
    shards. A shard is closed once it reaches ``tokens_per_shard`` tokens. Fails fast if ``folder``
    already contains a corpus or is not writable.
    """
    spark = docs.sparkSession
    hadoop_fs = FileSystem(spark, folder)
    if hadoop_fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if not 0 <= eos_id < Encoder(definition).n_ids:
        raise ValueError(f"the tokenizer has no id {eos_id}")
    shard_folder = to_arrow_uri(spark, hadoop_fs.uri(f"{folder}/shards"))
    shard_fs, path = arrow_fs.FileSystem.from_uri(shard_folder)
    shard_fs.create_dir(path)
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        eos = np.array([eos_id], encoder.id_type)
        for chunk in chunk_batches(batches, "text", _LOAD_BYTES):
            encoded_texts = encoder.encode(chunk["text"].to_pylist())
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded_texts):
                yield doc_id, np.concatenate([ids, eos])
            release_memory()

    def encode_and_write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_partition(encode_docs(batches), shard_folder, tokens_per_shard)

    # Duplicates encode identically, so salt the sort with the input partition id to reduce skew.
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"), *document_key(), encode_utf8().alias("text")
        )
        .withColumn("part", F.spark_partition_id())
        .orderBy(F.asc_nulls_last("doc_id"), "tie", "part")
        .select("doc_id", "text")
    )
    with Workspace() as workspace:
        stats = workspace.materialize(
            sorted_docs.mapInArrow(encode_and_write, _SHARD_STATS_SCHEMA)
        )
        _manifest(stats).hint("rebalance").write.parquet(f"{folder}/manifest")
    broadcast_state.destroy()


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the EOS
    id, as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shard_folder = to_arrow_uri(
        spark, FileSystem(spark, folder).uri(f"{folder}/shards")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_fs, path = arrow_fs.FileSystem.from_uri(shard_folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shard_fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_shard(ShardReader(file), entry["start"])

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_manifest.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


def to_arrow_uri(spark: SparkSession, uri: str) -> str:
    """Convert a Hadoop URI to a ``pyarrow.fs`` URI, adding the session's S3 region and endpoint.

    Credentials are not forwarded; pyarrow resolves them from the environment or the instance role.
    """
    scheme, _, rest = uri.partition(":")
    if scheme not in _S3_SCHEMES:
        return uri
    conf = {
        name: spark.conf.get(f"spark.hadoop.{key}", None)
        for name, key in _S3_SETTINGS.items()
    }
    query = urlencode({name: value for name, value in conf.items() if value})
    return f"s3:{rest}?{query}".removesuffix("?")


def _write_partition(
    documents: Iterator[tuple[int | None, np.ndarray]],
    shard_folder: str,
    tokens_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition as shards and yield the statistics for each shard."""
    shard_fs, path = arrow_fs.FileSystem.from_uri(shard_folder)
    part_id = TaskContext.get().partitionId()
    offset = 0
    for first_doc in documents:
        name = f"part-{part_id:06d}-{offset:012d}-{uuid4().hex[:12]}.ids"
        with shard_fs.open_output_stream(
            f"{path}/{name}", buffer_size=_LOAD_BYTES
        ) as file:
            n_documents, n_ids = write_shard(
                file, chain([first_doc], documents), tokens_per_shard
            )
        entry = dict(
            file=name, part=part_id, before=offset, n_documents=n_documents, n_ids=n_ids
        )
        yield pa.RecordBatch.from_pylist([entry])
        offset += n_ids


def _manifest(shard_stats: DataFrame) -> DataFrame:
    """Compute each shard's global token offset, collecting only one total per partition."""
    sizes = dict(shard_stats.groupBy("part").agg(F.sum("n_ids")).collect())
    preceding_sizes = (
        sizes.get(part_id, 0) for part_id in range(max(sizes, default=0))
    )
    partition_offsets = F.lit(
        np.fromiter(accumulate(preceding_sizes, initial=0), np.int64)
    )
    start = partition_offsets[F.col("part").cast("int")] + F.col("before")
    return shard_stats.select("file", start.alias("start"), "n_documents", "n_ids")


def _read_shard(shard: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(shard), _MAX_BATCH_DOCUMENTS):
        offsets = shard.offsets(start, min(start + _MAX_BATCH_DOCUMENTS, len(shard)))
        for low, high in chunk_bounds(np.diff(offsets), _MAX_BATCH_IDS):
            bounds = offsets[low : high + 1]
            ids = shard.ids(bounds[0], bounds[-1]).astype("<u4")
            columns = {
                "doc_id": pa.array(
                    shard.doc_ids(start + low, start + high), pa.int64()
                ),
                "start": shard_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": [
                    tokens.tobytes()
                    for tokens in np.split(ids, bounds[1:-1] - bounds[0])
                ],
            }
            yield pa.record_batch(columns)
