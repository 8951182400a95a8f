"""Word tokenization, document keys and batch helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are split on ASCII whitespace, exactly matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY_COLUMNS = ["doc", "tie"]

_MAX_DOC_ID = 2**63 - 1

Built = TypeVar("Built")


def document_key() -> list[Column]:
    """Return the non-null ``DOC_KEY_COLUMNS`` expressions that identify and order documents.

    Documents are ordered by ``doc_id``, nulls last. Rows with the same id but different text are
    distinct documents, with a hash of the text as the tiebreaker.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(doc_id, "text").alias("tie"),
    ]


def wrap_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return df.select(*columns, F.struct("*").alias("row"))


def encode_utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row's values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        release_memory()
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls ``factory`` only once per Python worker.

    ``factory`` is broadcast with everything it references, which must be small (e.g. a vocabulary).
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        # Workers cache broadcast values across tasks.
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["built"]

    return get_or_create


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, whose allocators would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with about ``chunk_bytes`` in a binary column."""
    for batch in batches:
        for start, end in chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding ``target_size`` by less than its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def prefix_sums(values: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    indices = np.repeat(starts - prefix_sums(lengths)[:-1], lengths)
    indices += np.arange(len(indices))
    return indices
